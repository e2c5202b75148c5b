"""Test team, player and possession metrics on event sequences small enough to verify by hand."""

from itertools import pairwise

import pytest

from pitchlake.analytics import passing, players, possessions, teams
from pitchlake.analytics.threat import ThreatModel
from pitchlake.functions.pitch import Grid
from tests.builders import (
    make_event,
    facts,
    feed,
    make_goal,
    make_lineup,
    make_squad_member,
    make_spell,
    table,
    values,
)


def build_pass_chain(*player_ids, **fields):
    """Return one pass event for each consecutive pair in ``player_ids``."""
    indexed_pairs = enumerate(pairwise(player_ids))
    return [
        make_event(
            index, "Pass", {"recipient": {"id": recipient}}, player=passer, **fields
        )
        for index, (passer, recipient) in indexed_pairs
    ]


@pytest.fixture
def listings(spark):
    return table(
        spark,
        "match_id string, competition_id int, season_id int",
        [("1", None, 7), ("2", None, 7)],
    )


def test_season_network_combines_listed_matches_and_drops_self_passes(spark, listings):
    events_df = facts(
        spark,
        *build_pass_chain(1, 2, 2),
        *build_pass_chain(1, 2),
        *build_pass_chain(2, 3, 1, match_id=2),
        *build_pass_chain(1, 9, match_id=3)
    )
    ranks = values(passing.network_pagerank(events_df, listings))
    assert ranks == [(None, 7, 1, player, pytest.approx(1 / 3)) for player in (1, 2, 3)]


def test_communities_group_players_who_pass_to_each_other(spark, listings):
    events_df = facts(spark, *build_pass_chain(*[1, 2, 3] * 3, *[4, 5, 6] * 3))
    communities = values(
        passing.network_communities(events_df, listings),
        "player_id",
        "community_id",
        "inside_share < 1",
    )
    assert communities == [
        (1, 1, False),
        (2, 1, False),
        (3, 1, True),
        (4, 4, True),
        (5, 4, False),
        (6, 4, False),
    ]


def test_middle_player_in_pass_chain_has_highest_centrality(spark):
    centrality_df = passing.network_path_centrality(
        facts(spark, *build_pass_chain(1, 2, 3))
    ).drop("match_id", "team_id")
    assert values(centrality_df) == [
        (1, 2, pytest.approx(2 / 3), 0),
        (2, 1, 1, 1),
        (3, 0, 0, 0),
    ]


def test_pass_motifs_overlap_and_break_at_self_passes(spark):
    motifs_df = possessions.pass_motifs(
        facts(spark, *build_pass_chain(1, 2, 1, 2, 3, 1, 3, 3, 4, 5, 6))
    )
    assert values(motifs_df, "motif", "chain_count") == [
        ("ABAB", 1),
        ("ABAC", 1),
        ("ABCA", 1),
        ("ABCB", 1),
        ("ABCD", 1),
    ]


def test_goal_changes_game_state_only_for_later_events(spark):
    states_df = teams.game_state_splits(
        facts(
            spark,
            make_goal(1),
            make_goal(1),
            make_event(2),
            make_goal(3, team=2),
            make_event(4, team=2),
        )
    )
    expected = [
        (1, "leading", 1, 0),
        (1, "level", 1, 1),
        (2, "level", 1, 0),
        (2, "trailing", 1, 1),
    ]
    assert (
        values(states_df, "team_id", "game_state", "event_count", "goals") == expected
    )


def test_regain_counts_within_five_seconds_of_pressure(spark):
    pressures = [
        make_event(second, "Pressure", team=2, possession_team={"id": 1})
        for second in (4, 5, 11)
    ]
    regains_df = teams.pressure_regains(
        facts(
            spark, *pressures, make_event(10, team=2), make_event(12, team=2, period=2)
        )
    )
    assert values(regains_df, "team_id", "pressures", "regains") == [(2, 3, 1)]


def test_player_minutes_merge_overlaps_and_close_open_spells_at_last_event(spark):
    lineup = make_lineup(
        make_squad_member(
            1,
            make_spell("00:00", "30:00"),
            make_spell("10:00", "20:00"),
            make_spell("25:00", "40:00"),
            make_spell("80:00"),
        ),
        make_squad_member(
            2,
            make_spell("50:00", "40:00"),
            make_spell("00:00", "full time"),
            make_spell("95:00"),
        ),
        make_squad_member(3),
    )
    minutes_df = players.player_minutes(
        feed(spark, "raw_lineups", lineup, lineup),
        facts(spark, make_event(30, minute=92)),
    )
    assert values(minutes_df, "player_id", "minutes_played") == [
        (1, 52.5),
        (2, 0),
        (3, 0),
    ]


def test_expected_threat_propagates_back_through_successful_moves(spark):
    own_half_start = {"location": [10, 40]}
    attacking_half_end = {"end_location": [100, 40]}
    events_df = facts(
        spark,
        make_event(1, "Carry", attacking_half_end, **own_half_start),
        make_event(
            2,
            "Pass",
            {**attacking_half_end, "outcome": {"name": "Out"}},
            **own_half_start
        ),
        make_goal(3),
        make_event(4, "Shot"),
    )
    model = ThreatModel.fit(events_df, Grid(2, 1))
    assert values(model.cells(spark)) == [(0, 0, 0, 0, 2, 0.25), (1, 0, 2, 1, 0, 0.5)]
    assert values(model.value_moves(events_df), "event_id", "xt_added") == [
        ("e1", 0.25)
    ]
