"""Tests for tables and reports against hand-computed results, covering nulls, duplicates and ties."""

import pytest

from pitchlake.analytics import features, impact, passing, possessions, teams
from pitchlake.plans import fetch, silver_tables
from pitchlake.plans.match_dimension import read_matches, upsert_matches
from pitchlake.sources.versions import get_latest_matches
from tests.builders import (
    KICK_OFF,
    NEXT_DAY,
    make_frame_player,
    make_bronze_df,
    make_event,
    facts,
    feed,
    make_frame,
    make_goal,
    make_lineup,
    match,
    make_squad_member,
    make_spell,
    values,
)


def build_pass_event(index, recipient_id, **fields):
    return make_event(index, "Pass", {"recipient": {"id": recipient_id}}, **fields)


def test_ball_receipt_without_outcome_is_complete(spark):
    incomplete_receipt = make_event(
        1, "Ball Receipt*", {"outcome": {"name": "Incomplete"}}, location=[125, 86]
    )
    events_df = make_bronze_df(
        spark,
        "raw_events",
        incomplete_receipt,
        incomplete_receipt,
        make_event(1, "Ball Receipt*", id="f"),
        make_event(3, "Ball Receipt"),
    )
    columns = (
        "event_id",
        "start_x",
        "start_y",
        "is_under_pressure",
        "receipt_outcome_name",
        "is_receipt_complete",
    )
    assert values(silver_tables.build_ball_receipts(events_df), *columns) == [
        ("e1", 125, None, False, "Incomplete", False),
        ("f", 60, 40, False, "Complete", True),
    ]


def test_carry_distance_uses_cleaned_coordinates(spark):
    end_locations = [[63, 44, 9], [60, 40], [126, 40], None]
    carries = [
        make_event(index, "Carry", {"end_location": end_location})
        for index, end_location in enumerate(end_locations)
    ]
    events_df = make_bronze_df(
        spark, "raw_events", *carries * 2, make_event(9, "carry")
    )
    assert values(
        silver_tables.build_carries(events_df),
        "index",
        "carry_end_x",
        "carry_end_y",
        "carry_distance",
    ) == [
        (0, 63, 44, 5),
        (1, 60, 40, 0),
        (2, None, 40, None),
        (3, None, None, None),
    ]


def test_event_deduplication_is_independent_of_input_order(spark):
    versions = [
        make_event(1, player=7, team=None),
        make_event(1, player=None, team=7),
        make_event(1, "Carry"),
    ]
    orderings = (versions[offset:] + versions[:offset] for offset in range(3))
    results = [
        values(
            silver_tables.build_base_events(
                make_bronze_df(spark, "raw_events", *ordering)
            )
        )
        for ordering in orderings
    ]
    assert len(results[0]) == 1 and results[0] == results[1] == results[2]


@pytest.fixture
def catalogued(spark):
    seasons = [
        {"competition_id": 43, "season_id": season_id} for season_id in (1, 1, 2, 3)
    ]
    file_contents = {
        "43/1.json": '[{"match_id": 7}, {"match_id": 7}, {"match_id": null}]',
        "43/1_2.json": '[{"match_id": 8}, {"match_',
        "43/2.json": '[{"match_id": 7, "competition": {"competition_id": 2}}, {"match_id": 9}]',
        "43/3.json": "",
        "43/4.json": '[{"match_id": 10}]',
    }
    landed_files = (
        {"file_path": f"matches/{name}", "content": content}
        for name, content in file_contents.items()
    )
    return feed(spark, "season_catalog", *seasons), feed(
        spark, "landed_files", *landed_files
    )


def test_season_is_due_when_no_non_empty_file_is_cached(catalogued):
    seasons = values(
        fetch.count_cached_season_files(*catalogued),
        "season_id",
        "season_count",
        "cached_files",
        "is_due",
    )
    assert seasons == [(1, 3, 2, False), (2, 3, 1, False), (3, 3, 0, True)]


def test_match_ids_are_discovered_from_valid_files_of_catalogued_seasons(catalogued):
    assert values(fetch.discover_match_ids(*catalogued)) == [
        (43, "7", 3, 2),
        (43, "9", 1, 1),
    ]


def test_fetch_attempt_gets_first_matching_status(spark):
    attempts = [
        {"existing_bytes": 5, "error_text": "ignored"},
        {"existing_bytes": 5, "force_refresh": True, "http_status": 200},
        {"existing_bytes": 0, "http_status": 200, "error_text": "cut off"},
        *[{"feed": "lineups", "http_status": 404}] * 2,
        {"feed": "lineups"},
    ]
    fetch_log_df = feed(
        spark,
        "fetch_log",
        *(
            {"run_id": 1, "feed": "events", "force_refresh": False} | row
            for row in attempts
        ),
    )
    assert values(fetch.build_coverage_report(fetch_log_df)) == [
        (1, None, 6, 1, 1, 2, 2),
        (1, "events", 3, 1, 1, 0, 1),
        (1, "lineups", 3, 0, 0, 2, 1),
    ]


def test_self_pass_counts_as_made_and_received_but_adds_no_partner(spark):
    passes = [
        build_pass_event(1, 2),
        build_pass_event(1, 2),
        build_pass_event(2, 1, location=[20, 99]),
        build_pass_event(3, None),
    ]
    assert values(
        passing.network_nodes(facts(spark, *passes, build_pass_event(4, 2, team=None)))
    ) == [
        ("1", 1, 1, 2, 1, 1, 40, 40),
        ("1", 1, 2, 0, 1, 1, None, None),
    ]


def test_final_third_and_box_boundaries_are_inclusive_for_passes(spark):
    payloads = [
        {"end_location": [80, 0]},
        {"end_location": [102, 18], "outcome": {"name": "Out"}},
        None,
        None,
    ]
    passes = [
        make_event(index, "Pass", payload) for index, payload in enumerate(payloads)
    ]
    assert values(passing.team_pass_summary(facts(spark, *passes * 2))) == [
        (1, 4, 3, 0.75, 2, 1)
    ]


def test_possession_uses_first_non_null_team_and_last_valid_location(spark):
    events = [
        make_event(1, None, team=2, possession_team=None),
        make_event(2, "Carry", id="a", location=[200, 0]),
        make_event(2, location=[30, 0], possession_team={"id": 2}),
        make_goal(5, location=[110, 40]),
        make_event(7, "Block", team=2, second=0),
        make_event(8, None, possession=2, possession_team=None),
    ]
    assert values(possessions.possession_sequences(facts(spark, *events * 2))) == [
        (
            "1",
            1,
            1,
            1,
            7,
            5,
            1,
            5,
            30,
            110,
            True,
            True,
            ["Carry", "Pass", "Shot", "Block"],
        ),
        ("1", 2, None, 8, 8, 1, 0, 0, None, None, False, False, []),
    ]


def test_teams_tied_on_points_and_goals_share_rank(spark):
    def make_match_result(
        match_id, home_team_id, away_team_id, score, last_updated=KICK_OFF
    ):
        team_fields = {
            "home_team": {"home_team_id": home_team_id},
            "away_team": {"away_team_id": away_team_id},
        }
        return match(
            match_id,
            home_score=score[0],
            away_score=score[1],
            last_updated=last_updated,
            **team_fields,
        )

    match_results = [
        make_match_result(1, 1, 2, (0, 9)),
        make_match_result(1, 1, 2, (2, 0), NEXT_DAY),
        make_match_result(2, 3, 4, (1, 1)),
    ]
    matches_df = feed(
        spark,
        "raw_matches",
        *match_results * 2,
        make_match_result(3, 1, 3, (None, 1)),
        make_match_result(4, 5, 5, (1, 0)),
    )
    assert [
        row[2:]
        for row in values(teams.season_standings(get_latest_matches(matches_df)))
    ] == [
        (1, 1, 1, 1, 0, 0, 2, 0, 3),
        (2, 4, 1, 0, 0, 1, 0, 2, 0),
        (3, 2, 1, 0, 1, 0, 1, 1, 1),
        (4, 2, 1, 0, 1, 0, 1, 1, 1),
    ]


def test_goal_at_substitution_time_counts_for_incoming_player(spark):
    lineup = make_lineup(
        make_squad_member(1, make_spell("00:00", "00:10")),
        make_squad_member(2, *[make_spell("00:10")] * 2),
        make_squad_member(3),
        make_squad_member(None),
    )
    shots = [
        make_goal(10),
        make_goal(10),
        make_event(5, "Shot", {"xg": 0.25}, team=2),
        make_goal(6, team=None),
    ]
    assert values(
        impact.on_pitch_impact(
            facts(spark, *shots), feed(spark, "raw_lineups", lineup, lineup)
        )
    ) == [
        (1, 1, 0, 0, 0, 0.25, 1, 0, 0.5, 0),
        (1, 2, 1, 0, 0.5, 0, 0, 0, 0, 0.25),
        (1, 3, 0, 0, 0, 0, 1, 0, 0.5, 0.25),
    ]


def test_features_do_not_leak_current_event_outcome_or_same_day_data(spark):
    match_dates = {1: "2024-05-01", 2: "2024-05-01", 3: "2024-05-02"}
    matches_df = feed(
        spark,
        "raw_matches",
        *(
            match(match_id, match_date=match_date, last_updated=KICK_OFF)
            for match_id, match_date in match_dates.items()
        ),
    )
    events = [
        make_event(1),
        make_event(1),
        make_event(1, "Pass", {"outcome": {"name": "Out"}}, match_id=2, location=None),
    ]
    events += [
        make_goal(1, match_id=3),
        make_event(2, match_id=3, team=2, player=2),
        make_event(3, "Carry", match_id=3),
    ]
    frames_df = feed(
        spark,
        "raw_frames",
        make_frame(
            1,
            make_frame_player(60, 1),
            make_frame_player(61, 1),
            make_frame_player(70, 1, teammate=True),
        ),
    )
    features_df = features.build_action_features(
        facts(spark, *events), frames_df, get_latest_matches(matches_df)
    )
    assert values(features_df, "* EXCEPT (event_type, team_id, player_id)") == [
        ("1", "e1", None, 0, 60, 1, None),
        ("2", "e1", None, 0, None, None, None),
        ("3", "e1", None, 0, 60, None, 0.5),
        ("3", "e2", None, -1, 60, None, None),
        ("3", "e3", "Shot", 1, 60, None, 0.5),
    ]


def test_season_rename_moves_match_to_new_partition_and_stale_record_is_ignored(
    spark, warehouse, tmp_path
):
    def upsert_match(season_name, last_updated):
        record = match(1, last_updated=last_updated) | {
            "season": {"season_name": season_name}
        }
        upsert_matches(warehouse, feed(spark, "raw_matches", record, record))

    upsert_match("2019/2020", KICK_OFF)
    assert list(tmp_path.glob("warehouse/match_dimension/*/season_name=2019%2F2020"))
    upsert_match(long_name := "Σεζόν " * 60, NEXT_DAY)
    upsert_match("2019/2020", KICK_OFF)
    assert values(
        read_matches(warehouse), "match_id", "competition_name", "season_name"
    ) == [("1", None, long_name)]
