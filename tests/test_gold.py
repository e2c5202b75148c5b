"""Tests for building gold tables from silver and refreshing them incrementally after corrections."""

import pytest

from pitchlake.analytics.facts import FieldNames
from pitchlake.plans import gold, silver
from pitchlake.plans.silver_views import reconstruct_feeds, read_silver_tables
from pitchlake.sources.warehouse import Warehouse
from tests.builders import (
    KICK_OFF,
    NEXT_DAY,
    make_frame_player,
    make_bronze_df,
    list_data_files,
    make_event,
    feed,
    make_frame,
    make_goal,
    make_lineup,
    make_squad_member,
    make_spell,
    values,
)

GOLD_TABLES = ["gold_match_kpis", "gold_passing_edges"]
EVENT_TABLES = ["silver_base_events", "silver_pass", "silver_shot"]
LINEUP_TABLES = ["silver_match_lineups", "silver_match_player_positions"]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), matches_per_block=2)


@pytest.fixture
def store_events(spark, warehouse):
    def store(*events, tables=EVENT_TABLES, loaded_at=KICK_OFF):
        silver.refresh_silver(
            warehouse,
            {"events": make_bronze_df(spark, "raw_events", *events)},
            tables,
            loaded_at=loaded_at,
        )

    return store


def test_correction_replaces_match_and_rewrites_only_affected_files(
    warehouse, store_events, tmp_path
):
    passes = [
        make_event(1, "Pass", {"recipient": {"id": 2}}, match_id=match_id)
        for match_id in range(10)
    ]
    store_events(*passes, *passes)
    assert (
        gold.refresh_gold(warehouse, [*GOLD_TABLES, "gold_player_kpis"]).refreshed
        == GOLD_TABLES
    )
    files_before = {
        name: list_data_files(tmp_path / name)
        for name in ("silver_base_events", *GOLD_TABLES)
    }

    store_events(make_goal(1, team=5), loaded_at=NEXT_DAY)
    for _ in range(2):
        gold.refresh_gold(warehouse, GOLD_TABLES, changed_since=NEXT_DAY)
    overview_df = gold.build_match_overview(
        warehouse, "competition_id", "passes", "goals", "network_edges"
    )
    assert values(overview_df) == [
        (str(n), *((5, 43, 0, 1, 0) if n == 1 else (1, 43, 1, 0, 1))) for n in range(10)
    ]
    assert warehouse.read("gold_passing_edges").filter("match_id = '1'").isEmpty()
    assert [
        (len(old_files), len(old_files - list_data_files(tmp_path / name)))
        for name, old_files in files_before.items()
    ] == [(5, 1)] * 3


def test_correction_to_shot_table_alone_updates_goals(warehouse, store_events):
    store_events(make_event(1, "Shot", {"outcome": {"name": "Saved"}, "xg": 0.25}))
    gold.refresh_gold(warehouse, GOLD_TABLES[:1])
    store_events(make_goal(1), tables=["silver_shot"], loaded_at=NEXT_DAY)
    gold.refresh_gold(warehouse, GOLD_TABLES[:1], changed_since=NEXT_DAY)
    assert values(
        gold.build_match_overview(warehouse, "goals", "xg", "tracked_events")
    ) == [("1", 1, 1, 0.5, 0)]


def test_frame_correction_that_removes_players_updates_gold(
    spark, warehouse, store_events
):
    store_events(
        *(make_event(index, "Pass", {"end_location": [100, 40]}) for index in (1, 2))
    )
    original_frames = [
        make_frame(
            index,
            make_frame_player(70, 1),
            make_frame_player(80, 1),
            make_frame_player(90, 1),
        )
        for index in (1, 2)
    ]
    silver.refresh_silver(
        warehouse,
        {"three_sixty": make_bronze_df(spark, "raw_frames", *original_frames)},
        loaded_at=KICK_OFF,
    )
    gold.refresh_gold(warehouse, ["gold_line_breaks"])
    assert values(warehouse.read("gold_line_breaks"), "bypassed") == [(3,), (3,)]

    corrections_df = make_bronze_df(
        spark,
        "frame_corrections",
        make_frame(1, make_frame_player(70, 1)),
        make_frame(2),
    )
    silver.apply_frame_corrections(warehouse, corrections_df, NEXT_DAY)
    gold.refresh_gold(warehouse, ["gold_line_breaks"], changed_since=NEXT_DAY)
    assert values(warehouse.read("gold_line_breaks"), "event_id", "bypassed") == [
        ("e1", 1),
        ("e2", 0),
    ]


def test_reconstructed_lineups_exclude_removed_players_and_spells(spark, warehouse):
    def read_current_lineups():
        lineups_df = reconstruct_feeds(read_silver_tables(warehouse))["lineups"]
        return values(
            lineups_df,
            "team_id",
            "lineup.player_id",
            "flatten(array_compact(lineup.positions)).`from`",
        )

    initial_lineups = [
        make_lineup(
            make_squad_member(1, make_spell("00:00"), make_spell("10:00")),
            make_squad_member(2),
        ),
        make_lineup(make_squad_member(3), team=2),
    ]
    for loaded_at, lineups in (
        (KICK_OFF, initial_lineups),
        (NEXT_DAY, [make_lineup(make_squad_member(1, make_spell("10:00")))]),
    ):
        batch = {"lineups": make_bronze_df(spark, "raw_lineups", *lineups)}
        silver.refresh_silver(warehouse, batch, LINEUP_TABLES, loaded_at=loaded_at)
    assert warehouse.read("silver_match_lineups").count() == 3
    assert read_current_lineups() == [(1, [1], ["10:00"]), (2, [3], [])]

    silver.upsert_team_sheets(
        warehouse, feed(spark, "raw_lineups", make_lineup(team=2))
    )
    assert read_current_lineups() == [(1, [1], ["10:00"]), (2, [], [])]


def test_xg_and_recipient_field_names_are_configurable(spark, warehouse):
    events_df = make_bronze_df(
        spark, "raw_events", make_event(1), make_event(2, "Shot")
    ).selectExpr(
        "* EXCEPT (shot, pass)",
        "struct(0.4D AS provider_xg) AS shot",
        "struct(struct(7L AS id) AS receiver) AS pass",
    )
    silver.refresh_silver(warehouse, {"events": events_df}, EVENT_TABLES)
    assert gold.refresh_gold(warehouse, GOLD_TABLES).missing_fields == [
        "shot.xg",
        "pass.recipient",
    ]
    assert (
        gold.refresh_gold(
            warehouse, GOLD_TABLES, fields=FieldNames("provider_xg", "receiver")
        ).missing_fields
        == []
    )
    assert values(gold.build_match_overview(warehouse, "xg", "network_edges")) == [
        ("1", 1, 0.4, 1)
    ]


def test_refresh_is_noop_without_events(warehouse):
    assert gold.refresh_gold(warehouse).refreshed == []
    assert gold.build_match_overview(warehouse, "goals", "possessions").isEmpty()
