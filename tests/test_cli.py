"""End-to-end tests for the pipeline and reports, run through the CLI."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchlake.cli import REPORTS, main
from pitchlake.operators.cleaning import drop_audit_columns
from pitchlake.plans.gold import GOLD_TABLES
from pitchlake.plans.silver_tables import SILVER_TABLES
from tests.builders import (
    make_frame_player,
    make_event,
    make_frame,
    make_goal,
    make_lineup,
    match,
    make_squad_member,
    make_spell,
    values,
    write_files,
)
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")

BACK_FOUR = [make_frame_player(100, y) for y in (10, 30, 50, 70)]
FILES = {
    "matches/43/1.json": [match(1)],
    "events/1.json": [
        make_event(1, "Pass", {"recipient": {"id": 2}, "end_location": [105, 40]}),
        make_event(2, "Ball Receipt*", player=2),
        make_event(3, "Carry", player=2),
        make_event(4, "Pressure", team=2, player=3),
        make_goal(5, player=2),
    ],
    "lineups/1.json": [
        make_lineup(
            make_squad_member(1, make_spell("00:00")),
            make_squad_member(2),
            make_squad_member(None),
        )
    ],
    "three_sixty/1.json": [
        make_frame(1, *BACK_FOUR),
        make_frame(2, *BACK_FOUR),
        make_frame(3),
    ],
}


@pytest.fixture
def run(capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_pipeline_builds_all_tables_and_is_idempotent(run, warehouse, tmp_path):
    raw_args = ("--raw", write_files(tmp_path / "raw", FILES))
    warehouse_args = ("--warehouse", warehouse.root)

    def snapshot_tables():
        return {
            name: values(drop_audit_columns(warehouse.read(name)))
            for name in (*SILVER_TABLES, *GOLD_TABLES)
        }

    report = json.loads(run("load", *raw_args, *warehouse_args, "--gold"))
    assert (report["silver"]["refreshed"], report["gold"]["refreshed"]) == (
        list(SILVER_TABLES),
        list(GOLD_TABLES),
    )
    initial_snapshot = snapshot_tables()
    assert all(initial_snapshot.values())
    assert values(
        warehouse.read("gold_player_kpis"), "player_id", "box_passes", "goals"
    ) == [(1, 1, 0), (2, 0, 1)]
    assert values(
        warehouse.read("silver_shot"),
        "endswith(_bronze_file_path, 'raw/events/1.json')",
    ) == [(True,)]

    reload_report = json.loads(
        run("bronze", *raw_args, *warehouse_args, "--competition", 43)
    )
    assert reload_report["skipped"] == [43]
    run("silver", *warehouse_args, "--since", reload_report["loaded_at"])
    run("gold", *warehouse_args, "--since", reload_report["loaded_at"])
    assert snapshot_tables() == initial_snapshot
    assert values(
        warehouse.read("silver_pass"), "_silver_updated_at > _silver_inserted_at"
    ) == [(True,)]

    run("features", *warehouse_args)
    features = values(
        warehouse.read("gold_action_features"),
        "event_id",
        "previous_type",
        "opponents_ahead",
    )
    assert features == [("e1", None, 4), ("e3", "Pass", None), ("e5", "Carry", None)]
    assert "tracked_events" in run("overview", *warehouse_args)


def test_warehouse_reports_match_feed_table_reports(
    run, spark, warehouse, odd_data, tmp_path
):
    run("import-tables", "--data", odd_data, "--warehouse", warehouse.root)
    run("silver", "--warehouse", warehouse.root)
    for name in (
        "team_shot_profile",
        "season_standings",
        "team_rolling_form",
        "passing_network_pagerank",
    ):
        run("report", name, "--warehouse", warehouse.root, "--output", tmp_path / name)
        assert_same_rows(
            pq.read_table(tmp_path / name), REPORTS[name](spark, odd_data).toArrow()
        )
    with pytest.raises(SystemExit, match="needs --data"):
        run("report", "lineup_audit", "--warehouse", warehouse.root)


def test_load_skips_tables_with_missing_feed(run, warehouse, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw",
        {name: FILES[name] for name in ("matches/43/1.json", "lineups/1.json")},
    )
    report = json.loads(run("load", "--raw", raw_dir, "--warehouse", warehouse.root))
    assert report["silver"]["refreshed"] == [
        "silver_match_lineups",
        "silver_match_player_positions",
    ]
    assert "silver_360_frames" in report["silver"]["without_feed"]


def test_silver_refresh_reads_streamed_bronze_tables(run, warehouse, tmp_path):
    run(
        "stream",
        "--raw",
        write_files(tmp_path / "raw", FILES),
        "--warehouse",
        warehouse.root,
        "--feeds",
        "lineups",
    )
    run("silver", "--warehouse", warehouse.root, "--competition", 43)
    assert values(warehouse.read("silver_match_lineups"), "player_id") == [
        (None,),
        (1,),
        (2,),
    ]


def test_inventory_reports_zero_rows_for_missing_tables(run, tmp_path):
    run("inventory", "--warehouse", tmp_path / "new", "--output", tmp_path / "counts")
    assert {"table_name": "silver_pass", "row_count": 0} in pq.read_table(
        tmp_path / "counts"
    ).to_pylist()


def test_report_is_printed_to_stdout(run, small_data):
    assert "table_rank" in run("report", "season_standings", "--data", small_data)


def test_every_report_is_listed_with_a_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("reports").splitlines())
    assert set(descriptions) == set(REPORTS)
    assert "None" not in descriptions.values()


def test_every_report_is_documented():
    report_docs = (Path(__file__).parents[1] / "docs/reports.md").read_text()
    assert [name for name in REPORTS if f"`{name}`" not in report_docs] == []
