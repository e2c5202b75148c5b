"""Test table consistency after a job fails and after it is rerun."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitchlake.plans.bronze import load_bronze
from pitchlake.plans.silver import refresh_silver
from pitchlake.sources import table as table_module
from tests.builders import make_bronze_df, make_event, match, values, write_files


@pytest.fixture
def stopped_in(monkeypatch):
    """Return a function that runs a job and injects a task failure while it writes the given table."""
    original_overwrite = table_module.overwrite_partitions

    def run_with_failure(table_name, job):
        def failing_overwrite(df, table_dir, *args):
            failing_df = df.withColumn(
                "match_id", F.raise_error("stopped").cast("string")
            )
            original_overwrite(
                failing_df if table_dir.uri.endswith(table_name) else df,
                table_dir,
                *args
            )

        with monkeypatch.context() as patch, pytest.raises(
            PySparkException, match="stopped"
        ):
            patch.setattr(table_module, "overwrite_partitions", failing_overwrite)
            job()

    return run_with_failure


def test_failed_bronze_load_leaves_no_table_partially_updated(
    warehouse, stopped_in, tmp_path
):
    def write_raw_files(version):
        feeds = {
            "events/1.json": [{"id": version}] * 2,
            "lineups/1.json": [{"team_name": version}],
        }
        return write_files(tmp_path / "raw", {"matches/43/1.json": [match(1)], **feeds})

    def read_bronze_values():
        return values(warehouse.read("bronze_events"), "id"), values(
            warehouse.read("bronze_lineups"), "team_name"
        )

    load_bronze(warehouse, write_raw_files("old"))
    stopped_in("bronze_lineups", lambda: load_bronze(warehouse, write_raw_files("new")))
    assert read_bronze_values() == ([("new",)] * 2, [("old",)])
    load_bronze(warehouse, write_raw_files("new"))
    assert read_bronze_values() == ([("new",)] * 2, [("new",)])


def test_failed_silver_refresh_loses_no_rows_and_rerun_adds_no_duplicates(
    spark, warehouse, stopped_in
):
    tables = ["silver_base_events", "silver_pass", "silver_carry"]

    def refresh(player):
        events_df = make_bronze_df(
            spark,
            "raw_events",
            make_event(1, player=player),
            make_event(2, "Carry", player=player),
        )
        refresh_silver(warehouse, {"events": events_df}, tables, parallelism=1)

    def read_player_ids():
        return [
            [player for (player,) in values(warehouse.read(name), "player_id")]
            for name in tables
        ]

    refresh(player=1)
    stopped_in("silver_pass", lambda: refresh(player=2))
    assert read_player_ids() == [[2, 2], [1], [1]]
    refresh(player=2)
    assert read_player_ids() == [[2, 2], [2], [2]]
