"""Test the physical plan properties needed to scale: pruned scans, few shuffles and no Cartesian products."""

import re

import pytest

from pitchlake.analytics import queries as analytics
from pitchlake.cli import REPORTS
from pitchlake.limits import MAX_GROUP_ROWS
from pitchlake.plans import silver_tables
from pitchlake.plans.bronze_feeds import inspect_feeds
from pitchlake.plans.silver import refresh_silver
from pitchlake.sources.feed_tables import listed_delivery, read_table_with_merged_schema
from pitchlake.sources.raw_folder import LandingZone
from pitchlake.sources.schemas import RAW_TABLE_BY_FEED
from pitchlake.sources.versions import add_null_listing
from tests.builders import table, write_files

MAX_SHUFFLES = {
    "flatten_event_records": 0,
    "defensive_line_gaps": 1,
    "frame_proximity": 1,
    "goal_assists": 1,
    "possession_sequences": 1,
    "related_event_links": 1,
    "shot_frame_geometry": 1,
    "event_sequence_audit": 2,
    "game_state_splits": 2,
    "passing_network_edges": 2,
    "team_pass_summary": 2,
    "match_kpis": 3,
    "player_match_kpis": 3,
}


@pytest.fixture
def plan_of(configure, capsys):
    """Return a function that captures a physical plan, with auto-broadcast disabled to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_query_runs_in_jvm_within_shuffle_limit(spark, plan_of, small_data, name):
    plan = plan_of(REPORTS[name](spark, small_data))
    assert count_shuffles(plan) <= MAX_SHUFFLES[name]
    assert not re.search(
        "Python|Arrow|SinglePartition|Broadcast|CartesianProduct", plan
    )


def test_event_type_table_pushes_down_filter_and_prunes_other_payloads(
    spark, plan_of, small_data
):
    plan = plan_of(
        silver_tables.build_carries(listed_delivery(spark, small_data, "raw_events"))
    )
    assert "EqualTo(type.name,Carry)" in plan
    assert "carry:struct" in plan and "pass:struct" not in plan


def test_analytics_query_prunes_unused_nested_fields(spark, plan_of, small_data):
    plan = plan_of(analytics.passing_network_edges(spark, small_data))
    assert "EqualNullSafe(type.name,Pass)" in plan
    assert "player:struct<id:bigint>" in plan and "location:array" not in plan


def test_read_lists_only_requested_competition_partitions(spark, warehouse):
    partitioned_table = warehouse.table("t")
    partitioned_table.replace_partitions(
        table(spark, "competition_id int, v int", [(4, 1), (43, 2), (None, 3)])
    )
    assert [
        file.split("/")[-2] for file in partitioned_table.read([4, 5]).inputFiles()
    ] == ["competition_id=4"]
    assert [
        partitioned_table.read(competition_ids).count()
        for competition_ids in ([None], [5], [])
    ] == [1, 0, 0]


def test_feed_ingestion_shuffles_file_list_but_not_records(
    spark, plan_of, warehouse, tmp_path
):
    landing_zone = LandingZone(
        spark,
        write_files(
            tmp_path / "raw", {f"events/{n}.json": [{"id": "a"}] for n in (1, 2)}
        ),
    )
    listings_df = table(
        spark,
        "match_id string, competition_id int, season_id int",
        [("1", 43, 1), ("2", 2, 1)],
    )
    _, (batch,) = inspect_feeds(warehouse, landing_zone, ["events"], listings_df)
    post_read_plan, _, pre_read_plan = plan_of(batch.records()).partition("MapInArrow")
    assert (
        count_shuffles(post_read_plan) == 0
        and "Join" not in post_read_plan + pre_read_plan
    )


@pytest.mark.parametrize("name", silver_tables.SILVER_TABLES)
def test_initial_silver_load_uses_one_shuffle(
    spark, plan_of, warehouse, small_data, monkeypatch, name
):
    written_dfs = []
    feed = silver_tables.SILVER_TABLES[name].feed
    monkeypatch.setattr(
        "pitchlake.sources.table.overwrite_partitions",
        lambda df, *_: written_dfs.append(df),
    )
    refresh_silver(
        warehouse,
        {
            feed: add_null_listing(
                read_table_with_merged_schema(
                    spark, small_data, RAW_TABLE_BY_FEED[feed]
                )
            )
        },
        [name],
    )
    plan = plan_of(*written_dfs)
    assert count_shuffles(plan) == 1
    assert name != "silver_360_frames" or plan.index("posexplode") < plan.index(
        "Exchange"
    )


def test_skewed_match_is_written_by_multiple_tasks(spark, configure, warehouse):
    configure(MAX_GROUP_ROWS.setting, 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    events_df = spark.range(20_000).selectExpr(
        "'1' AS match_id", "md5(string(id)) AS id", "id AS index"
    )
    refresh_silver(
        warehouse, {"events": add_null_listing(events_df)}, ["silver_base_events"]
    )
    silver_df = warehouse.read("silver_base_events")
    assert silver_df.count() == 20_000 and len(silver_df.inputFiles()) >= 8
