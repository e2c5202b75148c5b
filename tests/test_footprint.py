"""Tests for how shuffles, disk usage and task sizes scale with input size."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitchlake.analytics.facts import build_event_facts, build_match_ordering
from pitchlake.analytics.possessions import possession_sequences
from pitchlake.limits import MAX_BROADCAST_BYTES, MAX_TASK_ROWS
from pitchlake.plans import gold
from pitchlake.plans.silver import refresh_silver, upsert_team_sheets
from pitchlake.plans.silver_tables import conform_events
from pitchlake.quality.feeds import audit_event_sequence
from pitchlake.quality.links import related_event_links
from pitchlake.runtime import materialize, get_shared_dir
from pitchlake.sources.feed_tables import listed_delivery
from pitchlake.sources.layout import BY_COMPETITION_AND_MATCH, PartitionLayout
from pitchlake.sources.overwrite import overwrite_partitions
from pitchlake.sources.raw_folder import LandingZone
from pitchlake.sources.versions import get_latest_matches
from pitchlake.streaming.runner import await_streams, start
from tests.builders import make_bronze_df, make_event, feed, write_files


def records(spark, count, value, step=1):
    columns = (
        "1 AS competition_id",
        "string(id div 100 * 1000) AS match_id",
        "id",
        f"'{value}' AS v",
    )
    return spark.range(0, count, step).selectExpr(*columns)


def generate_events(spark, num_matches, events_per_match):
    match_columns = (
        "1 AS competition_id",
        "1 AS season_id",
        f"string(id % {num_matches} * 1000) AS match_id",
    )
    return spark.range(num_matches * events_per_match).selectExpr(
        *match_columns, "md5(string(id)) AS id", "id AS index"
    )


def get_max_partition_rows(df):
    return (
        df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan and the largest partition's row count for each table write."""
    writes = []

    def spy_overwrite_partitions(df, *args):
        writes.append(
            (
                df._jdf.queryExecution().executedPlan().toString(),
                get_max_partition_rows(df),
            )
        )
        overwrite_partitions(df, *args)

    monkeypatch.setattr(
        "pitchlake.sources.table.overwrite_partitions", spy_overwrite_partitions
    )
    return writes


def test_full_upsert_uses_one_shuffle_and_leaves_no_temp_files(
    spark, configure, warehouse, written
):
    configure(MAX_TASK_ROWS.setting, 200)
    target_table = warehouse.table("t", BY_COMPETITION_AND_MATCH)
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    target_table.replace_partitions(records(spark, 500, "old"))
    paths_before = {
        *shared_dir.glob("rows-*"),
        *shared_dir.glob("rdd-*"),
        *shared_dir.glob("*/rdd-*"),
    }
    target_table.upsert(records(spark, 500, "new"), ["match_id", "id"])
    plan, max_partition_rows = written[-1]
    assert len(re.findall(r"\bExchange ", plan)) == 1 and max_partition_rows <= 200
    assert {
        *shared_dir.glob("rows-*"),
        *shared_dir.glob("rdd-*"),
        *shared_dir.glob("*/rdd-*"),
    } <= paths_before
    assert target_table.read().groupBy("v").count().collect() == [("new", 500)]


def test_upsert_does_not_shuffle_unchanged_rows_when_keys_exceed_broadcast_limit(
    spark, configure, warehouse, written
):
    configure(MAX_BROADCAST_BYTES.setting, 2000)
    target_table = warehouse.table("t", BY_COMPETITION_AND_MATCH)
    target_table.replace_partitions(records(spark, 1000, "old"))
    target_table.upsert(records(spark, 1100, "new", step=10), ["match_id", "id"])
    assert re.search("BroadcastHashJoin .* LeftAnti", written[-1][0])
    assert sorted(target_table.read().groupBy("v").count().collect()) == [
        ("new", 110),
        ("old", 900),
    ]


def test_silver_is_filtered_to_changed_matches_without_a_shuffle(
    spark, configure, warehouse, monkeypatch, capsys
):
    loaded_at = refresh_silver(
        warehouse, {"events": generate_events(spark, 2, 20_000)}, ["silver_base_events"]
    ).loaded_at
    warehouse.table("gold_match_kpis").replace_partitions(records(spark, 1, "old"))
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    monkeypatch.setattr(
        gold,
        "_build",
        lambda _, __, silver, *___: silver["silver_base_events"].explain(),
    )
    gold.refresh_gold(warehouse, ["gold_match_kpis"], changed_since=loaded_at)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not re.search(r"\bExchange ", plan)


def test_stream_uses_fewer_tasks_than_input_files(spark, warehouse, tmp_path):
    num_files = 40 + 4 * spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    landing_zone = LandingZone(
        spark,
        write_files(
            tmp_path / "raw",
            {f"events/{n}.json": [{"id": "a"}] for n in range(num_files)},
        ),
    )
    query = start(
        landing_zone.text_stream("events").writeStream.format("noop"),
        warehouse,
        "texts",
    )
    await_streams(query)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    assert (
        0
        < sum(
            tracker.getStageInfo(stage).numTasks
            for job in jobs
            for stage in job.stageIds
        )
        < num_files
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == num_files


def test_link_classification_has_bounded_partition_size(spark, configure):
    configure(MAX_TASK_ROWS.setting, 100)
    links_df = related_event_links(
        conform_events(
            generate_events(spark, 1000, 3).withColumn("related_events", F.array("id"))
        )
    )
    assert links_df.count() == 3000 and get_max_partition_rows(links_df) <= 200


def test_frame_player_write_has_bounded_partition_size(
    spark, configure, warehouse, written
):
    configure(MAX_TASK_ROWS.setting, 44)
    freeze_frame_expr = (
        "array_repeat(named_struct('location', array(1D, 2D)), 22) AS freeze_frame"
    )
    frames_df = generate_events(spark, 24, 1).selectExpr(
        "competition_id", "match_id", "id AS event_uuid", freeze_frame_expr
    )
    refresh_silver(warehouse, {"three_sixty": frames_df}, ["silver_360_frames"])
    assert (
        warehouse.read("silver_360_frames").count() == 24 * 22
        and written[-1][1] <= 8 * 22
    )


def test_match_ordering_has_bounded_partition_size(spark, configure):
    configure(MAX_TASK_ROWS.setting, 100)
    events_df = generate_events(spark, 1000, 3)
    assert (
        get_max_partition_rows(build_match_ordering(events_df).gathered(events_df))
        <= 200
    )


def test_season_partitioned_write_does_not_sort_before_shuffle(
    spark, warehouse, written
):
    season_layout = PartitionLayout(["competition_id", "season_id"])
    refresh_silver(
        warehouse,
        {"events": generate_events(spark, 4, 5)},
        ["silver_base_events"],
        layout=season_layout,
    )
    assert "Sort" not in written[-1][0].rpartition("Exchange")[2]
    assert warehouse.read("silver_base_events").count() == 20


def get_shuffle_partition_counts(plan):
    return {
        int(num_partitions)
        for num_partitions in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan
        )
    }


@pytest.fixture
def staged(monkeypatch):
    """Capture the input DataFrames that gold builds materialize."""
    inputs = []

    def spy_materialize(df):
        inputs.append(df)
        return materialize(df)

    monkeypatch.setattr(gold, "materialize", spy_materialize)
    return inputs


def test_passing_network_build_prunes_unused_columns_and_tables(
    spark, warehouse, staged
):
    events_df = make_bronze_df(
        spark,
        "raw_events",
        make_event(1, "Pass", {"recipient": {"id": 2}}),
        make_event(2, "Carry"),
    )
    refresh_silver(
        warehouse,
        {"events": events_df},
        ["silver_base_events", "silver_pass", "silver_carry"],
    )
    gold.refresh_gold(warehouse, ["gold_passing_edges"])
    (facts_df,) = staged
    assert facts_df.count() == 2 and len(facts_df.columns) == 6
    assert not any("silver_carry" in path for path in facts_df.inputFiles())
    assert warehouse.read("gold_passing_edges").select(
        "recipient_id", "pass_count"
    ).collect() == [(2, 1)]


def test_gold_shuffle_partitions_scale_with_event_count(
    spark, configure, warehouse, written
):
    refresh_silver(
        warehouse, {"events": generate_events(spark, 2, 100)}, ["silver_base_events"]
    )
    configure(MAX_TASK_ROWS.setting, 10)
    gold.refresh_gold(warehouse, ["gold_match_kpis"])
    assert get_shuffle_partition_counts(written[-1][0]) == {21}
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_corrected_events_are_merged_without_shuffling_unchanged_rows(
    spark, configure, warehouse, written
):
    configure(MAX_BROADCAST_BYTES.setting, 2000)
    table_name = "silver_base_events"
    events_df = generate_events(spark, 4, 250)
    refresh_silver(warehouse, {"events": events_df}, [table_name])
    refresh_silver(
        warehouse,
        {"events": events_df.filter("index < 100").withColumn("duration", F.lit(1.0))},
        [table_name],
    )
    assert re.search("BroadcastHashJoin .* LeftAnti", written[-1][0])
    assert sorted(
        warehouse.read(table_name).groupBy("event_duration").count().collect()
    ) == [(0.0, 900), (1.0, 100)]


def test_shuffle_partitions_scale_with_frame_count(
    spark, configure, warehouse, written
):
    configure(MAX_TASK_ROWS.setting, 220)
    freeze_frame_expr = (
        "array_repeat(named_struct('location', array(1D, 2D)), 22) AS freeze_frame"
    )
    frames_df = generate_events(spark, 2, 500).selectExpr(
        "competition_id", "match_id", "id AS event_uuid", freeze_frame_expr
    )
    refresh_silver(warehouse, {"three_sixty": frames_df}, ["silver_360_frames"])
    assert (
        min(get_shuffle_partition_counts(written[-1][0])) >= 100
        and warehouse.read("silver_360_frames").count() == 22_000
    )


def test_sequence_audit_has_bounded_matches_per_partition(spark, configure):
    configure(MAX_TASK_ROWS.setting, 100)
    events_df = generate_events(spark, 1000, 3).withColumn(
        "received_at", F.timestamp_seconds("index")
    )
    audit_df = audit_event_sequence(conform_events(events_df))
    assert (
        audit_df.filter("event_count = 3").count() == 1000
        and get_max_partition_rows(audit_df) * 3 <= 200
    )


def test_player_kpi_build_prunes_descriptive_string_columns(spark, warehouse, staged):
    events_df = make_bronze_df(spark, "raw_events", make_event(1, "Pass", player=7))
    refresh_silver(
        warehouse, {"events": events_df}, ["silver_base_events", "silver_pass"]
    )
    lineup = {"match_id": 1, "team_id": 1, "lineup": [{"player_id": 7}]}
    upsert_team_sheets(warehouse, feed(spark, "raw_lineups", lineup))
    gold.refresh_gold(warehouse, ["gold_player_kpis"])
    (facts_df,) = (df for df in staged if "event_id" in df.columns)
    assert [name for name, dtype in facts_df.dtypes if dtype == "string"] == [
        "match_id",
        "event_id",
    ]
    assert warehouse.read("gold_player_kpis").select(
        "player_id", "passes"
    ).collect() == [(7, 1)]


def test_action_feature_shuffle_partitions_scale_with_event_count(
    spark, configure, warehouse, written
):
    configure(MAX_TASK_ROWS.setting, 2)
    facts_df = build_event_facts(
        feed(spark, "raw_events", *(make_event(index, "Pass") for index in range(40)))
    )
    gold.write_action_features(
        warehouse,
        facts_df,
        feed(spark, "raw_frames"),
        get_latest_matches(feed(spark, "raw_matches")),
    )
    assert (
        get_shuffle_partition_counts(written[-1][0]) == {21}
        and warehouse.read(gold.FEATURES_TABLE).count() == 40
    )


def test_possession_aggregation_has_bounded_partition_size(spark, configure):
    configure(MAX_TASK_ROWS.setting, 100)
    events_df = conform_events(
        generate_events(spark, 1000, 3).withColumn("possession", F.col("index"))
    )
    sequences_df = possession_sequences(build_event_facts(events_df))
    assert sequences_df.count() == 3000 and get_max_partition_rows(sequences_df) <= 200


def test_frames_are_joined_to_matches_with_a_broadcast_join(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    for name in ("raw_matches", "raw_frames"):
        spark.range(3).toDF("match_id").write.parquet(str(tmp_path / f"{name}.parquet"))
    joined_df = listed_delivery(spark, str(tmp_path), "raw_frames")
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
        and joined_df.count() == 3
    )
