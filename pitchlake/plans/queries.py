"""Download reports and table builds over a directory of feed tables. Each takes ``(spark, data_dir)``.

The builds write to a new warehouse in the session's shared directory and return the stored results.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.analytics.facts import read_facts
from pitchlake.analytics.teams import TEAM_MATCH_KEY
from pitchlake.operators.cleaning import (
    INSERTED_AT,
    UPDATED_AT,
    clean_records,
    drop_audit_columns,
)
from pitchlake.operators.keyed import attach, first_per_key
from pitchlake.plans import fetch, gold, silver
from pitchlake.plans.match_dimension import read_matches, upsert_matches
from pitchlake.plans.silver_tables import EVENT_TABLES, LINEUP_KEY, SILVER_TABLES
from pitchlake.sources.feed_tables import (
    listed_delivery,
    read_table_with_merged_schema,
    read_table,
)
from pitchlake.sources.layout import PartitionLayout
from pitchlake.sources.schemas import RAW_TABLE_BY_FEED
from pitchlake.sources.versions import (
    SEASON_KEY,
    get_earliest_matches,
    get_latest_corrections,
    get_latest_matches,
    find_relisted_matches,
    join_listings,
    add_null_listing,
)
from pitchlake.sources.warehouse import Warehouse


def competition_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each competition's seasons and which of them have no cached season file."""
    catalog, files = (
        read_table(spark, data_dir, name) for name in ("season_catalog", "landed_files")
    )
    return fetch.count_cached_season_files(catalog, files)


def discover_match_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches listed in the cached files of each competition's catalogued seasons."""
    catalog, files = (
        read_table(spark, data_dir, name) for name in ("season_catalog", "landed_files")
    )
    return fetch.discover_match_ids(catalog, files)


def feed_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved, skipped, missing and failed files for each download run."""
    return fetch.build_coverage_report(read_table(spark, data_dir, "fetch_log"))


def fetch_retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed files whose latest download failed, and when they started failing."""
    return fetch.build_retry_backlog(read_table(spark, data_dir, "fetch_log"))


def flatten_event_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten full event records and apply the generic cleaning steps."""
    return clean_records(
        drop_audit_columns(read_table_with_merged_schema(spark, data_dir, "raw_events"))
    )


def _build_silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    feed = SILVER_TABLES[name].feed
    silver.refresh_silver(
        warehouse,
        {feed: listed_delivery(spark, data_dir, RAW_TABLE_BY_FEED[feed])},
        [name],
    )
    return drop_audit_columns(warehouse.read(name))


def silver_base_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of all events, flattened and cleaned."""
    return _build_silver_table(spark, data_dir, "silver_base_events")


def silver_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pass table, with flags for completion, entering the final third and ending in the box."""
    return _build_silver_table(spark, data_dir, "silver_pass")


def silver_ball_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ball receipt table, with a completion flag."""
    return _build_silver_table(spark, data_dir, "silver_ball_receipt")


def silver_shot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shot table, with end location, goal flag and the distance the ball travelled."""
    return _build_silver_table(spark, data_dir, "silver_shot")


def silver_shot_freeze_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of players in each shot's freeze frame."""
    return _build_silver_table(spark, data_dir, "silver_shot_freeze_frame")


def silver_carry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the carry table, with end location and distance."""
    return _build_silver_table(spark, data_dir, "silver_carry")


def silver_defensive_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide table of the seven defensive event types and their flattened payloads."""
    return _build_silver_table(spark, data_dir, "silver_defensive_action")


def silver_match_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of each match's squad members, with played and starter flags and starting position."""
    return _build_silver_table(spark, data_dir, "silver_match_lineups")


def silver_match_player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the position table, with one row per spell a player spent in one position."""
    return _build_silver_table(spark, data_dir, "silver_match_player_positions")


def silver_360_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tracking table, with one row per visible player per frame."""
    return _build_silver_table(spark, data_dir, "silver_360_frames")


def silver_upsert_corrections(
    spark: SparkSession,
    data_dir: str,
    loaded_at: datetime = datetime(2025, 8, 1, tzinfo=UTC),
    corrected_at: datetime = datetime(2025, 8, 2, tzinfo=UTC),
) -> DataFrame:
    """Load the original events, upsert their corrections in a later load, and return the event table."""
    warehouse = Warehouse.scratch(spark)
    name = "silver_base_events"
    events = listed_delivery(spark, data_dir, "raw_events")
    corrections = get_latest_corrections(
        listed_delivery(spark, data_dir, "event_corrections")
    )
    silver.refresh_silver(warehouse, {"events": events}, [name], loaded_at=loaded_at)
    silver.refresh_silver(
        warehouse, {"events": corrections}, [name], loaded_at=corrected_at
    )
    return warehouse.read(name).select(
        *(
            "competition_id",
            "match_id",
            "event_id",
            "index",
            "event_type",
            "player_id",
            "team_id",
        ),
        *(
            "start_x",
            "start_y",
            "is_under_pressure",
            "event_duration",
            INSERTED_AT,
            UPDATED_AT,
        ),
    )


def silver_upsert_mapped_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking table after upserting corrected frames, whose key column has a different name."""
    warehouse = Warehouse.scratch(spark)
    name = "silver_360_frames"
    silver.refresh_silver(
        warehouse,
        {"three_sixty": listed_delivery(spark, data_dir, "raw_frames")},
        [name],
    )
    report = silver.apply_frame_corrections(
        warehouse, listed_delivery(spark, data_dir, "frame_corrections")
    )
    flagged = warehouse.read(name).withColumn(
        "is_corrected", F.col(UPDATED_AT) == report.loaded_at
    )
    return drop_audit_columns(flagged).drop("visible_area")


def silver_upsert_relisted_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per partition and match after moving relisted matches to their new partitions."""
    warehouse = Warehouse.scratch(spark)
    name = "silver_base_events"
    events = read_table_with_merged_schema(spark, data_dir, "raw_events")
    matches = read_table(spark, data_dir, "raw_matches")
    initial_events = join_listings(events, get_earliest_matches(matches))
    silver.refresh_silver(
        warehouse,
        {"events": initial_events},
        [name],
        layout=PartitionLayout(SEASON_KEY),
    )
    report = silver.refresh_silver(
        warehouse,
        {"events": join_listings(events, find_relisted_matches(matches))},
        [name],
    )
    was_moved = F.bool_or(F.col(UPDATED_AT) == report.loaded_at).alias("was_moved")
    return (
        warehouse.read(name)
        .groupBy(*SEASON_KEY, "match_id")
        .agg(F.count("*").alias("row_count"), was_moved)
    )


def silver_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stale rows left in type-specific silver tables when a correction changes an event's type."""
    events, corrections = (
        read_table(spark, data_dir, name)
        for name in ("raw_events", "event_corrections")
    )
    return silver.find_stale_rows(events, corrections)


def silver_upsert_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert redelivered lineups and return the squad table with each player's spell counts."""
    warehouse = Warehouse.scratch(spark)
    tables = ["silver_match_lineups", "silver_match_player_positions"]
    silver.refresh_silver(
        warehouse, {"lineups": listed_delivery(spark, data_dir, "raw_lineups")}, tables
    )
    corrections = get_latest_corrections(
        listed_delivery(spark, data_dir, "lineup_corrections"), TEAM_MATCH_KEY
    )
    report = silver.refresh_silver(warehouse, {"lineups": corrections}, tables)

    is_corrected = F.col(UPDATED_AT) == report.loaded_at
    squads, spells = (
        warehouse.read(name).withColumn("is_corrected", is_corrected) for name in tables
    )
    spell_counts = spells.groupBy(*LINEUP_KEY).agg(
        F.count("*").alias("n"), F.count_if("is_corrected").alias("corrected")
    )
    return attach(squads, spell_counts, LINEUP_KEY, "left").selectExpr(
        *(
            "competition_id",
            *LINEUP_KEY,
            "team_id",
            "player_name",
            "jersey_number",
            "has_played",
            "is_corrected",
        ),
        "coalesce(n, 0) AS spells",
        "coalesce(corrected, 0) AS corrected_spells",
    )


def match_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each match's earliest record, upsert its later records, and return the match dimension."""
    warehouse = Warehouse.scratch(spark)
    records = read_table(spark, data_dir, "raw_matches")
    earliest = first_per_key(records, ["match_id"], ["last_updated"])
    upsert_matches(warehouse, earliest)
    updated_at = upsert_matches(
        warehouse, records.join(earliest, ["match_id", "last_updated"], "left_anti")
    )
    return read_matches(warehouse).select(
        *(
            "match_id",
            "competition_id",
            "competition_name",
            "season_id",
            "season_name",
            "match_date",
        ),
        *("home_team_id", "away_team_id", "home_score", "away_score", "match_status"),
        (F.col(UPDATED_AT) == updated_at).alias("was_updated"),
    )


def _load_silver_events(warehouse: Warehouse, events: DataFrame) -> datetime:
    return silver.refresh_silver(
        warehouse, {"events": add_null_listing(events)}, EVENT_TABLES
    ).loaded_at


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build match KPIs and passing networks, then recompute only the corrected matches."""
    warehouse = Warehouse.scratch(spark)
    tables = ["gold_match_kpis", "gold_passing_edges", "gold_passing_nodes"]
    _load_silver_events(
        warehouse, read_table_with_merged_schema(spark, data_dir, "raw_events")
    )
    gold.refresh_gold(warehouse, tables)
    corrections = get_latest_corrections(
        read_table_with_merged_schema(spark, data_dir, "event_corrections")
    )
    gold.refresh_gold(
        warehouse, tables, changed_since=_load_silver_events(warehouse, corrections)
    )
    metrics = (
        "passes",
        "completed_passes",
        "shots",
        "goals",
        "network_edges",
        "network_players",
    )
    return gold.build_match_overview(warehouse, *metrics)


def gold_player_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build player KPIs, then recompute only the matches with a redelivered lineup."""
    warehouse = Warehouse.scratch(spark)
    name = "gold_player_kpis"
    _load_silver_events(
        warehouse, read_table_with_merged_schema(spark, data_dir, "raw_events")
    )
    silver.upsert_team_sheets(warehouse, read_table(spark, data_dir, "raw_lineups"))
    gold.refresh_gold(warehouse, [name])
    corrections = get_latest_corrections(
        read_table(spark, data_dir, "lineup_corrections"), TEAM_MATCH_KEY
    )
    gold.refresh_gold(
        warehouse,
        [name],
        changed_since=silver.upsert_team_sheets(warehouse, corrections).loaded_at,
    )
    metrics = ("minutes_played", "passes", "shots", "passes_per90", "shots_per90")
    return warehouse.read(name).select(*LINEUP_KEY, "team_id", *metrics)


def silver_corrections_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected events and frames directly into silver, refresh gold, and return team match metrics."""
    warehouse = Warehouse.scratch(spark)
    gold_tables = ["gold_match_kpis", "gold_line_breaks"]
    source_tables = [
        "silver_base_events",
        "silver_pass",
        "silver_shot",
        "silver_360_frames",
    ]
    read_feed = partial(listed_delivery, spark, data_dir)
    initial_feeds = {
        "events": read_feed("raw_events"),
        "three_sixty": read_feed("raw_frames"),
    }
    corrections = {
        "events": get_latest_corrections(read_feed("event_corrections")),
        "three_sixty": get_latest_corrections(
            read_feed("frame_corrections"), ["match_id", "event_uuid"]
        ),
    }
    for feeds in (initial_feeds, corrections):
        gold.refresh_gold(
            warehouse,
            gold_tables,
            changed_since=silver.refresh_silver(
                warehouse, feeds, source_tables
            ).loaded_at,
        )
    metrics = ("passes", "shots", "goals", "xg", "bypassed")
    return gold.build_match_overview(warehouse, "competition_id", *metrics).select(
        "competition_id", *TEAM_MATCH_KEY, *metrics
    )


def action_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the match context and player history features for every pass, carry and shot."""
    warehouse = Warehouse.scratch(spark)
    frames, matches = (
        read_table(spark, data_dir, name) for name in ("raw_frames", "raw_matches")
    )
    gold.write_action_features(
        warehouse, read_facts(spark, data_dir), frames, get_latest_matches(matches)
    )
    return warehouse.read(gold.FEATURES_TABLE)
