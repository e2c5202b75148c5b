"""Streaming ingestion into the bronze and silver layers."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from pitchlake.functions.text import STRICT_JSON_OPTIONS
from pitchlake.operators.cleaning import INSERTED_AT, clean_records, add_audit_columns
from pitchlake.operators.keyed import attach, content_tiebreaker, union_by_name
from pitchlake.plans import quarantine
from pitchlake.plans.bronze_tables import (
    FILE_COLUMNS,
    MATCHES_TABLE,
    BRONZE_TABLE_BY_FEED,
    add_load_time,
)
from pitchlake.plans.filing import file_once, irregular_matches
from pitchlake.plans.silver_tables import EVENT_KEY, BASE_EVENT_COLUMNS
from pitchlake.sources.layout import BY_COMPETITION_AND_MATCH
from pitchlake.sources.raw_folder import (
    LandingZone,
    list_expected_files,
    add_file_status,
)
from pitchlake.sources.schemas import FEED_FILE_SCHEMAS, FEEDS
from pitchlake.sources.versions import LISTING_KEY, join_listings
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming.runner import create_batch_writer, start

SILVER_EVENTS_TABLE = "silver_base_events"


def start_bronze_streams(
    warehouse: Warehouse,
    landing_path: str,
    feeds: Sequence[str] = FEEDS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append each feed file of a listed match to its bronze table exactly once, and quarantine invalid files.

    Match listings are read from ``bronze_matches`` at startup, and records keep the fields declared in the schema.
    A stream processes each path only once. If files can be overwritten, or matches are listed only after their
    files have landed, use the batch load instead.
    """
    landing_zone = LandingZone(warehouse.spark, landing_path)
    files_by_feed = {
        feed: add_file_status(landing_zone.text_stream(feed, files_per_batch))
        for feed in feeds
        if landing_zone.has(feed)
    }
    if not files_by_feed:
        return []
    listings = (
        warehouse.read(MATCHES_TABLE)
        .filter("match_id IS NOT NULL")
        .select(*LISTING_KEY)
        .distinct()
    )

    queries = []
    for feed, files_df in files_by_feed.items():
        parsed_records = F.when(
            F.expr("status = 'ok'"),
            F.from_json(
                "content", ArrayType(FEED_FILE_SCHEMAS[feed]), STRICT_JSON_OPTIONS
            ),
        )
        records_df = attach(files_df, listings, ["match_id"]).select(
            F.inline(parsed_records), *LISTING_KEY, *FILE_COLUMNS
        )
        bronze_writer = warehouse.table(BRONZE_TABLE_BY_FEED[feed]).stream_appender(
            add_load_time(records_df)
        )
        queries.append(
            start(bronze_writer, warehouse, BRONZE_TABLE_BY_FEED[feed], every)
        )

    def quarantine_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        quarantine.set_aside(batch_warehouse, batch_df, datetime.now(UTC))

    rejected_df = quarantine.build_rejected_file_entries(
        union_by_name(*files_by_feed.values())
    )
    quarantine_writer = create_batch_writer(
        rejected_df.coalesce(landing_zone.spark.sparkContext.defaultParallelism),
        warehouse,
        quarantine_batch,
    )
    return [
        *queries,
        start(
            quarantine_writer,
            warehouse,
            f"{quarantine.QUARANTINE_TABLE}_{'_'.join(files_by_feed)}",
            every,
        ),
    ]


def quarantine_empty_files(
    warehouse: Warehouse, landing_path: str, feeds: Sequence[str] = FEEDS
) -> None:
    """Quarantine zero-byte files of listed matches. They produce no rows, so a stream cannot detect them."""
    expected_files_df = list_expected_files(warehouse.read(MATCHES_TABLE), feeds)
    file_sizes_df = LandingZone(warehouse.spark, landing_path).with_sizes(
        expected_files_df
    )
    quarantine.set_aside(
        warehouse, quarantine.build_empty_file_entries(file_sizes_df), datetime.now(UTC)
    )


def start_silver_events(
    warehouse: Warehouse,
    events: DataFrame,
    corrections: DataFrame,
    listings: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each event's latest correction, or its first delivery if uncorrected, into ``silver_base_events``.

    Each stored row records its correction version and can only be replaced by a later one. The stream is
    therefore stateless and tolerates out-of-order and duplicate rows.
    """
    version_columns = ["corrected_at", "correction_id"]
    event_versions_df = union_by_name(
        events, corrections.withColumnRenamed("received_at", "corrected_at")
    )
    cleaned_df = clean_records(
        join_listings(event_versions_df, listings).selectExpr(
            *BASE_EVENT_COLUMNS, *version_columns
        )
    )

    def with_audit_columns(df: DataFrame) -> DataFrame:
        return add_audit_columns(df, SILVER_EVENTS_TABLE, datetime.now(UTC))

    def upsert_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        table = batch_warehouse.table(SILVER_EVENTS_TABLE)
        sort_order = [
            *map(F.desc_nulls_last, version_columns),
            content_tiebreaker(batch_df),
        ]
        latest_df = file_once(
            batch_df,
            EVENT_KEY,
            sort_order,
            table.stored_layout(),
            irregular_matches(batch_df),
            batch_df.count(),
        )
        table.upsert(
            with_audit_columns(latest_df),
            EVENT_KEY,
            keep=[INSERTED_AT],
            version=version_columns,
            known_unique=True,
        )

    warehouse.table(SILVER_EVENTS_TABLE, BY_COMPETITION_AND_MATCH).declare(
        with_audit_columns(cleaned_df)
    )
    return start(
        create_batch_writer(cleaned_df, warehouse, upsert_batch),
        warehouse,
        SILVER_EVENTS_TABLE,
        every,
    )
