"""Second step of a bronze load: ingest the event, lineup and 360 files of listed matches without flattening.

Only the file list is ever joined or shuffled. File contents are read twice: once for validation and schema
inference, then as multi-line JSON with the resulting schema, in the task that writes them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlake.operators.schema import merge_schemas
from pitchlake.plans import quarantine
from pitchlake.plans.bronze_tables import (
    FILE_COLUMNS,
    LOAD_DATE,
    LOAD_TIME,
    BRONZE_TABLE_BY_FEED,
    add_load_time,
)
from pitchlake.runtime import checkpoint
from pitchlake.sources.field_discovery import SchemaDiscovery, infer_json_schema_agg
from pitchlake.sources.raw_folder import (
    LandingZone,
    add_feed_file_paths,
    add_file_status,
)
from pitchlake.sources.records import RecordReader
from pitchlake.sources.schemas import FEED_FILE_SCHEMAS
from pitchlake.sources.table import Table
from pitchlake.sources.versions import LISTING_KEY, SEASON_KEY
from pitchlake.sources.warehouse import Warehouse

_METADATA_COLUMNS = (*LISTING_KEY, *FILE_COLUMNS, LOAD_DATE, LOAD_TIME)

# JSON bytes per write task: the minimum avoids small files, and the maximum yields a Parquet file of about 100 MB.
_LEAST_TASK_BYTES = 4 * 2**20
_MOST_TASK_BYTES = 2**30


@dataclass(frozen=True)
class FeedDelivery:
    """A batch of one feed's valid ``files``, with one row per match listing, range-partitioned by competition."""

    feed: str
    competitions: list[int]
    files: DataFrame
    reader: RecordReader
    table: Table

    def records(self) -> DataFrame:
        """Return the parsed records with their listing key and lineage columns."""
        return self.reader.records(self.files, *LISTING_KEY, *FILE_COLUMNS)

    def misfits(self) -> DataFrame:
        """Return quarantine entries for values that ``records`` could not cast to their field's type."""
        return self.reader.misfits(self.files, "feed", "file_path").withColumn(
            "reason", F.lit("mistyped")
        )

    def store(self, loaded_at: datetime) -> None:
        """Overwrite the partitions of the competitions that have files for this feed."""
        self.table.replace_partitions(
            add_load_time(self.records(), loaded_at),
            self.competitions,
            is_arranged=True,
        )


def inspect_feeds(
    warehouse: Warehouse,
    landing_zone: LandingZone,
    feeds: Sequence[str],
    matches_df: DataFrame,
    discover_fields: bool = True,
) -> tuple[DataFrame, list[FeedDelivery]]:
    """Return quarantine entries for the matches' unreadable files, and a ``FeedDelivery`` per feed that has files.

    If ``discover_fields`` is false, only the JSON syntax is validated, which is faster. Records then keep only the
    fields that are declared or already in the table, and values with a type mismatch silently become null.
    """
    grouped_matches = matches_df.filter(F.col("match_id").rlike(r"^\d+\z")).groupBy(
        "match_id"
    )
    expected_df = add_feed_file_paths(
        grouped_matches.agg(F.collect_set(F.struct(*SEASON_KEY)).alias("listings")),
        feeds,
    )
    inspected_df = checkpoint(
        _inspect_files(
            landing_zone.texts(landing_zone.spread(expected_df)), discover_fields
        )
    )
    files_df = inspected_df.selectExpr("* EXCEPT (listings)", "inline_outer(listings)")
    feed_stats_df = files_df.groupBy("feed").agg(
        F.expr("collect_set(if(size_bytes > 0, competition_id, NULL)) AS competitions"),
        F.expr("max(if(file_path IS NULL, shape, NULL)) AS shape"),
        F.expr("sum(size_bytes) AS size_bytes"),
    )

    def build_batch(stats: Row) -> FeedDelivery:
        parallelism = min(
            landing_zone.spark.sparkContext.defaultParallelism,
            stats.size_bytes // _LEAST_TASK_BYTES,
        )
        num_partitions = max(parallelism, stats.size_bytes // _MOST_TASK_BYTES + 1)
        valid_df = files_df.filter(f"feed = '{stats.feed}' AND status = 'ok'").select(
            "feed", "file_path", *LISTING_KEY
        )
        contents_df = landing_zone.texts(
            valid_df.repartitionByRange(num_partitions, "competition_id", "match_id")
        )
        table = warehouse.table(BRONZE_TABLE_BY_FEED[stats.feed])
        discovery = SchemaDiscovery(
            contents_df,
            stats.shape,
            merge_schemas(table.stored_fields(), FEED_FILE_SCHEMAS[stats.feed]).schema,
        )
        file_schema = StructType(
            [
                field
                for field in discovery.schema
                if field.name.lower() not in _METADATA_COLUMNS
            ]
        )
        mistyped_paths = [
            path
            for path in discovery.mistyped
            if path[0].lower() not in _METADATA_COLUMNS
        ]
        return FeedDelivery(
            stats.feed,
            stats.competitions,
            contents_df,
            RecordReader(file_schema, mistyped_paths),
            table,
        )

    batches = [
        build_batch(stats)
        for stats in sorted(feed_stats_df.collect())
        if stats.competitions
    ]
    return quarantine.build_rejected_file_entries(inspected_df), batches


def _inspect_files(contents_df: DataFrame, discover_fields: bool) -> DataFrame:
    """Validate files and infer feed schemas in a single scan.

    Returns one row per file with its ``status``, plus one row per feed with a null path and the schema in ``shape``.
    """
    exploded_df = add_file_status(contents_df).selectExpr(
        "*", "explode(array(true, false)) AS for_feed"
    )
    file_columns = ("file_path", "match_id", "listings", "size_bytes", "status")
    file_group_keys = (
        F.expr(f"if(for_feed, NULL, {name}) AS {name}") for name in file_columns
    )
    valid_content = F.expr(
        f"if({discover_fields} AND for_feed AND status = 'ok', content, '[]')"
    )
    return exploded_df.groupBy("feed", *file_group_keys).agg(
        infer_json_schema_agg(valid_content).alias("shape")
    )
