"""Data quality checks on raw files, given as rows of ``file_path``, ``content`` and ``modified_at``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import ALLOW_DUPLICATE_JSON_KEYS, json_record_count
from pitchlake.operators.json_fields import count_fields
from pitchlake.plans import quarantine
from pitchlake.runtime import checkpoint, default_settings
from pitchlake.sources.raw_folder import add_file_status
from pitchlake.sources.warehouse import Warehouse


def validate_files(
    warehouse: Warehouse, files: DataFrame, checked_at: datetime | None = None
) -> DataFrame:
    """Return the validation status of every file and quarantine those that are misnamed, empty or malformed."""
    columns = ("file_path", "feed", "match_id", "size_bytes", "status", "record_count")
    file_statuses = checkpoint(add_file_status(files).select(*columns))
    quarantine.set_aside(
        warehouse,
        quarantine.build_rejected_file_entries(file_statuses),
        checked_at or datetime.now(UTC),
    )
    return file_statuses


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report counts and first and last seen times for each field path and JSON type in each feed's valid files.

    A path with multiple non-null types is flagged as a collision, since no single column type can represent it.
    """
    valid_files = files.filter(
        F.col("file_path").endswith(".json") & (json_record_count("content") > 0)
    )
    with default_settings(files.sparkSession, ALLOW_DUPLICATE_JSON_KEYS):
        field_counts = count_fields(
            valid_files.withColumn("value", F.parse_json("content")),
            ["file_path", "modified_at"],
        )
    record_fields = field_counts.filter("path != '[]'").selectExpr(
        "*",
        "substring_index(file_path, '/', 1) AS feed",
        "substr(path, length('[].') + 1) AS field_path",
    )
    field_stats = record_fields.groupBy("feed", "field_path", "json_type").agg(
        F.expr("sum(found) AS value_count"),
        F.expr("count(DISTINCT file_path) AS file_count"),
        F.expr("min(modified_at) AS first_seen"),
        F.expr("max(modified_at) AS last_seen"),
    )
    collision_expr = "count_if(json_type != 'null') OVER (PARTITION BY feed, field_path) > 1 AS has_collision"
    return field_stats.selectExpr("*", collision_expr)
