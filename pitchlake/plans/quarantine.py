"""Quarantine table for rejected input: files that cannot be loaded and misfiled match records."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.schema import add_missing_fields
from pitchlake.runtime import checkpoint
from pitchlake.sources.layout import PartitionLayout
from pitchlake.sources.raw_folder import REJECTED_STATUSES
from pitchlake.sources.schemas import TEXT, record
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "quarantine"
_ENTRY_SCHEMA = record(feed=TEXT, file_path=TEXT, reason=TEXT, record=TEXT)


def build_rejected_file_entries(files_df: DataFrame) -> DataFrame:
    """Build quarantine entries for files with a rejected ``status``."""
    return files_df.filter(f"status IN {REJECTED_STATUSES}").selectExpr(
        "feed", "file_path", "status AS reason"
    )


def build_empty_file_entries(files_df: DataFrame) -> DataFrame:
    """Build quarantine entries for files whose ``size_bytes`` is 0."""
    return files_df.filter("size_bytes = 0").selectExpr(
        "substring_index(file_path, '/', 1) AS feed", "file_path", "'empty' AS reason"
    )


def set_aside(
    warehouse: Warehouse, entries: DataFrame, seen_at: datetime
) -> dict[str, int]:
    """Upsert ``entries`` into the quarantine table and return their counts by reason. Source files are not moved.

    For an existing entry, only ``last_seen_at`` is updated.
    """
    entries_df = checkpoint(
        add_missing_fields(entries, _ENTRY_SCHEMA)
        .distinct()
        .withColumn("last_seen_at", F.lit(seen_at))
    )
    counts = dict(sorted(entries_df.groupBy("reason").count().collect()))
    table = warehouse.table(QUARANTINE_TABLE, PartitionLayout(["reason"]))
    if counts:
        log.warning("Set aside in %s: %s", table.path, counts)
    if counts or not table.exists():
        table.upsert(entries_df, _ENTRY_SCHEMA.names, known_unique=True)
    return counts


def read_quarantined_at(warehouse: Warehouse, seen_at: datetime) -> DataFrame:
    """Read the entries quarantined by the run at ``seen_at``, excluding any that a later run saw again."""
    return warehouse.read(QUARANTINE_TABLE).filter(F.col("last_seen_at") == seen_at)
