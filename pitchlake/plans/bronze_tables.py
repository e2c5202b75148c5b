"""Names and helpers for the four bronze tables, which hold listed matches' raw records with lineage and load time."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.keyed import first_per_key
from pitchlake.sources.schemas import FEEDS
from pitchlake.sources.warehouse import Warehouse

MATCHES_TABLE = "bronze_matches"
BRONZE_TABLE_BY_FEED = {feed: f"bronze_{feed}" for feed in FEEDS}
BRONZE_TABLES = (MATCHES_TABLE, *BRONZE_TABLE_BY_FEED.values())

FILE_COLUMNS = ("_file_name", "_file_path")
LOAD_DATE, LOAD_TIME = "_load_dt", "_load_dttm"


def add_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add load date and timestamp columns. When streaming, omit ``loaded_at`` to use each micro-batch's timestamp."""
    load_timestamp = F.lit(loaded_at) if loaded_at else F.current_timestamp()
    return df.withColumns(
        {LOAD_DATE: load_timestamp.cast("date"), LOAD_TIME: load_timestamp}
    )


def get_competition_ids(df: DataFrame) -> list[int]:
    """Return the sorted distinct competition IDs in ``df``."""
    return sorted(df.agg(F.collect_set("competition_id")).first()[0])


def read_bronze_feeds(
    warehouse: Warehouse,
    competitions: Iterable[int] | None = None,
    loaded_since: datetime | None = None,
) -> dict[str, DataFrame]:
    """Read each existing bronze feed table, optionally filtered by competition and load time."""
    competitions = None if competitions is None else list(competitions)
    is_recent = F.col(LOAD_TIME) >= loaded_since if loaded_since else F.lit(True)
    tables = {
        feed: warehouse.table(name) for feed, name in BRONZE_TABLE_BY_FEED.items()
    }
    return {
        feed: table.read(competitions).filter(is_recent)
        for feed, table in tables.items()
        if table.exists()
    }


def read_bronze_matches(warehouse: Warehouse) -> DataFrame:
    """Read bronze matches for analytics, deduplicated by match ID using the same listing as the silver tables.

    If that listing has several records, one with a score is preferred.
    """
    matches_df = warehouse.read(MATCHES_TABLE).filter("match_id IS NOT NULL")
    is_score_missing = F.expr("home_score IS NULL OR away_score IS NULL")
    order_by = [
        "competition_id",
        F.desc("season_id"),
        is_score_missing,
        *map(F.desc, matches_df.columns),
    ]
    return first_per_key(matches_df, ["match_id"], order_by)
