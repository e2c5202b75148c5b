"""Readers for feeds delivered as Parquet tables, each stored as ``<name>.parquet`` in a common directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pitchlake.limits import MAX_BROADCAST_BYTES
from pitchlake.sources.schemas import FEED_TABLE_SCHEMAS
from pitchlake.sources.versions import get_latest_matches, join_listings

# A directory of feed tables, or a mapping from table name to a DataFrame with the same schema.
FeedTables = str | Mapping[str, DataFrame]

# Approximate size of one match listing in a broadcast hash table.
_BYTES_PER_LISTING = 100


def read_table(spark: SparkSession, tables: FeedTables, name: str) -> DataFrame:
    """Read a feed table with its declared schema. No file is opened until the query runs."""
    if not isinstance(tables, Mapping):
        return spark.read.schema(FEED_TABLE_SCHEMAS[name]).parquet(
            f"{tables}/{name}.parquet"
        )
    if name not in tables:
        raise FileNotFoundError(
            f"The report needs {name}, but there is only {', '.join(sorted(tables))}"
        )
    return tables[name]


def read_table_with_merged_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a feed table with schema merging, including undeclared fields, and add a ``_file_path`` column."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet", mergeSchema=True)
    return df.selectExpr("*", "_metadata.file_path AS _file_path")


def listed_delivery(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed table in bronze format, joining each row to the latest listing of its match."""
    matches = read_table(spark, data_dir, "raw_matches")
    listings = get_latest_matches(matches)
    # Above the auto-broadcast threshold, Spark would otherwise shuffle and sort the whole feed for this join.
    if matches.count() * _BYTES_PER_LISTING <= MAX_BROADCAST_BYTES.get(spark):
        listings = listings.hint("broadcast")
    return join_listings(read_table_with_merged_schema(spark, data_dir, name), listings)
