"""Register stored tables in the Spark catalog. They are external tables, so the catalog never manages their files."""

import json

from pyspark.sql import SparkSession

from pitchlake.functions.text import sql_literal, quoted
from pitchlake.sources.definition import TableDefinition
from pitchlake.sources.filesystem import HadoopDirectory


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create the namespace if it does not exist."""
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION {sql_literal(location)}"
    )


def register_table(
    spark: SparkSession, name: str, location: str, definition: TableDefinition
) -> None:
    """Create or update the catalog entry to match the table's schema and partitions."""
    is_registered = _is_registered(spark, name, location)
    if is_registered and set(spark.table(name).schema) != set(definition.schema):
        # ALTER TABLE cannot add nested fields to a Parquet table, so drop and recreate the entry.
        spark.sql(f"DROP TABLE {name}")
        is_registered = False
    if not is_registered:
        partition_columns = ", ".join(map(quoted, definition.layout.columns))
        spark.sql(
            f"CREATE TABLE {name} ({definition.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({partition_columns}) LOCATION {sql_literal(location)}"
        )
    spark.catalog.recoverPartitions(name)


def _is_registered(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether ``name`` is registered at ``location``. Raise ``ValueError`` if it refers to a different table."""
    if not spark.catalog.tableExists(name):
        return False
    metadata = json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])
    if (
        metadata["type"] != "EXTERNAL"
        or HadoopDirectory(spark, metadata["location"]).uri != location
    ):
        raise ValueError(f"The catalog already has another table named {name}")
    return True
