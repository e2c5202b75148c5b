"""Replace partitions of a Parquet directory using Spark's dynamic partition overwrite.

Spark stages the new files and swaps them in only after all tasks succeed, so a job that fails or is killed
while writing leaves the directory unchanged. The swap runs one partition at a time. If the application dies
mid-swap, the remaining partitions stay in staging: readers load them from there, and the next writer
completes the swap.
"""

from collections.abc import Set

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.sources.definition import TableDefinition
from pitchlake.sources.filesystem import HadoopDirectory
from pitchlake.sources.layout import (
    PartitionLayout,
    Partition,
    build_partition_filter,
    format_partition_path,
    parse_partition_path,
)

_OUT_OF_PARTITION_ERROR = "The delivery holds rows outside the partitions it replaces"

# Spark's staging directories, its marker for a fully staged write, and our own marker for a recovered swap.
_STAGING_DIR_GLOB = ".spark-staging-*"
_STAGED_MARKER = "_SUCCESS"
_SWAPPED_MARKER = "_SWAPPED_IN"


def overwrite_partitions(
    rows: DataFrame,
    table_dir: HadoopDirectory,
    layout: PartitionLayout,
    partitions: Set[Partition] | None = None,
    may_empty: Set[Partition] = frozenset(),
) -> None:
    """Overwrite the partitions present in ``rows``, and truncate those in ``may_empty`` that receive no rows.

    If ``partitions`` is given, a row outside them raises ``ValueError`` before any data is modified.
    """
    partition_paths = (
        format_partition_path(layout.columns, values) for values in may_empty
    )
    old_files = {
        path: file_name
        for path in partition_paths
        if (file_name := table_dir.any_name(path))
    }
    if partitions is None:
        _write_parquet(rows, table_dir, layout)
    elif partitions:
        _write_with_partition_check(rows, table_dir, layout, partitions)
    # Spark only overwrites partitions that receive rows, so one that still has an old file received none.
    # Truncate these last: an interruption may then duplicate a moved row until the rerun, but never lose it.
    for path, file_name in old_files.items():
        if table_dir.has(f"{path}/{file_name}"):
            rows.drop(*layout.columns).limit(0).write.parquet(
                f"{table_dir.uri}/{path}", mode="overwrite"
            )


def find_interrupted_swaps(table_dir: HadoopDirectory) -> list[str]:
    """Return the staging directories of overwrites that were fully staged but not fully swapped in."""
    staging_dirs = (
        marker.partition("/")[0]
        for marker in table_dir.matching(f"{_STAGING_DIR_GLOB}/{_STAGED_MARKER}")
    )
    return [
        staging_dir
        for staging_dir in staging_dirs
        if not table_dir.has(f"{staging_dir}/{_SWAPPED_MARKER}")
    ]


def overlay_staged_partitions(
    table_df: DataFrame, table_dir: HadoopDirectory, definition: TableDefinition
) -> DataFrame:
    """Return the table's rows as they will be once any interrupted swap completes. Nothing is written."""
    partition_columns = definition.layout.columns
    for staging_dir in find_interrupted_swaps(table_dir):
        staged_paths = table_dir.matching(
            f"{staging_dir}/{definition.layout.glob((), ())}"
        )
        is_replaced = build_partition_filter(
            partition_columns,
            (parse_partition_path(path.partition("/")[2]) for path in staged_paths),
        )
        staged_df = table_df.sparkSession.read.schema(definition.schema).parquet(
            f"{table_dir.uri}/{staging_dir}"
        )
        table_df = table_df.filter(~is_replaced).unionByName(staged_df)
    return table_df


def finish_interrupted_swap(
    spark: SparkSession, table_dir: HadoopDirectory, definition: TableDefinition
) -> None:
    """Complete any fully staged overwrite. Must not run concurrently with another writer to the table."""
    for staging_dir in find_interrupted_swaps(table_dir):
        _write_parquet(
            spark.read.schema(definition.schema).parquet(
                f"{table_dir.uri}/{staging_dir}"
            ),
            table_dir,
            definition.layout,
        )
        table_dir.create_text(f"{staging_dir}/{_SWAPPED_MARKER}", "")


def _write_with_partition_check(
    rows: DataFrame,
    table_dir: HadoopDirectory,
    layout: PartitionLayout,
    partitions: Set[Partition],
) -> None:
    """Write ``rows``, validating their partitions during the write to avoid an extra pass over the data."""
    top_level_column = layout.columns[0]
    validated_value = F.when(
        build_partition_filter(layout.columns, partitions), F.col(top_level_column)
    ).otherwise(F.raise_error(_OUT_OF_PARTITION_ERROR))
    try:
        _write_parquet(
            rows.withColumn(top_level_column, validated_value), table_dir, layout
        )
    except (PySparkException, Py4JJavaError) as exc:
        if _OUT_OF_PARTITION_ERROR in str(exc):
            raise ValueError(f"{_OUT_OF_PARTITION_ERROR} in {table_dir.uri}") from exc
        raise


def _write_parquet(
    rows: DataFrame, table_dir: HadoopDirectory, layout: PartitionLayout
) -> None:
    writer = layout.in_file_order(rows).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(table_dir.uri, mode="overwrite", partitionBy=layout.columns)
