"""Detect and handle data skew: groups that are too large for a single task.

A match, possession or career is almost always small, and is fastest to process in one task. However, a bad
ID can put a large share of a table into one group. Jobs that need a group's rows colocated therefore count
the group sizes first, and route only the skewed groups through a slower, distributed path.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.limits import MAX_GROUP_ROWS, estimate_task_count
from pitchlake.operators.keyed import attach
from pitchlake.runtime import materialize

Transform = Callable[[DataFrame], DataFrame]


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the ``keys`` of groups with more than ``MAX_GROUP_ROWS`` rows, or ``None`` if there are none.

    This triggers a Spark job. Pass a DataFrame straight from a scan so that only the key columns are read.
    """
    group_sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    return find_groups_over_limit(
        group_sizes_df, "_rows", MAX_GROUP_ROWS.get(df.sparkSession)
    )


def find_groups_over_limit(
    groups_df: DataFrame, size_col: str, limit: int
) -> DataFrame | None:
    """Return the groups whose ``size_col`` exceeds ``limit``, without that column, or ``None`` if there are none."""
    oversized_df = groups_df.filter(F.col(size_col) > limit).drop(size_col)
    return None if oversized_df.isEmpty() else materialize(oversized_df)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count so that partition size does not grow with the table.

    This triggers a count of ``df`` unless ``row_count`` gives the total number of rows the tasks must hold.
    """
    spark = df.sparkSession
    num_tasks = estimate_task_count(
        spark, df.count() if row_count is None else row_count
    )
    if num_tasks == 1:
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)


def apply_by_group_size(
    df: DataFrame, skewed_keys_df: DataFrame | None, whole: Transform, spread: Transform
) -> DataFrame:
    """Apply ``spread`` to the groups in ``skewed_keys_df`` and ``whole`` to the rest, and union the results."""
    if skewed_keys_df is None:
        return whole(df)
    non_skewed_df, skewed_df = (
        attach(df, skewed_keys_df, skewed_keys_df.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return whole(non_skewed_df).unionByName(spread(skewed_df))
