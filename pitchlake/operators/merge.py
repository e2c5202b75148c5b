"""Upsert an incoming batch into existing rows: update on a key match, otherwise insert, never delete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_rows(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserve_columns: Sequence[str] = (),
    version_columns: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return one row per key. Both inputs must have the same columns.

    A source row overwrites the target row with the same key (null-safe), except for ``preserve_columns``.
    With ``version_columns``, it does so only if its version is not older, with null treated as oldest, so
    batches can arrive out of order. A key left in two partitions by an interrupted move is deduplicated.
    With ``num_partitions``, the result is range-partitioned by ``keys`` into that many partitions.
    """
    candidates = target.selectExpr("*", "false AS _is_new").unionByName(
        source.selectExpr("*", "true AS _is_new")
    )
    if num_partitions:
        candidates = candidates.repartitionByRange(num_partitions, *keys)
    latest_first = Window.partitionBy(*keys).orderBy(
        *map(F.desc_nulls_last, [*version_columns, "_is_new"])
    )
    is_update = F.col("_is_new") & F.lead("_is_new").over(latest_first).isNotNull()
    preserved = {
        name: F.when(is_update, F.lead(name).over(latest_first)).otherwise(F.col(name))
        for name in preserve_columns
    }
    ranked = candidates.withColumns(
        {**preserved, "_place": F.row_number().over(latest_first)}
    )
    return ranked.filter("_place = 1").drop("_place", "_is_new")
