"""Deduplicate rows in the same shuffle that repartitions them for writing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.limits import MAX_GROUP_ROWS
from pitchlake.operators.crowding import (
    apply_by_group_size,
    repartition_by_keys,
    find_groups_over_limit,
)
from pitchlake.operators.keyed import first_per_key
from pitchlake.sources.layout import PartitionLayout


def irregular_matches(feed: DataFrame) -> DataFrame | None:
    """Return the matches that are skewed or span multiple competitions, or ``None`` if there are none.

    Only ``match_id`` and ``competition_id`` are read.
    """
    max_rows = MAX_GROUP_ROWS.get(feed.sparkSession)
    spans_competitions = "min(competition_id) != max(competition_id) OR count(competition_id) NOT IN (0, count(*))"
    sizes_df = feed.groupBy("match_id").agg(
        F.expr(f"if({spans_competitions}, {max_rows + 1}, count(*)) AS size")
    )
    return find_groups_over_limit(sizes_df, "size", max_rows)


def file_once(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    layout: PartitionLayout,
    irregular: DataFrame | None,
    row_count: int,
) -> DataFrame:
    """Deduplicate on a match-scoped key with ``first_per_key`` and repartition the result for writing in ``layout``.

    For a regular match, all versions of a record fall in one block of bounded size, so a single shuffle by block
    does both. An ``irregular`` match is shuffled by key, with duplicates combined map-side, and then rebalanced, so
    both shuffles spread it across many tasks. ``row_count`` is the estimated total number of rows to be written.
    """

    def deduplicate_by_block(regular_df: DataFrame) -> DataFrame:
        # Hash into one column, because Spark drops constant columns from a window's keys and then shuffles again.
        repartitioned_df = repartition_by_keys(
            regular_df.withColumn("_folder", F.xxhash64(*layout.columns)),
            ["_folder"],
            row_count,
        )
        return first_per_key(repartitioned_df, ["_folder", *key], order).drop("_folder")

    def deduplicate_by_match(regular_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(
            repartition_by_keys(regular_df, ["match_id"], row_count)
        )

    def deduplicate_by_key(df: DataFrame) -> DataFrame:
        return layout.balanced(first_per_key(df, key, order))

    has_match_blocks = layout.block_by == "match_id" and set(layout.partition_by) <= {
        "competition_id"
    }
    with_blocks_df = layout.place(rows)
    deduplicated_df = apply_by_group_size(
        with_blocks_df,
        irregular,
        deduplicate_by_block if has_match_blocks else deduplicate_by_match,
        deduplicate_by_key,
    )
    return deduplicated_df.drop(*layout.block_columns)
