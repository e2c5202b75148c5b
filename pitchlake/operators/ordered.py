"""Window computations over ordered groups that may be too large for one task.

Regular groups use a standard window. Skewed groups are sorted across the cluster and split into blocks of
consecutive rows. The blocks are processed in parallel, exchanging only boundary rows or partial aggregates.
Both paths produce the same result.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchlake.limits import MAX_GROUP_ROWS
from pitchlake.operators.crowding import apply_by_group_size, repartition_by_keys
from pitchlake.operators.keyed import union_by_name
from pitchlake.runtime import materialize

BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class GroupOrdering:
    """The partition ``keys`` and the ``order`` columns that define a strict ordering within each group.

    ``crowded`` holds the skewed keys from ``find_skewed_keys``, computed on some or all of ``keys``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    crowded: DataFrame | None

    def gathered(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``keys`` if no group is skewed, so that all per-group steps reuse one shuffle."""
        return repartition_by_keys(df, self.keys) if self.crowded is None else df


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate ``function`` of ``value`` over the rows strictly before each row, or strictly after it if ``ahead``.

    The function must be able to merge its own partial results: sum, min or max.
    ``within`` lists additional columns to partition the window by.
    """

    function: Callable[[str], Column]
    value: str
    ahead: bool = False
    within: tuple[str, ...] = ()


def add_block_ids(df: DataFrame, ordering: GroupOrdering) -> DataFrame:
    """Add ``BLOCK_COLUMN``, a non-decreasing ID that splits each group into blocks small enough for one task."""
    return apply_by_group_size(
        df,
        ordering.crowded,
        whole=lambda regular_df: regular_df.withColumn(
            BLOCK_COLUMN, F.lit(0).cast("bigint")
        ),
        spread=lambda skewed_df: _range_partition_into_blocks(skewed_df, ordering),
    )


def add_running_aggregates(
    df: DataFrame, ordering: GroupOrdering, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregate columns, which are null where the window frame is empty."""
    return apply_by_group_size(
        df,
        ordering.crowded,
        whole=lambda regular_df: _compute_running_with_window(
            regular_df, ordering, columns
        ),
        spread=lambda skewed_df: _compute_running_with_blocks(
            skewed_df, ordering, columns
        ),
    )


def add_lookback_columns(
    df: DataFrame,
    ordering: GroupOrdering,
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add new window columns that look back at most ``lookback`` rows, such as lags and trailing means.

    Only the first ``lookback`` rows of a block depend on earlier blocks, and only on their last ``lookback``
    rows. For a skewed group, only these boundary rows go through the group-wide window.
    """
    group_window = Window.partitionBy(*ordering.keys).orderBy(*ordering.order)

    def compute_with_blocks(skewed_df: DataFrame) -> DataFrame:
        block_window = Window.partitionBy(*ordering.keys, BLOCK_COLUMN).orderBy(
            *ordering.order
        )
        is_head = F.row_number().over(block_window) <= lookback
        is_tail = F.lead(F.lit(False), lookback, True).over(block_window)
        flagged = _range_partition_into_blocks(skewed_df, ordering).withColumns(
            {"_is_head": is_head, "_is_tail": is_tail}
        )
        interior_rows = flagged.withColumns(build_columns(block_window)).filter(
            "NOT _is_head"
        )
        head_rows = (
            flagged.filter("_is_head OR _is_tail")
            .withColumns(build_columns(group_window))
            .filter("_is_head")
        )
        return interior_rows.unionByName(head_rows).drop(
            BLOCK_COLUMN, "_is_head", "_is_tail"
        )

    return apply_by_group_size(
        df,
        ordering.crowded,
        lambda regular_df: regular_df.withColumns(build_columns(group_window)),
        compute_with_blocks,
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, skewed_keys: DataFrame | None
) -> DataFrame:
    """Return the exact ``median`` of ``value_col`` for each key that has non-null values.

    For ``skewed_keys``, running counts identify the middle values: those with at most half the rows on either side.
    """

    def compute_with_builtin(regular_df: DataFrame) -> DataFrame:
        return regular_df.groupBy(*keys).agg(F.median(value_col).alias("median"))

    def compute_with_counts(skewed_df: DataFrame) -> DataFrame:
        value_counts = skewed_df.groupBy(*keys, value_col).agg(
            F.count("*").alias("_ties")
        )
        aggregates = {
            "_below": RunningAggregate(F.sum, "_ties"),
            "_above": RunningAggregate(F.sum, "_ties", ahead=True),
        }
        running_counts = _compute_running_with_blocks(
            value_counts, GroupOrdering(keys, [value_col], skewed_keys), aggregates
        )
        middle_values = running_counts.filter(
            "abs(coalesce(_below, 0) - coalesce(_above, 0)) <= _ties"
        )
        return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))

    return apply_by_group_size(
        df.filter(F.isnotnull(value_col)),
        skewed_keys,
        compute_with_builtin,
        compute_with_counts,
    )


def _range_partition_into_blocks(df: DataFrame, ordering: GroupOrdering) -> DataFrame:
    """Sort and assign block IDs. Spark samples range boundaries, so the result is materialized to keep IDs stable."""
    block_id = F.expr(
        f"monotonically_increasing_id() div {MAX_GROUP_ROWS.get(df.sparkSession)}"
    )
    return materialize(
        df.sort(*ordering.keys, *ordering.order).withColumn(BLOCK_COLUMN, block_id)
    )


@dataclass(frozen=True)
class _WindowPass:
    """Running aggregates that share partition columns (``scope``) and a sort direction, so they need only one pass."""

    scope: tuple[str, ...]
    direction: Callable[[str], Column]
    aggregates: Mapping[str, Column]

    def so_far(self, order: Sequence[Column], *extra_keys: str) -> dict[str, Column]:
        """Return each aggregate over the preceding rows, partitioned by ``scope`` and ``extra_keys``."""
        window = (
            Window.partitionBy(*self.scope, *extra_keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: aggregate.over(window) for name, aggregate in self.aggregates.items()
        }


def _plan_window_passes(
    keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> list[_WindowPass]:
    """Group aggregates into passes, with the coarsest partitioning first so that finer ones reuse its shuffle."""
    aggregates_by_window = defaultdict(dict)
    for name, spec in sorted(columns.items(), key=lambda item: len(item[1].within)):
        aggregates_by_window[(*keys, *spec.within), F.desc if spec.ahead else F.asc][
            name
        ] = spec.function(name)
    return [
        _WindowPass(scope, direction, aggregates)
        for (scope, direction), aggregates in aggregates_by_window.items()
    ]


def _add_aggregate_inputs(
    df: DataFrame, columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    return df.withColumns({name: F.expr(spec.value) for name, spec in columns.items()})


def _compute_running_with_window(
    df: DataFrame, ordering: GroupOrdering, columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    df = _add_aggregate_inputs(df, columns)
    for window_pass in _plan_window_passes(ordering.keys, columns):
        df = df.withColumns(
            window_pass.so_far([*map(window_pass.direction, ordering.order)])
        )
    return df


def _compute_running_with_blocks(
    df: DataFrame, ordering: GroupOrdering, columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute running aggregates per block, prepending a carry-in row with the aggregate of all preceding blocks."""
    df, window_passes = _add_aggregate_inputs(
        _range_partition_into_blocks(df, ordering), columns
    ), _plan_window_passes(ordering.keys, columns)

    def build_carry_rows(window_pass: _WindowPass) -> DataFrame:
        block_totals = df.groupBy(*window_pass.scope, BLOCK_COLUMN).agg(
            *(agg.alias(name) for name, agg in window_pass.aggregates.items())
        )
        return block_totals.withColumns(
            {
                **window_pass.so_far([window_pass.direction(BLOCK_COLUMN)]),
                "_is_carrier": F.lit(True),
            }
        )

    result = union_by_name(df, *map(build_carry_rows, window_passes))
    for window_pass in window_passes:
        result = result.withColumns(
            window_pass.so_far(
                [F.desc("_is_carrier"), *map(window_pass.direction, ordering.order)],
                BLOCK_COLUMN,
            )
        )
    return result.filter("_is_carrier IS NULL").drop(BLOCK_COLUMN, "_is_carrier")
