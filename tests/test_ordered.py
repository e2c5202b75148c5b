"""Test that window computations return the same results whether or not groups are split into blocks."""

import statistics
from random import Random

import pytest
from pyspark.sql import functions as F

from pitchlake.limits import MAX_GROUP_ROWS
from pitchlake.operators.crowding import find_skewed_keys
from pitchlake.operators.ordered import (
    BLOCK_COLUMN,
    GroupOrdering,
    RunningAggregate,
    exact_median,
    add_block_ids,
    add_lookback_columns,
    add_running_aggregates,
)
from tests.builders import table, values

_random = Random(1)
# Rows are (group, position, side, value). The null-keyed group is the largest, and group 3 has only null values.
ROWS = [
    (
        group,
        position,
        _random.choice("ab"),
        None if group == 3 else _random.choice([None, 1, 2, 2, 5, 9]),
    )
    for group, size in {None: 61, 1: 30, 2: 4, 3: 9}.items()
    for position in range(size)
]


@pytest.fixture(params=[1000, 5, 1], ids=["whole", "blocks_of_five", "blocks_of_one"])
def limit(request, configure):
    configure(MAX_GROUP_ROWS.setting, request.param)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    return request.param


@pytest.fixture
def rows(spark, limit):
    return table(
        spark,
        "g int, place int, side string, v bigint",
        Random(2).sample(ROWS, len(ROWS)),
    )


@pytest.fixture
def ordering(rows):
    return GroupOrdering(["g"], ["place"], find_skewed_keys(rows, ["g"]))


def get_non_null_values(group, positions, sides="ab"):
    return [
        v
        for g, position, side, v in ROWS
        if g == group and position in positions and side in sides and v is not None
    ]


def test_running_aggregates(rows, ordering):
    result_df = add_running_aggregates(
        rows,
        ordering,
        before=RunningAggregate(F.sum, "v"),
        later_on_side=RunningAggregate(F.min, "v", ahead=True, within=("side",)),
    )
    assert values(result_df, "g", "place", "before", "later_on_side") == [
        (
            g,
            position,
            sum(get_non_null_values(g, range(position))) or None,
            min(get_non_null_values(g, range(position + 1, 99), side), default=None),
        )
        for g, position, side, _ in ROWS
    ]


def test_lookback(rows, ordering):
    result_df = add_lookback_columns(
        rows,
        ordering,
        3,
        lambda window: {"recent": F.sum("v").over(window.rowsBetween(-3, -1))},
    )
    expected = [
        (
            g,
            position,
            sum(get_non_null_values(g, range(position - 3, position))) or None,
        )
        for g, position, _, _ in ROWS
    ]
    assert values(result_df, "g", "place", "recent") == expected


def test_median(rows, ordering):
    expected = [
        (group, statistics.median(get_non_null_values(group, range(99))))
        for group in (None, 1, 2)
    ]
    assert values(exact_median(rows, ["g"], "v", ordering.crowded)) == expected


def test_blocks_preserve_sort_order_and_respect_row_limit(rows, ordering, limit):
    block_ids = [
        block_id
        for _, block_id in values(
            add_block_ids(rows, ordering).filter("g IS NULL"), "place", BLOCK_COLUMN
        )
    ]
    assert len(block_ids) == 61
    assert block_ids == sorted(block_ids)
    assert max(map(block_ids.count, block_ids)) <= limit
