"""Test top-k search with the threshold algorithm against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from pitchlake.llm.search import SortedLists, quantise_embeddings, top_inner_products
from tests.llm.corpora import sort_rows, collect_sorted_rows, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def compute_expected_top_k(rows: list, k: int) -> list:
    valid_rows = [
        (vec_id, v)
        for vec_id, v in rows
        if None not in (vec_id, v)
        and all(x is not None and math.isfinite(x) for x in v)
    ]
    vectors = {
        (vec_id, tuple(math.floor(256 * x) for x in v)) for vec_id, v in valid_rows
    }
    expected = []
    for query_id, query in (row for row in vectors if row[0] % 5 == 0):
        scores = sorted(
            (-sum(map(math.prod, zip(query, v, strict=False))), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return sort_rows(expected)


def search(spark, rows: list, k: int, block_rows: int) -> list:
    vectors_df = add_conflicting_columns(
        quantise_embeddings(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)),
        ["score", "rank", "variant"],
    )
    return collect_sorted_rows(
        top_inner_products(
            vectors_df.filter("vec_id % 5 = 0"), vectors_df, k, block_rows
        ),
        "*",
    )


@pytest.mark.parametrize("block_rows", [25, 8192])
def test_top_k_matches_brute_force(spark, block_rows):
    rng = random.Random(14)
    rows = [(vec_id, [rng.gauss(0, 1) for _ in range(6)]) for vec_id in range(-20, 200)]
    rows += [
        (vec_id, [rng.choice([-3.0, 0.0, 3.0]) for _ in range(2)])
        for vec_id in range(200, 300)
    ]
    rows += [
        (300, None),
        (305, [1.0, None]),
        (310, [math.nan]),
        (311, [math.inf]),
        (315, []),
        (None, [9.0]),
    ]
    rows += [rows[0], (0, [5.0] * 6), (320, [1e6 + 0.1] * 6), (321, [1e6 + 0.3] * 6)]
    assert search(spark, rows, 5, block_rows) == compute_expected_top_k(rows, 5)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [-1.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert search(spark, rows, 5, 2) == compute_expected_top_k(rows, 5)


def test_threshold_algorithm_terminates_early():
    vectors = np.random.default_rng(15).normal(0, 100, (20_000, 3)).astype(np.int64)
    _, scores, depths = SortedLists(vectors).top(
        vectors[:50], 5, np.zeros((50, 2), int)
    )
    assert (scores == np.sort(vectors[:50] @ vectors.T)[:, :-6:-1]).all()
    assert depths.max() < 1000
