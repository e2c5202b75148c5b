"""Exact maximum inner product search using the threshold algorithm of Fagin, Lotem and Naor (2003)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.corpus.arrays import lengths_to_offsets
from pitchlake.runtime import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_QUERY_BATCH_SIZE = 512
_ENTRIES_PER_STEP = 1024


def quantise_embeddings(embeddings_df: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings_df.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries_df: DataFrame, candidates_df: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are excluded, and
    ties go to the smaller id. Both sides are hashed into blocks of about ``block_rows`` rows. Each pair of query
    and candidate blocks is cogrouped in a task that builds sorted lists and returns ``k`` rows per query, so
    nothing is broadcast or collected.

    Rows with a null id, vector or component are dropped, and duplicate rows are removed. Different vectors with the
    same id are separate queries or candidates. Shorter vectors are zero-padded. Scores are exact, but are clamped
    to the 64-bit range. Other columns are ignored.
    """
    queries_df, n_query_blocks = _assign_blocks(queries_df, "query_block", block_rows)
    candidates_df, n_candidate_blocks = _assign_blocks(
        candidates_df, "candidate_block", block_rows
    )
    replicated_queries_df = queries_df.withColumn(
        "candidate_block", F.expr(f"explode(sequence(0L, {n_candidate_blocks - 1}))")
    )
    replicated_candidates_df = candidates_df.withColumn(
        "query_block", F.expr(f"explode(sequence(0L, {n_query_blocks - 1}))")
    )
    block_keys = ["query_block", "candidate_block"]
    block_top_k_df = (
        replicated_queries_df.groupBy(block_keys)
        .cogroup(replicated_candidates_df.groupBy(block_keys))
        .applyInArrow(
            lambda a, b: _search_block(a, b, k),
            "query_id long, variant long, vec_id long, score long",
        )
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id", "variant").orderBy(F.desc("score"), "vec_id")
    )
    return block_top_k_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class SortedLists:
    """An index over a matrix, with one list of row indices per dimension, sorted by that component."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0, kind="stable")
        self._values = np.take_along_axis(vectors, self._rows, axis=0)

    def top(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices (padded with -1), their scores, and the scan depth reached.

        Query ``q`` skips the rows in ``range(excluded[q, 0], excluded[q, 1])``. Ties go to the earlier row.

        Sorted access is shared across queries. Each list is scanned from both ends, the high end for positive
        weights and the low end for negative weights, and every new row is scored by random access. The components
        at the current depth give an upper bound on the score of any unseen row. A query stops only once its kth
        score strictly exceeds that threshold, since a row with an equal score could still win the tie-break.
        """
        n_rows, n_dims = self._vectors.shape
        best_rows = np.full((len(queries), k), -1)
        best_scores = np.full((len(queries), k), _LOWEST)
        depths = np.zeros(len(queries), int)
        active = np.arange(len(queries))
        is_seen = np.zeros(n_rows, bool)
        weights = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        depth = 0
        while len(active) and not is_seen.all():
            next_depth = min(
                depth + min(depth + 1, _ENTRIES_PER_STEP // (2 * n_dims) + 1), n_rows
            )
            scanned_rows = np.unique(
                [
                    self._rows[depth:next_depth],
                    self._rows[n_rows - next_depth : n_rows - depth],
                ]
            )
            new_rows = scanned_rows[~is_seen[scanned_rows]]
            depth = next_depth
            is_seen[new_rows], depths[active] = True, depth

            scores = _inner_products(queries[active], self._vectors[new_rows])
            scores[
                (new_rows >= excluded[active, :1]) & (new_rows < excluded[active, 1:])
            ] = _LOWEST
            best_rows[active], best_scores[active] = _merge_top_k(
                best_rows[active], best_scores[active], new_rows, scores
            )

            frontier = np.hstack(
                [self._values[depth - 1], self._values[n_rows - depth]]
            )
            active = active[
                best_scores[active, -1]
                <= _inner_products(weights[active], frontier[None])[:, 0]
            ]
        return best_rows, best_scores, depths


def _assign_blocks(
    vectors_df: DataFrame, block_col: str, block_rows: int
) -> tuple[DataFrame, int]:
    typed_df = vectors_df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = materialize(
        typed_df.filter(
            F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull)
        ).distinct()
    )
    n_blocks = valid_df.count() // block_rows + 1
    hashed_df = valid_df.withColumn("variant", F.xxhash64("vec_id", "vector"))
    return hashed_df.withColumn(block_col, F.pmod("variant", n_blocks)), n_blocks


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    matrix = _as_matrix(
        pa.concat_arrays(
            [table["vector"].combine_chunks() for table in (queries, candidates)]
        )
    )
    self_match_ranges = np.column_stack(
        [np.searchsorted(candidate_ids, query_ids, side) for side in ("left", "right")]
    )
    index = SortedLists(matrix[len(queries) :])
    results = []
    for batch_indices in np.array_split(
        np.arange(len(queries)), len(queries) // _QUERY_BATCH_SIZE + 1
    ):
        rows, scores, _ = index.top(
            matrix[batch_indices], k, self_match_ranges[batch_indices]
        )
        query_keys = queries.select(["vec_id", "variant"]).take(
            batch_indices[np.nonzero(rows >= 0)[0]]
        )
        columns = [
            *query_keys.columns,
            candidate_ids[rows[rows >= 0]],
            scores[rows >= 0],
        ]
        results.append(pa.table(columns, ["query_id", "variant", "vec_id", "score"]))
    return pa.concat_tables(results)


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using floats if no rounding can occur and Python integers otherwise."""
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, _LOWEST + 1, _HIGHEST
    ).astype(np.int64)


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    n_queries, k = rows.shape
    rows = np.hstack([rows, np.broadcast_to(new_rows, new_scores.shape)])
    scores = np.hstack([scores, new_scores])
    query_idx, col_idx = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, -k, None]
    )
    rows = rows[query_idx, col_idx]
    scores = scores[query_idx, col_idx]
    top_idx = np.lexsort([rows, ~scores, query_idx])[
        lengths_to_offsets(np.bincount(query_idx))[:n_queries, None] + np.arange(k)
    ]
    return rows[top_idx], scores[top_idx]
