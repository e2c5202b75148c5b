"""Approximate nearest neighbours using NN-Descent (Dong, Charikar and Li, 2011), at near-constant cost per point."""

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.operators.grouped import map_groups
from pitchlake.operators.keyed import attach
from pitchlake.runtime import checkpoint, checkpoint_iteration

log = logging.getLogger(__name__)

_EDGE_SCHEMA = "id bigint, neighbour bigint, distance double"
_ORDERS, _PLANES, _LOT = 3, 62, 128


def approximate_neighbours(
    points: DataFrame, k: int, width: int = 16, tolerance: float = 0.05
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per ``id`` and ``vector``, as ``neighbour``, ``rank`` and ``distance``.

    Each point keeps its ``width`` best candidates, initialized from nearby rows in several locality-sensitive sort
    orders. A neighbour of a neighbour is likely to be close too, so each iteration compares points that share a
    neighbour. Iteration stops when the fraction of points whose top ``k`` improved is at most ``tolerance``.
    The returned distances are exact.
    """
    points = checkpoint(points.select("id", "vector"))
    width = max(width, k)
    num_points = points.count()
    compared = points.sparkSession.sparkContext.accumulator(0)
    compare = partial(_compare_candidates, width=width, compared=compared)
    edges = checkpoint_iteration(
        _keep_nearest_edges(
            _build_initial_edges(points, compare, max(_LOT, width + 1)), width
        )
    )
    state = _add_search_radius(points, edges, k, width)
    num_improved = num_points
    while num_improved > tolerance * num_points:
        neighbourhoods = edges.selectExpr(
            "stack(2, id, neighbour, neighbour, id) AS (centre, id)"
        ).distinct()
        chunk_id = F.expr(
            f"row_number() OVER (PARTITION BY centre ORDER BY xxhash64(centre, id)) div {_LOT}"
        )
        members = attach(
            neighbourhoods.withColumn("lot", chunk_id), state.drop("total"), ["id"]
        )
        candidate_edges = map_groups(members, ["centre", "lot"], compare, _EDGE_SCHEMA)
        edges = checkpoint_iteration(
            _keep_nearest_edges(edges.drop("rank").union(candidate_edges), width)
        )
        previous_totals = state.selectExpr("id", "total AS before")
        state = _add_search_radius(points, edges, k, width)
        num_improved = (
            state.join(previous_totals, "id")
            .filter("total < before * (1 - 1e-9)")
            .count()
        )
    log.info(
        "Compared each of %d points with %d others",
        num_points,
        compared.value // max(num_points, 1),
    )
    return edges.filter(F.col("rank") <= k)


def _build_initial_edges(
    points: DataFrame, compare: partial, chunk_size: int
) -> DataFrame:
    """Sort points by mean-centred random hyperplane hashes (LSH) and compare them in consecutive chunks."""
    means = (
        points.selectExpr("posexplode(vector)")
        .groupBy("pos")
        .agg(F.round(F.avg("col"), 9))
    )
    centroid = np.array([mean for _, mean in sorted(means.collect())])
    hyperplanes = np.random.default_rng(0).normal(
        size=(_ORDERS, len(centroid), _PLANES)
    )

    @F.arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        hashes = ((_to_matrix(vectors) - centroid) @ hyperplanes > 0) @ (
            1 << np.arange(_PLANES)
        )
        return pa.array(hashes.T.tolist(), pa.list_(pa.int64()))

    def compare_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            remaining = pa.concat_batches([*pending, batch])
            while len(remaining) >= 2 * chunk_size:
                yield compare(remaining[:chunk_size])
                remaining = remaining[chunk_size:]
            pending = [remaining]
        yield from map(compare, pending)

    hashed = points.select(
        "*",
        F.lit(np.inf).alias("radius"),
        F.posexplode(hash_vectors("vector")).alias("order", "code"),
    )
    sort_keys = ("order", "code", F.xxhash64("order", "id"))
    num_partitions = _ORDERS * points.count() // (256 * chunk_size) + 1
    return (
        hashed.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(compare_chunks, _EDGE_SCHEMA)
    )


def _keep_nearest_edges(edges: DataFrame, width: int) -> DataFrame:
    """Keep the ``width`` nearest edges per point, breaking ties by hash so identical points pick different neighbours."""
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", F.xxhash64("id", "neighbour"))
    )
    return (
        edges.dropDuplicates(["id", "neighbour"])
        .withColumn("rank", rank)
        .filter(F.col("rank") <= width)
    )


def _add_search_radius(
    points: DataFrame, edges: DataFrame, k: int, width: int
) -> DataFrame:
    """Add each point's search ``radius`` for better candidates and the ``total`` distance to its top ``k``."""
    distance_stats = edges.groupBy("id").agg(
        F.expr(f"if(count(*) < {width}, double('inf'), max(distance)) AS radius"),
        F.expr(f"sum(if(rank <= {k}, distance, 0)) AS total"),
    )
    return checkpoint_iteration(points.join(distance_stats, "id"))


def _compare_candidates(
    members: pa.RecordBatch, width: int, compared: Accumulator
) -> pa.RecordBatch:
    """Compare all pairs in a small batch and return up to ``width`` neighbours within each point's radius."""
    ids, first_indices = np.unique(members["id"].to_numpy(), return_index=True)
    vectors = _to_matrix(members["vector"])[first_indices]
    radius = members["radius"].to_numpy()[first_indices]
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    np.put_along_axis(
        distances, np.argsort(distances, axis=1)[:, width:], np.inf, axis=1
    )
    src, dst = np.nonzero(distances < radius[:, None])
    compared.add(len(ids) * (len(ids) - 1))
    return pa.record_batch(
        {"id": ids[src], "neighbour": ids[dst], "distance": distances[src, dst]}
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
