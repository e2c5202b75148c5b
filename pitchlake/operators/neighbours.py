"""k-nearest-neighbour search without an all-pairs comparison."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.runtime import checkpoint

# Caps the data sent to every task: the pivots (128 kB per dimension) and one row of tile counts per cell.
MAX_CELLS = 16_384

_MAX_DISTANCES_PER_CHUNK = 4_000_000
_NEIGHBOURS_DDL = "found array<struct<neighbour bigint, distance double>>"


def nearest_neighbours(
    points: DataFrame, k: int, reach: float = 1.0, tile: int = 4096
) -> DataFrame:
    """Find the ``k`` nearest neighbours per ``id`` and ``vector``, as ``neighbour``, ``rank`` and ``distance``.

    Sampled pivots partition the space into Voronoi cells. Each point first searches its own cell to get an upper
    bound on its search radius. It then probes every other cell whose boundary is closer than ``reach`` times that
    radius. With ``reach`` 1 the result is exact. Below 1 fewer cells are probed, and each returned distance is
    at most the true neighbour's distance divided by ``reach``.

    Each task compares about ``tile`` query points with about ``tile`` members of a cell, and returns only ``k``
    candidates per query. Skewed cells are split into more tiles.
    """
    points = checkpoint(points.select("id", "vector"))
    num_cells = min(math.ceil(math.sqrt(points.count()) / 4), MAX_CELLS)
    sample = points.orderBy(F.xxhash64("id"), "id").take(num_cells)
    pivots = np.unique(np.array([point.vector for point in sample]), axis=0)

    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        chunks = [
            sq_distances.argmin(axis=1)
            for _, sq_distances in _iter_squared_distances(_to_matrix(vectors), pivots)
        ]
        return pa.array(np.concatenate(chunks), pa.int32())

    def search_own_shard(members: pa.Table) -> pa.Table:
        neighbours, radius = _find_k_nearest(members, members, k)
        probes = _find_candidate_cells(
            _to_matrix(members["vector"]),
            members["cell"][0].as_py(),
            radius * reach,
            pivots,
        )
        return members.append_column("found", neighbours).append_column(
            "probes", probes
        )

    assigned = checkpoint(points.withColumn("cell", assign_cell("vector")))
    shard_counts = _count_tiles_per_cell(assigned, tile, "shards")
    sharded = assigned.join(shard_counts, "cell").selectExpr(
        "id", "vector", "cell", "pmod(hash(id), shards) AS shard"
    )
    schema = f"id bigint, vector array<double>, cell int, shard int, {_NEIGHBOURS_DDL}, probes array<int>"
    members = checkpoint(
        sharded.groupBy("cell", "shard").applyInArrow(search_own_shard, schema)
    )
    return (
        _search_other_shards(members, shard_counts, k, tile)
        .unionByName(members.select("id", "found"))
        .selectExpr("id", "inline(found)")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour) AS rank",
        )
        .filter(f"rank <= {k}")
    )


def _count_tiles_per_cell(df: DataFrame, tile: int, output_col: str) -> DataFrame:
    """Count the tiles needed per cell. The result has at most ``MAX_CELLS`` rows, so it is safe to broadcast."""
    return F.broadcast(
        df.groupBy("cell").agg(F.expr(f"int(ceil(count(*) / {tile})) AS {output_col}"))
    )


def _search_other_shards(
    members: DataFrame, shard_counts: DataFrame, k: int, tile: int
) -> DataFrame:
    """Search the remaining shards, pairing each ``shard`` of a cell with each batch of its queries (``turn``)."""
    probes = members.selectExpr(
        "id", "vector", "cell AS home", "shard AS home_shard", "explode(probes) AS cell"
    )
    batch_counts = _count_tiles_per_cell(probes, tile, "turns")
    queries = (
        probes.join(shard_counts, "cell")
        .join(batch_counts, "cell")
        .selectExpr(
            "*",
            "int(pmod(xxhash64(id), turns)) AS turn",
            "explode(sequence(0, shards - 1)) AS shard",
        )
        .filter("cell != home OR shard != home_shard")
    )
    replicated_members = members.join(batch_counts, "cell").selectExpr(
        "*", "explode(sequence(0, turns - 1)) AS turn"
    )

    def search_tile(queries: pa.Table, members: pa.Table) -> pa.Table:
        return pa.table(
            {"id": queries["id"], "found": _find_k_nearest(queries, members, k)[0]}
        )

    tile_keys = ["cell", "shard", "turn"]
    columns = [*tile_keys, "id", "vector"]
    left, right = (
        df.select(columns).toDF(*columns).groupBy(tile_keys)
        for df in (queries, replicated_members)
    )
    return left.cogroup(right).applyInArrow(
        search_tile, f"id bigint, {_NEIGHBOURS_DDL}"
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(len(combined), -1)


def _iter_squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances to all targets, one chunk of points at a time to bound memory use."""
    chunk_size = max(1, _MAX_DISTANCES_PER_CHUNK // len(targets))
    sq_norms = (targets**2).sum(axis=1)
    for start in range(0, len(points), chunk_size):
        rows = slice(start, start + chunk_size)
        yield rows, (points[rows] ** 2).sum(axis=1, keepdims=True) - 2 * points[
            rows
        ] @ targets.T + sq_norms


def _to_list_array(mask: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Group ``values``, which has one element per true entry of ``mask``, into one list per mask row."""
    return pa.ListArray.from_arrays(
        np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32), values
    )


def _find_k_nearest(
    queries: pa.Table, members: pa.Table, k: int
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each query's ``k`` nearest members, excluding itself, and the k-th distance (infinite if too few)."""
    neighbours = np.zeros((len(queries), k), np.int64)
    distances = np.full((len(queries), k), np.inf)
    if len(queries) and len(members):
        query_ids = queries["id"].to_numpy()
        member_ids = members["id"].to_numpy()
        points = _to_matrix(queries["vector"])
        targets = _to_matrix(members["vector"])
        effective_k = min(k, len(members))
        for rows, sq_distances in _iter_squared_distances(points, targets):
            sq_distances[query_ids[rows, None] == member_ids] = np.inf
            nearest = np.argpartition(sq_distances, effective_k - 1, axis=1)[
                :, :effective_k
            ]
            exact_distances = np.linalg.norm(
                points[rows, None] - targets[nearest], axis=2
            )
            neighbours[rows, :effective_k] = member_ids[nearest]
            distances[rows, :effective_k] = np.where(
                member_ids[nearest] == query_ids[rows, None], np.inf, exact_distances
            )
    is_valid = np.isfinite(distances)
    matches = pa.StructArray.from_arrays(
        [neighbours[is_valid], distances[is_valid]], ["neighbour", "distance"]
    )
    return _to_list_array(is_valid, matches), distances.max(axis=1)


def _find_candidate_cells(
    points: np.ndarray, home_cell: int, radius: np.ndarray, pivots: np.ndarray
) -> pa.ListArray:
    """For each point in ``home_cell``, return the cells that may contain a neighbour within ``radius``.

    Every other cell lies entirely beyond the hyperplane that bisects its pivot and the home cell's pivot.
    """
    pivot_distances = np.linalg.norm(pivots - pivots[home_cell], axis=1)
    pivot_distances[home_cell] = 1
    chunks = []
    for rows, sq_distances in _iter_squared_distances(points, pivots):
        is_candidate = (
            np.maximum(sq_distances - sq_distances[:, [home_cell]], 0)
            / (2 * pivot_distances)
            < radius[rows, None]
        )
        chunks.append(
            _to_list_array(
                is_candidate, pa.array(np.nonzero(is_candidate)[1], pa.int32())
            )
        )
    return pa.concat_arrays(chunks)
