"""Convex hull and Voronoi areas of the player positions in a frame, vectorised over Arrow batches of frames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pitchlake.functions.pitch import LENGTH, WIDTH

_MAX_ELEMENTS_PER_BATCH = 100_000


def convex_hull_area(xs: Column | str, ys: Column | str) -> Column:
    """Return the convex hull area of points given as two coordinate arrays without nulls."""
    return F.arrow_udf(hull_areas, DoubleType())(xs, ys)


def voronoi_area_share(
    xs: Column | str, ys: Column | str, is_own: Column | str
) -> Column:
    """Return the exact fraction of the pitch that is strictly closer to an ``is_own`` point than to any opponent."""
    return F.arrow_udf(nearest_shares, DoubleType())(xs, ys, is_own)


def _group_by_length(*list_columns: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Group rows by non-zero list length, yielding each group's row indices and one matrix per column."""
    lengths = list_columns[0].value_lengths().fill_null(0).to_numpy()
    starts = np.cumsum(lengths) - lengths
    flat_columns = [
        column.flatten().to_numpy(zero_copy_only=False) for column in list_columns
    ]
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        indices = starts[rows, None] + np.arange(length)
        yield rows, *(values[indices] for values in flat_columns)


def hull_areas(xs: pa.Array, ys: pa.Array) -> pa.Array:
    """Compute ``convex_hull_area`` for one Arrow batch."""
    areas = np.zeros(len(xs))
    for rows, x, y in _group_by_length(xs, ys):
        points = np.sort(x + 1j * y, axis=1)
        points = points - points[:, :1]
        area = _monotone_chain_area(points) + _monotone_chain_area(points[:, ::-1])
        areas[rows] = np.clip(area, 0, np.ptp(x, axis=1) * np.ptp(y, axis=1))
    return pa.array(areas)


def _cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.imag - a.imag * b.real


def _monotone_chain_area(points: np.ndarray) -> np.ndarray:
    """Run Andrew's monotone chain on each row of sorted complex points and return its signed area about the origin."""
    chain = np.zeros_like(points)
    size = np.zeros(len(points), int)
    for point in points.T:
        rows = np.flatnonzero(size >= 2)
        while rows.size:
            second_last = chain[rows, size[rows] - 2]
            last = chain[rows, size[rows] - 1]
            rows = rows[_cross(last - second_last, point[rows] - second_last) <= 0]
            size[rows] -= 1
            rows = rows[size[rows] >= 2]
        chain[np.arange(len(points)), size] = point
        size += 1
    is_edge = np.arange(1, points.shape[1]) < size[:, None]
    return (_cross(chain[:, :-1], chain[:, 1:]) * is_edge).sum(axis=1) / 2


def nearest_shares(xs: pa.Array, ys: pa.Array, is_own: pa.Array) -> pa.Array:
    """Compute ``voronoi_area_share`` for one Arrow batch by summing the cell areas of the ``is_own`` points."""
    areas = np.zeros(len(xs))
    for rows, x, y, own_mask in _group_by_length(xs, ys, is_own):
        points = x + 1j * y
        point_indices = np.arange(x.shape[1])
        frames, players = np.nonzero(own_mask)
        batch_size = max(1, _MAX_ELEMENTS_PER_BATCH // len(point_indices))
        for start in range(0, len(frames), batch_size):
            frame = frames[start : start + batch_size]
            player = players[start : start + batch_size]
            sites = points[frame, player]
            neighbours = points[frame] - sites[:, None]
            # Exclude sites that coincide with an opponent, and count coincident teammates only once.
            is_valid = ~(
                (neighbours == 0)
                & (~own_mask[frame] | (point_indices < player[:, None]))
            ).any(axis=1)
            np.add.at(
                areas,
                rows[frame[is_valid]],
                _voronoi_cell_areas(sites[is_valid], neighbours[is_valid]),
            )
    return pa.array(np.clip(areas / (LENGTH * WIDTH), 0, 1))


def _voronoi_cell_areas(sites: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Return each site's Voronoi cell area by clipping the pitch against the bisector with each neighbour.

    Points are complex numbers relative to their site. Polygon rows are padded by repeating the last vertex.
    Neighbours are processed nearest first, so most of the distant ones require no clipping.
    """
    cells = np.array([0, LENGTH, LENGTH + 1j * WIDTH, 1j * WIDTH]) - sites[:, None]
    for point in np.take_along_axis(
        neighbours, np.argsort(np.abs(neighbours), axis=1), axis=1
    ).T[:, :, None]:
        signed_dist = (cells.real - point.real / 2) * point.real + (
            cells.imag - point.imag / 2
        ) * point.imag
        rows_to_clip = np.flatnonzero((signed_dist > 0).any(axis=1))
        if rows_to_clip.size:
            clipped = _clip_polygons(cells[rows_to_clip], signed_dist[rows_to_clip])
            if clipped.shape[1] > cells.shape[1]:
                cells = np.pad(
                    cells, ((0, 0), (0, clipped.shape[1] - cells.shape[1])), mode="edge"
                )
            cells[rows_to_clip] = clipped
    return _cross(cells, np.roll(cells, -1, axis=1)).sum(axis=1) / 2


def _clip_polygons(vertices: np.ndarray, signed_dist: np.ndarray) -> np.ndarray:
    """Clip each convex polygon to the half-plane ``signed_dist <= 0`` (one Sutherland-Hodgman step)."""
    next_vertex = np.roll(vertices, -1, axis=1)
    next_dist = np.roll(signed_dist, -1, axis=1)
    crosses = signed_dist * next_dist < 0
    intersections = vertices + (next_vertex - vertices) * (
        signed_dist / np.where(crosses, signed_dist - next_dist, 1)
    )
    candidates = np.stack([vertices, intersections], axis=2).reshape(len(vertices), -1)
    keep_mask = np.stack(
        [(signed_dist <= 0) & (vertices != next_vertex), crosses], axis=2
    ).reshape(len(vertices), -1)
    sizes = keep_mask.sum(axis=1, keepdims=True)
    positions = np.minimum(
        np.arange(max(sizes.max(), vertices.shape[1])), np.maximum(sizes - 1, 0)
    )
    indices = np.take_along_axis(
        np.argsort(~keep_mask, axis=1, kind="stable"), positions, axis=1
    )
    return np.take_along_axis(candidates, indices, axis=1)
