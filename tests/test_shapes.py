"""Test convex hull areas and pitch control shares against brute force."""

from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.functions.shapes import hull_areas, nearest_shares

# Use a coarse grid that extends beyond the pitch, so that duplicate and collinear points are common.
POINTS = st.tuples(st.integers(-1, 25), st.integers(-1, 17)).map(
    lambda point: (5.0 * point[0], 5.0 * point[1])
)


def column(frames, field_index, data_type):
    return pa.array(
        [[entry[field_index] for entry in frame] for frame in frames],
        pa.list_(data_type),
    )


def compute_brute_force_hull(points):
    """Return the convex hull area. An edge is on the hull if every point lies to its left or between its endpoints."""

    def is_left_of_or_on_edge(a, b, c):
        cross_product = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
        return cross_product > 0 or (cross_product == 0 and min(a, b) <= c <= max(a, b))

    edges = [
        (a, b)
        for a, b in permutations(set(points), 2)
        if all(is_left_of_or_on_edge(a, b, c) for c in points)
    ]
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in edges) / 2


def estimate_pitch_control_share(players):
    x, y = np.meshgrid(np.arange(0.13, 120, 0.25), np.arange(0.11, 80, 0.25))
    min_sq_distance = {side: np.full(x.shape, np.inf) for side in (True, False)}
    for px, py, is_teammate in players:
        min_sq_distance[is_teammate] = np.minimum(
            min_sq_distance[is_teammate], (x - px) ** 2 + (y - py) ** 2
        )
    return np.mean(min_sq_distance[True] < min_sq_distance[False])


@settings(deadline=None, derandomize=True)
@given(st.lists(st.lists(POINTS, max_size=11), max_size=5))
def test_hull_area(frames):
    areas = hull_areas(column(frames, 0, pa.float64()), column(frames, 1, pa.float64()))
    assert areas.to_pylist() == pytest.approx(
        [compute_brute_force_hull(points) for points in frames]
    )


@settings(deadline=None, derandomize=True, max_examples=60)
@given(
    st.lists(
        st.lists(
            st.tuples(POINTS, st.booleans()).map(lambda p: (*p[0], p[1])), max_size=22
        ),
        max_size=3,
    )
)
def test_pitch_control_share_matches_grid_estimate(frames):
    xs, ys = (column(frames, axis, pa.float64()) for axis in (0, 1))
    shares = nearest_shares(xs, ys, column(frames, 2, pa.bool_()))
    assert shares.to_pylist() == pytest.approx(
        [estimate_pitch_control_share(players) for players in frames], abs=0.005
    )
