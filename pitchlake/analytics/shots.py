"""Shot geometry features, derived from each shot's location and freeze frame."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.facts import HAS_START, deduplicate_events
from pitchlake.analytics.frames import PLAYER_X, PLAYER_Y, distance_sql
from pitchlake.functions.events import GOALKEEPER_POSITION
from pitchlake.functions.pitch import (
    BOUNDS,
    LENGTH,
    POST_Y,
    Bounds,
    goal_angle,
    goal_distance,
)


def shot_geometry(
    facts: DataFrame, *extra_exprs: str, bounds: Bounds = BOUNDS
) -> DataFrame:
    """Compute goal distance, goal angle, defenders in the shot cone and keeper distance for each shot with a location.

    The last two are null for a shot without a freeze frame. ``extra_exprs`` are additional SQL expressions
    to select from ``facts``.
    """
    opponents = (
        f"filter(shot_frame, p -> NOT p.teammate AND {bounds.accepts('p.location')})"
    )
    is_keeper = f"p.position.id <=> {GOALKEEPER_POSITION}"
    blockers = f"filter(opponents, p -> NOT {is_keeper} AND {_in_shot_cone_sql()})"
    keeper_distances = f"transform(filter(opponents, p -> {is_keeper}), p -> {distance_sql('start_x', 'start_y')})"
    shots = facts.filter(f"is_shot AND {HAS_START}")
    return deduplicate_events(
        shots.withColumn(
            "opponents", F.expr(f"if(size(shot_frame) > 0, {opponents}, NULL)")
        ),
        goal_distance("start_x", "start_y").alias("goal_distance"),
        goal_angle("start_x", "start_y").alias("goal_angle"),
        f"bigint(array_size({blockers})) AS defenders_in_cone",
        f"get({keeper_distances}, 0) AS keeper_distance",
        *extra_exprs,
    )


def _in_shot_cone_sql() -> str:
    """Return a SQL predicate for whether player ``p`` is inside or on the triangle formed by the shot and the posts.

    Such a point is on the same side of all three edges. The bounding box check handles a degenerate triangle.
    """
    shot = ("start_x", "start_y")
    near_post = (LENGTH, POST_Y[0])
    far_post = (LENGTH, POST_Y[1])
    cross_products = ", ".join(
        f"({to_x} - {from_x}) * ({PLAYER_Y} - {from_y}) - ({to_y} - {from_y}) * ({PLAYER_X} - {from_x})"
        for (from_x, from_y), (to_x, to_y) in pairwise(
            [shot, near_post, far_post, shot]
        )
    )
    return f"""(least({cross_products}) >= 0 OR greatest({cross_products}) <= 0)
        AND {PLAYER_X} >= least(start_x, {LENGTH}) AND {PLAYER_X} <= greatest(start_x, {LENGTH})
        AND {PLAYER_Y} >= least(start_y, {POST_Y[0]}) AND {PLAYER_Y} <= greatest(start_y, {POST_Y[1]})"""
