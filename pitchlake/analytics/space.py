"""Spatial metrics from tracking frames: opponent proximity, team shape, space control and camera coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.facts import build_measures, deduplicate_events
from pitchlake.analytics.frames import (
    FRAME_KEY_COLUMNS,
    FRAME_KEY_EXPRS,
    PLAYER_X,
    PLAYER_Y,
    distance_sql,
    visible_players,
)
from pitchlake.functions.pitch import BOUNDS, Bounds
from pitchlake.functions.shapes import convex_hull_area, voronoi_area_share

_COORDINATE_EXPRS = (
    f"transform(players, p -> {PLAYER_X}) AS xs",
    f"transform(players, p -> {PLAYER_Y}) AS ys",
)


def opponent_proximity(
    frames: DataFrame, radius: int = 5, bounds: Bounds = BOUNDS
) -> DataFrame:
    """Compute the nearest opponent's distance and the opponent count within ``radius`` yards of each frame's actor."""
    opponents = "filter(players, (p, n) -> n != actor_slot AND p.teammate IS NOT TRUE)"
    return (
        visible_players(frames, bounds, "p.actor OR p.teammate IS NOT TRUE")
        .selectExpr("*", "int(array_position(players.actor, true)) - 1 AS actor_slot")
        .selectExpr("*", "get(players, actor_slot).location AS actor")
        .selectExpr("*", "actor[0] AS actor_x", "actor[1] AS actor_y")
        .selectExpr(
            "*",
            f"transform({opponents}, p -> {distance_sql('actor_x', 'actor_y')}) AS distances",
        )
        .selectExpr(
            *FRAME_KEY_COLUMNS,
            "actor_x",
            "actor_y",
            "bigint(size(distances)) AS opponents",
            "array_min(distances) AS nearest_opponent",
            f"bigint(size(filter(distances, d -> d <= {radius}))) AS `opponents_within_{radius}`",
        )
        .dropDuplicates(FRAME_KEY_COLUMNS)
        .filter("actor_x IS NOT NULL")
    )


def tracked_events(facts: DataFrame, frames: DataFrame) -> DataFrame:
    """Count the events with a non-empty freeze frame for each team in each match."""
    frame_keys = frames.filter("size(freeze_frame) > 0").selectExpr(*FRAME_KEY_EXPRS)
    events = deduplicate_events(facts.filter("team_id IS NOT NULL"), "team_id").join(
        frame_keys, FRAME_KEY_COLUMNS, "left_semi"
    )
    return events.groupBy("match_id", "team_id").agg(
        F.count("*").alias("tracked_events")
    )


def completion_by_space(
    facts: DataFrame, frames: DataFrame, tight_yards: float = 2, close_yards: float = 5
) -> DataFrame:
    """Compute each team's pass completion rate, bucketed by the passer's distance to the nearest opponent."""
    passes = deduplicate_events(
        facts.filter("is_pass AND team_id IS NOT NULL"), "team_id", "is_completed_pass"
    )
    band_expr = f"""CASE WHEN nearest_opponent <= {tight_yards} THEN 'tight'
                    WHEN nearest_opponent <= {close_yards} THEN 'close'
                    ELSE 'free' END AS space_band"""
    return (
        passes.join(
            opponent_proximity(frames).filter("nearest_opponent IS NOT NULL"),
            FRAME_KEY_COLUMNS,
        )
        .groupBy("team_id", F.expr(band_expr))
        .agg(F.count("*").alias("passes"), *build_measures("completed_passes"))
        .selectExpr("*", "completed_passes / passes AS completion_rate")
    )


def team_shape(frames: DataFrame, bounds: Bounds = BOUNDS) -> DataFrame:
    """Compute the centroid, depth, width and convex hull area of each team's visible outfield players per frame."""
    players_by_side = visible_players(
        frames, bounds, "p.keeper IS NOT TRUE"
    ).selectExpr(
        *FRAME_KEY_COLUMNS,
        """stack(2, 'own', filter(players, p -> p.teammate),
                    'opponent', filter(players, p -> p.teammate IS NOT TRUE)) AS (side, players)""",
    )
    return (
        players_by_side.filter("size(players) > 0")
        .selectExpr(*FRAME_KEY_COLUMNS, "side", *_COORDINATE_EXPRS)
        .withColumn("hull_area", convex_hull_area("xs", "ys"))
        .selectExpr(
            *FRAME_KEY_COLUMNS,
            "side",
            "bigint(size(xs)) AS players",
            "aggregate(xs, 0D, (total, x) -> total + x) / size(xs) AS centre_x",
            "aggregate(ys, 0D, (total, y) -> total + y) / size(ys) AS centre_y",
            "array_max(xs) - array_min(xs) AS depth",
            "array_max(ys) - array_min(ys) AS width",
            "hull_area",
        )
        .dropDuplicates([*FRAME_KEY_COLUMNS, "side"])
    )


def space_control(frames: DataFrame, bounds: Bounds = BOUNDS) -> DataFrame:
    """Compute the acting team's Voronoi share of the pitch for each frame in which both teams are visible."""
    return (
        visible_players(frames, bounds)
        .selectExpr(
            *FRAME_KEY_COLUMNS,
            *_COORDINATE_EXPRS,
            "transform(players, p -> p.teammate IS TRUE) AS is_own",
        )
        .dropDuplicates(FRAME_KEY_COLUMNS)
        .filter("array_contains(is_own, true) AND array_contains(is_own, false)")
        .select(
            *FRAME_KEY_COLUMNS,
            F.expr("bigint(size(array_remove(is_own, false))) AS own_players"),
            F.expr("bigint(size(array_remove(is_own, true))) AS opponents"),
            voronoi_area_share("xs", "ys", "is_own").alias("own_share"),
        )
    )


def camera_coverage(frames: DataFrame) -> DataFrame:
    """Summarise the tracking camera's visible area (by the shoelace formula) and visible player count per match."""
    is_polygon = (
        "size(v) >= 6 AND size(v) % 2 = 0 AND forall(v, value -> value IS NOT NULL)"
    )
    shoelace_sum = """aggregate(sequence(0, size(v) - 2, 2), 0D,
        (total, n) -> total + (v[n] * v[(n + 3) % size(v)] - v[(n + 2) % size(v)] * v[n + 1]))"""
    return (
        frames.selectExpr(
            *FRAME_KEY_EXPRS,
            "visible_area AS v",
            "coalesce(array_size(freeze_frame.actor), 0) AS seen",
        )
        .selectExpr(
            *FRAME_KEY_COLUMNS,
            f"if({is_polygon}, abs({shoelace_sum}) / 2, NULL) AS area",
            "seen",
        )
        .dropDuplicates(FRAME_KEY_COLUMNS)
        .groupBy("match_id")
        .agg(
            F.expr("count(*) AS frame_count"),
            F.expr("count(area) AS usable_frames"),
            *(
                F.expr(f"{statistic}(area) AS {statistic}_area")
                for statistic in ("mean", "min", "max")
            ),
            F.expr("mean(seen) AS mean_players"),
        )
    )
