"""Defensive line analytics from tracking frames: line-breaking passes, back line gaps and gap changes over time."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from pitchlake.analytics.facts import (
    HAS_END,
    HAS_START,
    build_match_ordering,
    deduplicate_events,
)
from pitchlake.analytics.frames import (
    FRAME_KEY_COLUMNS,
    PLAYER_X,
    PLAYER_Y,
    length,
    visible_players,
)
from pitchlake.functions.pitch import BOUNDS, GOAL_Y, LENGTH, Bounds
from pitchlake.operators.ordered import add_lookback_columns

BACK_LINE_SIZE = 4

_IS_OUTFIELD_OPPONENT = (
    "p.teammate IS NOT TRUE AND p.keeper IS NOT TRUE AND p.actor IS NOT TRUE"
)


def line_breaking_passes(
    facts: DataFrame, frames: DataFrame, bounds: Bounds = BOUNDS
) -> DataFrame:
    """Count the defenders bypassed by each completed forward pass with a frame, and flag last-line breaks."""
    forward_passes = facts.filter(
        f"is_completed_pass AND {HAS_START} AND {HAS_END} AND end_x > start_x"
    )
    defenders = visible_players(frames, bounds, _IS_OUTFIELD_OPPONENT)
    defender_positions = defenders.selectExpr(
        *FRAME_KEY_COLUMNS, f"transform(players, p -> {PLAYER_X}) AS defender_xs"
    ).dropDuplicates(FRAME_KEY_COLUMNS)
    return (
        deduplicate_events(forward_passes, "team_id", "player_id", "start_x", "end_x")
        .join(defender_positions, FRAME_KEY_COLUMNS)
        .selectExpr(
            *FRAME_KEY_COLUMNS,
            "team_id",
            "player_id",
            "bigint(size(defender_xs)) AS defenders_seen",
            "bigint(size(filter(defender_xs, x -> start_x < x AND x < end_x))) AS bypassed",
            "array_max(defender_xs) AS last_line_x",
            "(start_x < array_max(defender_xs) AND array_max(defender_xs) < end_x) IS TRUE AS breaks_last_line",
        )
    )


def defensive_line_gaps(frames: DataFrame, bounds: Bounds = BOUNDS) -> DataFrame:
    """Return one row per gap between adjacent players in the back line (the four deepest outfield opponents)."""
    return _compute_back_line_gaps(frames, bounds).selectExpr(
        *FRAME_KEY_COLUMNS, "inline(gaps)"
    )


def gap_vector_index(
    facts: DataFrame,
    frames: DataFrame,
    danger_yards: float = 30,
    bounds: Bounds = BOUNDS,
) -> DataFrame:
    """Measure the change in back line gaps between consecutive tracked events of an attack.

    Only events of the team in possession are compared, because frames use the acting team's perspective.
    Each gap's change in width is weighted by ``exp(-distance to goal / danger_yards)``. The index is the sum
    of the weighted changes divided by the elapsed seconds (minimum 1): positive when gaps widen near the goal,
    negative when they close. ``vector_shift`` is the total displacement of the gap vectors, which also detects
    a line that staggers without widening. ``weak_gap`` is the gap with the largest weighted increase in width,
    or null if none widened, and ``weak_x`` and ``weak_y`` are its midpoint.
    """
    attack_keys = ("period", "possession_id", "team_id")
    events = deduplicate_events(
        facts.filter("team_id = possession_team_id"), "index", "clock", *attack_keys
    )
    tracked_events = events.join(
        _compute_back_line_gaps(frames, bounds), FRAME_KEY_COLUMNS
    )

    def lag_previous_event(window: WindowSpec) -> dict[str, Column]:
        return {"before": F.lag(F.struct("event_id", "clock", "gaps")).over(window)}

    def sum_changes_sql(term: str) -> str:
        return f"aggregate(changes, 0D, (total, c) -> total + {term})"

    goal_distance_sql = length(f"{LENGTH} - now.mid_x", f"{GOAL_Y} - now.mid_y")
    changes_sql = f"""zip_with(before.gaps, gaps, (was, now) -> struct(
        (now.gap_width - was.gap_width) * exp(-{goal_distance_sql} / {danger_yards}) AS danger,
        now AS gap,
        now.gap_width - was.gap_width AS growth,
        {length("now.gap_dx - was.gap_dx", "now.gap_dy - was.gap_dy")} AS shift))"""
    return (
        add_lookback_columns(
            tracked_events,
            build_match_ordering(facts, *attack_keys),
            1,
            lag_previous_event,
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "*", f"{changes_sql} AS changes", "clock - before.clock AS elapsed_seconds"
        )
        .selectExpr("*", "array_max(filter(changes, c -> c.danger > 0)).gap AS weakest")
        .selectExpr(
            *FRAME_KEY_COLUMNS,
            "before.event_id AS previous_event_id",
            "team_id",
            "possession_id",
            "elapsed_seconds",
            "array_max(gaps.gap_width) AS widest_gap",
            f"{sum_changes_sql('greatest(c.growth, 0)')} AS opened",
            f"{sum_changes_sql('greatest(-c.growth, 0)')} AS closed",
            f"{sum_changes_sql('c.shift')} AS vector_shift",
            f"{sum_changes_sql('c.danger')} / greatest(elapsed_seconds, 1) AS gap_vector_index",
            "weakest.gap_number AS weak_gap",
            "weakest.mid_x AS weak_x",
            "weakest.mid_y AS weak_y",
        )
    )


def _extract_back_lines(frames: DataFrame, bounds: Bounds) -> DataFrame:
    """Return the back line's player locations, sorted by y, for each frame with a complete back line."""
    locations_sql = f"transform(players, (p, slot) -> struct(-{PLAYER_X} AS upfield, slot, {PLAYER_Y} AS y))"
    deepest_sql = f"slice(sort_array({locations_sql}), 1, {BACK_LINE_SIZE})"
    sorted_by_y_sql = f"sort_array(transform({deepest_sql}, d -> struct(d.y AS y, d.slot AS slot, -d.upfield AS x)))"
    back_lines = visible_players(frames, bounds, _IS_OUTFIELD_OPPONENT).selectExpr(
        *FRAME_KEY_COLUMNS, f"{sorted_by_y_sql} AS line"
    )
    return back_lines.dropDuplicates(FRAME_KEY_COLUMNS).filter(
        f"size(line) = {BACK_LINE_SIZE}"
    )


def _compute_back_line_gaps(frames: DataFrame, bounds: Bounds) -> DataFrame:
    """Convert each line from ``_extract_back_lines`` to an array of ``gaps`` between adjacent players."""

    def build_gap_sql(gap_number: int) -> str:
        first = f"line[{gap_number - 1}]"
        second = f"line[{gap_number}]"
        dx = f"{second}.x - {first}.x"
        dy = f"{second}.y - {first}.y"
        return f"""struct({gap_number} AS gap_number, {dx} AS gap_dx, {dy} AS gap_dy, {length(dx, dy)} AS gap_width,
                          ({first}.x + {second}.x) / 2 AS mid_x, ({first}.y + {second}.y) / 2 AS mid_y)"""

    gaps_sql = ", ".join(map(build_gap_sql, range(1, BACK_LINE_SIZE)))
    return _extract_back_lines(frames, bounds).selectExpr(
        *FRAME_KEY_COLUMNS, f"array({gaps_sql}) AS gaps"
    )
