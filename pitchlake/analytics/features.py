"""Point-in-time features of on-the-ball actions for model training. No feature uses data from after its action."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.facts import (
    HAS_START,
    build_match_ordering,
    build_measures,
    deduplicate_events,
)
from pitchlake.analytics.frames import FRAME_KEY_COLUMNS, PLAYER_X, visible_players
from pitchlake.functions.pitch import BOUNDS, GOAL_Y, LENGTH, Bounds, planar_distance
from pitchlake.operators.keyed import attach
from pitchlake.operators.ordered import (
    GroupOrdering,
    RunningAggregate,
    add_lookback_columns,
    add_running_aggregates,
)
from pitchlake.runtime import materialize


def build_action_features(
    facts: DataFrame, frames: DataFrame, matches: DataFrame, bounds: Bounds = BOUNDS
) -> DataFrame:
    """Build match context and player history features for each pass, carry and shot with a known team.

    The context is the team's previous action in the possession, the score difference, the distance to goal and the
    number of opponents closer to the goal line. The history is the player's pass completion rate on earlier dates.
    """
    dated_actions = attach(
        _build_action_context(facts),
        matches.select("match_id", "match_date"),
        ["match_id"],
        "left",
    )
    actions = materialize(dated_actions)
    opponents = visible_players(
        frames.filter("size(freeze_frame) > 0"), bounds, "p.teammate IS NOT TRUE"
    )
    opponent_positions = opponents.selectExpr(
        *FRAME_KEY_COLUMNS, f"transform(players, p -> {PLAYER_X}) AS opponent_xs"
    ).dropDuplicates(FRAME_KEY_COLUMNS)
    actions_with_history = attach(
        actions,
        _compute_prior_pass_completion(actions),
        ["player_id", "match_date"],
        "left",
    )
    return actions_with_history.join(
        opponent_positions, FRAME_KEY_COLUMNS, "left"
    ).select(
        *FRAME_KEY_COLUMNS,
        *("event_type", "team_id", "player_id", "previous_type", "score_difference"),
        planar_distance("start_x", "start_y", LENGTH, GOAL_Y).alias("goal_distance"),
        F.expr(
            f"if({HAS_START}, bigint(array_size(filter(opponent_xs, x -> x > start_x))), NULL) AS opponents_ahead"
        ),
        "prior_completion",
    )


def _build_action_context(facts: DataFrame) -> DataFrame:
    match_ordering = build_match_ordering(facts)
    actions = match_ordering.gathered(
        facts.filter("(is_pass OR is_carry OR is_shot) AND team_id IS NOT NULL")
    )
    action_columns = (
        "index",
        "event_type",
        "team_id",
        "player_id",
        "possession_id",
        "start_x",
        "start_y",
    )
    with_running_goals = add_running_aggregates(
        deduplicate_events(
            actions, *action_columns, "is_pass", "is_completed_pass", "is_goal"
        ),
        match_ordering,
        match_goals=RunningAggregate(F.sum, "bigint(is_goal)"),
        team_goals=RunningAggregate(F.sum, "bigint(is_goal)", within=("team_id",)),
    )
    possession_ordering = GroupOrdering(
        [*match_ordering.keys, "team_id", "possession_id"],
        match_ordering.order,
        match_ordering.crowded,
    )
    with_previous_type = add_lookback_columns(
        with_running_goals,
        possession_ordering,
        1,
        lambda window: {"previous_type": F.lag("event_type").over(window)},
    )
    return with_previous_type.withColumn(
        "score_difference",
        F.expr("2 * coalesce(team_goals, 0) - coalesce(match_goals, 0)"),
    )


def _compute_prior_pass_completion(actions: DataFrame) -> DataFrame:
    """Compute each player's pass completion rate before each match date.

    Passes are pre-aggregated by player and date, so each window partition has at most one row per date.
    """
    valid_actions = actions.filter("player_id IS NOT NULL AND match_date IS NOT NULL")
    daily_totals = valid_actions.groupBy("player_id", "match_date").agg(
        *build_measures("passes", "completed_passes")
    )
    prior_window = "OVER (PARTITION BY player_id ORDER BY match_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    completion_sql = f"try_divide(sum(completed_passes) {prior_window}, sum(passes) {prior_window}) AS prior_completion"
    return daily_totals.selectExpr("player_id", "match_date", completion_sql)
