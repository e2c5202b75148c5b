"""Probability models for expected goals, pass completion and scoring within a possession.

To avoid target leakage, features use only what is known at the time of the action, never its consequences or
later events.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.facts import (
    HAS_END,
    HAS_START,
    EVENT_ORDER_KEY,
    deduplicate_events,
)
from pitchlake.analytics.shots import shot_geometry
from pitchlake.functions.pitch import (
    GOAL_Y,
    LENGTH,
    goal_angle,
    goal_distance,
    in_penalty_box,
    planar_distance,
)
from pitchlake.models.logistic import fit_and_score
from pitchlake.operators.keyed import attach

_COORDINATE_COLUMNS = ("start_x", "start_y", "end_x", "end_y")

SHOT_FEATURES = {
    "distance": "least(goal_distance, 50) / 10",
    "log_distance": "ln(1 + goal_distance)",
    "angle": "goal_angle",
    "header": "shot_body_part = 'Head'",
    "pressed": "is_under_pressure",
    "blockers": "if(defenders_in_cone > 4, 4, defenders_in_cone)",
    "no_frame": "defenders_in_cone IS NULL",
    "keeper_nearness": "5 / (5 + keeper_distance)",
}

PASS_FEATURES = {
    "length": "least(length, 80) / 20",
    "log_length": "ln(1 + length)",
    "forwardness": "try_divide(end_x - start_x, length)",
    "start_depth": f"2 * start_x / {LENGTH}",
    "end_depth": f"2 * end_x / {LENGTH}",
    "end_depth_squared": f"pow(2 * end_x / {LENGTH} - 1, 2)",
    "end_width": f"abs(end_y - {GOAL_Y}) / 20",
    "into_box": "ends_in_box",
    "high": "pass_height = 'High Pass'",
    "low": "pass_height = 'Low Pass'",
    "header": "pass_body_part = 'Head'",
    "pressed": "is_under_pressure",
}

ATTACK_FEATURES = {
    "carry": "is_carry",
    "ball_lost": "is_lost",
    "pressed": "is_under_pressure",
    "counter_attack": "play_pattern = 'From Counter'",
    "start_distance": "start_distance / 30",
    "end_distance": "coalesce(end_distance, start_distance) / 30",
    "log_end_distance": "ln(1 + coalesce(end_distance, start_distance))",
    "end_angle": "end_angle",
}


def predict_expected_goals(facts_df: DataFrame) -> DataFrame:
    """Predict the goal probability of each shot with a location. Unlabelled shots are scored but not trained on."""
    label_expr = "if(shot_outcome IS NULL, NULL, is_goal) AS is_goal"
    shots_df = shot_geometry(
        facts_df, "shot_body_part", "is_under_pressure", label_expr
    )
    scored_df = fit_and_score(shots_df, "is_goal", SHOT_FEATURES, "goal_probability")
    return scored_df.select(
        "match_id", "event_id", "is_holdout", "is_goal", "goal_probability"
    )


def predict_pass_completion(facts_df: DataFrame) -> DataFrame:
    """Predict an average player's completion probability for each pass with valid start and end coordinates."""
    feature_cols = ("pass_height", "pass_body_part", "is_under_pressure")
    valid_df = facts_df.filter(f"is_pass AND {HAS_START} AND {HAS_END}")
    passes_df = deduplicate_events(
        valid_df,
        "player_id",
        *_COORDINATE_COLUMNS,
        *feature_cols,
        "is_completed_pass AS is_complete",
    ).withColumns(
        {
            "length": planar_distance(*_COORDINATE_COLUMNS),
            "ends_in_box": in_penalty_box("end_x", "end_y"),
        }
    )
    scored_df = fit_and_score(
        passes_df, "is_complete", PASS_FEATURES, "completion_probability"
    )
    return scored_df.select(
        "match_id",
        "event_id",
        "player_id",
        "is_holdout",
        "is_complete",
        "completion_probability",
    )


def predict_scoring_probability(facts_df: DataFrame) -> DataFrame:
    """For each pass and carry with a location, predict the probability that its team scores later in the possession."""
    possession_keys = ["match_id", "possession_id", "team_id"]
    last_goals_df = (
        facts_df.filter("is_goal")
        .groupBy(*possession_keys)
        .agg(F.expr(f"max({EVENT_ORDER_KEY}) AS last_goal"))
    )
    feature_cols = (
        "is_carry",
        "is_under_pressure",
        "play_pattern",
        "is_pass AND NOT is_completed_pass AS is_lost",
    )
    valid_df = facts_df.filter(
        f"(is_pass OR is_carry) AND team_id IS NOT NULL AND {HAS_START}"
    )
    actions_df = deduplicate_events(
        valid_df,
        "index",
        "possession_id",
        "team_id",
        *_COORDINATE_COLUMNS,
        *feature_cols,
    )
    labelled_df = attach(
        actions_df, last_goals_df, possession_keys, "left"
    ).withColumns(
        {
            "leads_to_goal": F.expr(f"(last_goal > {EVENT_ORDER_KEY}) IS TRUE"),
            "start_distance": goal_distance("start_x", "start_y"),
            "end_distance": goal_distance("end_x", "end_y"),
            "end_angle": goal_angle("end_x", "end_y"),
        }
    )
    scored_df = fit_and_score(
        labelled_df, "leads_to_goal", ATTACK_FEATURES, "scoring_probability"
    )
    return scored_df.select(
        "match_id", "event_id", "is_holdout", "leads_to_goal", "scoring_probability"
    )
