"""Team performance with each player on and off the pitch."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.facts import build_measures, deduplicate_events
from pitchlake.analytics.players import SPELL_CONTAINS_EVENT, build_squad_spells
from pitchlake.operators.keyed import attach


def on_pitch_impact(facts: DataFrame, lineups: DataFrame) -> DataFrame:
    """Sum goals and xG for and against per team and player, split by whether the player was on the pitch.

    Only matches with the player in the lineup are included. Shots are pre-aggregated by team and second, which
    bounds the join fan-out per squad member regardless of the number of shots in a match.
    """
    shots = deduplicate_events(
        facts.filter("is_shot AND team_id IS NOT NULL"),
        "team_id",
        "period",
        "clock",
        "is_goal",
        "xg",
    )
    totals_by_second = shots.groupBy(
        "match_id", F.expr("team_id AS shooting"), "period", "clock"
    ).agg(*build_measures("goals", "xg"))
    spells_with_shots = attach(
        build_squad_spells(lineups, "team_id"), totals_by_second, ["match_id"], "left"
    ).selectExpr(
        "*",
        f"exists(spells, s -> {SPELL_CONTAINS_EVENT}) IS TRUE AS is_on",
        "shooting = team_id AS is_for",
    )
    aggregates = (
        F.expr(
            f"sum(if(is_on = {status == 'on'} AND is_for = {side == 'for'}, {metric}, 0)) AS {status}_{metric}_{side}"
        )
        for status, metric, side in product(
            ("on", "off"), ("goals", "xg"), ("for", "against")
        )
    )
    return spells_with_shots.groupBy("team_id", "player_id").agg(*aggregates)
