"""Event facts: the flattened, cleaned view of events that the analytics read.

The view is a plain projection, so nested column pruning and predicate pushdown apply to each analysis.
It can also be materialized, as in the gold job. It may contain duplicate events; each analysis removes
them with ``deduplicate_events`` after selecting the rows and columns it needs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions import events as ev
from pitchlake.functions.pitch import BOUNDS, Bounds
from pitchlake.functions.text import quoted
from pitchlake.operators.crowding import find_skewed_keys
from pitchlake.operators.ordered import GroupOrdering
from pitchlake.sources.feed_tables import FeedTables, read_table

# SQL predicates on event facts.
HAS_START = "start_x IS NOT NULL AND start_y IS NOT NULL"
HAS_END = "end_x IS NOT NULL AND end_y IS NOT NULL"

# Sort key for events within a match.
EVENT_ORDER_KEY = "struct(index, event_id)"

# Maps each count measure to the boolean column that it counts.
_COUNT_CONDITIONS = {
    "passes": "is_pass",
    "completed_passes": "is_completed_pass",
    "receipts": "is_completed_receipt",
    "shots": "is_shot",
    "goals": "is_goal",
    "defensive_actions": "is_defensive",
}


@dataclass(frozen=True)
class FieldNames:
    """Provider-specific field names for expected goals in the shot payload and the recipient in the pass payload."""

    xg: str = "xg"
    recipient: str = "recipient"


def build_event_facts(
    events: DataFrame,
    *extra_exprs: str,
    bounds: Bounds = BOUNDS,
    fields: FieldNames = FieldNames(),
) -> DataFrame:
    """Flatten each nested event into one row. ``extra_exprs`` are additional SQL expressions over the nested fields.

    Flags are never null. A payload is ignored unless it matches the event type, and each coordinate is null if
    it is outside ``bounds``. ``clock`` is the match clock in seconds.
    """
    is_pass, is_carry, is_shot = (
        f"type.name <=> '{name}'" for name in (ev.PASS, ev.CARRY, ev.SHOT)
    )
    end_locations = {
        is_pass: "pass.end_location",
        is_carry: "carry.end_location",
        is_shot: "shot.end_location",
    }
    end_x_cases, end_y_cases = (
        " ".join(
            f"WHEN {is_type} THEN {get_coordinate(location)}"
            for is_type, location in end_locations.items()
        )
        for get_coordinate in (bounds.x_of, bounds.y_of)
    )
    return events.selectExpr(
        "string(match_id) AS match_id",
        "id AS event_id",
        "index",
        "period",
        "60 * minute + second AS clock",
        "type.name AS event_type",
        "team.id AS team_id",
        "team.name AS team_name",
        "player.id AS player_id",
        "possession AS possession_id",
        "possession_team.id AS possession_team_id",
        "play_pattern.name AS play_pattern",
        "under_pressure IS TRUE AS is_under_pressure",
        "greatest(duration, 0D) AS duration",
        f"{bounds.x_of('location')} AS start_x",
        f"{bounds.y_of('location')} AS start_y",
        f"CASE {end_x_cases} END AS end_x",
        f"CASE {end_y_cases} END AS end_y",
        f"{is_pass} AS is_pass",
        f"{is_pass} AND pass.outcome.name IS NULL AS is_completed_pass",
        f"{is_pass} AND pass.goal_assist <=> true AS is_assist",
        f"if({is_pass}, pass.{quoted(fields.recipient)}.id, NULL) AS recipient_id",
        f"if({is_pass}, pass.height.name, NULL) AS pass_height",
        f"if({is_pass}, pass.body_part.name, NULL) AS pass_body_part",
        f"type.name <=> '{ev.BALL_RECEIPT}' AND ball_receipt.outcome.name IS NULL AS is_completed_receipt",
        f"{is_carry} AS is_carry",
        f"{is_shot} AS is_shot",
        f"{is_shot} AND shot.outcome.name <=> '{ev.GOAL}' AS is_goal",
        f"{is_shot} AND (shot.outcome.name IN {ev.ON_TARGET_OUTCOMES}) IS TRUE AS is_on_target",
        f"if({is_shot}, shot.outcome.name, NULL) AS shot_outcome",
        f"if({is_shot}, shot.{quoted(fields.xg)}, NULL) AS xg",
        f"if({is_shot}, shot.body_part.name, NULL) AS shot_body_part",
        f"if({is_shot}, shot.freeze_frame, NULL) AS shot_frame",
        f"(type.name IN {ev.DEFENSIVE_TYPES}) IS TRUE AS is_defensive",
        *extra_exprs,
    )


def read_facts(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """Read the ``raw_events`` feed table and flatten it into event facts."""
    return build_event_facts(read_table(spark, tables, "raw_events"))


def deduplicate_events(facts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the event key and ``columns``, dropping duplicate rows. Strings are parsed as SQL expressions.

    Duplicates are identical in every column, so this runs as a hash aggregation with a map-side combine.
    """
    selected_columns = (
        F.expr(column) if isinstance(column, str) else column for column in columns
    )
    return facts.select("match_id", "event_id", *selected_columns).distinct()


def build_match_ordering(facts: DataFrame, *extra_keys: str) -> GroupOrdering:
    """Build the event ordering within each match, optionally subdivided by ``extra_keys`` such as the possession.

    Counts the rows per match in ``facts`` to detect skewed keys.
    """
    return GroupOrdering(
        ["match_id", *extra_keys],
        ["index", "event_id"],
        find_skewed_keys(facts, ["match_id"]),
    )


def build_measures(*names: str, only: str = "true") -> list[Column]:
    """Build the named aggregates shared by all reports: ``event_count``, ``xg`` and counts by event category.

    Only rows that satisfy the SQL predicate ``only`` are aggregated.
    """
    measure_exprs = {
        "event_count": f"count_if({only})",
        "xg": f"coalesce(sum(if({only}, xg, NULL)), 0D)",
        **{
            name: f"count_if({flag} AND {only})"
            for name, flag in _COUNT_CONDITIONS.items()
        },
    }
    return [F.expr(measure_exprs[name]).alias(name) for name in names]


def get_measure_input_columns(*names: str) -> list[str]:
    """Return the fact columns that ``build_measures`` requires for the named measures."""
    return [
        _COUNT_CONDITIONS.get(name, name) for name in names if name != "event_count"
    ]
