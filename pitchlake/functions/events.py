"""Feed constants and column expressions for event outcomes and lineups. Names are matched exactly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event types, outcomes and lineup values as they appear in the feed.
PASS = "Pass"
BALL_RECEIPT = "Ball Receipt*"
CARRY = "Carry"
SHOT = "Shot"
PRESSURE = "Pressure"
DEFENSIVE_TYPES = (
    "50/50",
    "Block",
    "Clearance",
    "Duel",
    "Foul Committed",
    "Interception",
    "Pressure",
)
CHALLENGE_TYPES = ("50/50", "Duel", "Foul Committed", "Interception")
GOAL = "Goal"
ON_TARGET_OUTCOMES = ("Post", "Goal", "Blocked", "Saved", "Saved To Post")
COMPLETE = "Complete"
STARTING_XI = "Starting XI"
GOALKEEPER_POSITION = 1


def is_complete(outcome_col: str) -> Column:
    """Return whether a pass or receipt was completed. The feed populates the outcome only on failure."""
    return F.isnull(outcome_col)


def outcome_label(outcome_col: str) -> Column:
    """Return the outcome of a pass or receipt, replacing null with ``COMPLETE``."""
    return F.coalesce(outcome_col, F.lit(COMPLETE))


def is_goal(outcome_col: str) -> Column:
    """Return whether a shot was scored, or null if its outcome is unknown."""
    return F.col(outcome_col) == GOAL


def has_played(spells_col: str) -> Column:
    """Return whether a squad member has at least one position spell. Never null."""
    return F.expr(f"coalesce(array_size({spells_col}), 0) > 0")


def is_starter(spells_col: str) -> Column:
    """Return whether a squad member's first position spell has ``STARTING_XI`` as its start reason. Never null."""
    return F.expr(f"get({spells_col}, 0).start_reason <=> '{STARTING_XI}'")
