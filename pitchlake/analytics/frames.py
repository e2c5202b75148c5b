"""Shared helpers for analysing tracking frames.

A frame is a single row with at most 22 players, so its geometry is computed within that row, without
exploding and shuffling the players. Players without a valid location are ignored, and null flags are
treated as false. The SQL fragments in this module refer to a frame's player entry as ``p``.
"""

from pyspark.sql import DataFrame

from pitchlake.functions.pitch import Bounds

FRAME_KEY_COLUMNS = ["match_id", "event_id"]
FRAME_KEY_EXPRS = ("string(match_id) AS match_id", "event_uuid AS event_id")

PLAYER_X = "p.location[0]"
PLAYER_Y = "p.location[1]"


def visible_players(
    frames: DataFrame, bounds: Bounds, condition: str = "true"
) -> DataFrame:
    """Select each frame's key and the in-bounds ``players`` that satisfy the SQL predicate ``condition``.

    Player order is preserved. Frames are not deduplicated.
    """
    players_sql = (
        f"filter(freeze_frame, p -> ({condition}) AND {bounds.accepts('p.location')})"
    )
    return frames.selectExpr(
        *FRAME_KEY_EXPRS, f"coalesce({players_sql}, array()) AS players"
    )


def length(dx: str, dy: str) -> str:
    """Return a SQL expression for the Euclidean length of a vector."""
    return f"sqrt(pow({dx}, 2) + pow({dy}, 2))"


def distance_sql(x: str, y: str) -> str:
    """Return a SQL expression for the distance from player ``p`` to a point."""
    return length(f"{PLAYER_X} - {x}", f"{PLAYER_Y} - {y}")
