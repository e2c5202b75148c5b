"""Definitions of the ten silver tables. Each is built from one bronze feed and has one row per key.

Bronze retains duplicate records and stores a match once per listing. In silver, a match with multiple listings
is assigned to its lowest competition id and, within that, its highest season id. If a load contains conflicting
versions of a record, a content hash breaks the tie so that deduplication is deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitchlake.functions import events as ev
from pitchlake.functions.pitch import (
    BOUNDS,
    Bounds,
    enters_final_third,
    in_penalty_box,
    planar_distance,
)
from pitchlake.operators.cleaning import clean_records
from pitchlake.operators.keyed import content_tiebreaker, first_per_key
from pitchlake.operators.schema import add_missing_fields
from pitchlake.sources import schemas

TEAM_SHEETS_TABLE = "silver_team_sheets"

EVENT_KEY = ("match_id", "event_id")
FREEZE_FRAME_KEY = (*EVENT_KEY, "freeze_player_id")
LINEUP_KEY = ("match_id", "player_id")
SPELL_KEY = (*LINEUP_KEY, "position_id", "from_time", "from_period")
TRACKING_KEY = (*EVENT_KEY, "player_track_id")

# Keeps the first row per key in the given sort order, like ``first_per_key``.
Deduplicator = Callable[[DataFrame, Sequence[str], Sequence[Column | str]], DataFrame]

# Leading columns shared by all event tables.
BASE_EVENT_COLUMNS = (
    "competition_id",
    "season_id",
    "match_id",
    "index",
    "id AS event_id",
    "period",
    "timestamp",
    "minute",
    "second",
    "type.name AS event_type",
    "player.id AS player_id",
    "player.name AS player_name",
    "team.id AS team_id",
    "team.name AS team_name",
    "location AS start_location",
    "get(location, 0) AS start_x",
    "get(location, 1) AS start_y",
    "possession AS possession_id",
    "possession_team.id AS possession_team_id",
    "possession_team.name AS possession_team_name",
    "under_pressure AS is_under_pressure",
    "play_pattern.name AS play_pattern_name",
    "coalesce(duration, 0D) AS event_duration",
    "related_events",
)


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return add_missing_fields(df, schemas.record(schema, _file_path=schemas.TEXT))


def conform_events(events: DataFrame) -> DataFrame:
    """Conform events of any feed format to the event schema by renaming fields and adding missing ones."""
    renamed = events.withColumnsRenamed(
        {raw_name: name for name, raw_name in schemas.RAW_FIELD_NAMES.items()}
    )
    return _conform_to_schema(renamed, schemas.EVENT_SCHEMA)


def _build_dedup_order(df: DataFrame, *order_by: Column | str) -> list[Column | str]:
    return [F.asc_nulls_last("competition_id"), *order_by, content_tiebreaker(df)]


@dataclass(frozen=True)
class EventTableBuilder:
    """Builds an event table from the base columns, the flattened payload fields and any derived columns.

    Attributes:
        types: Event types to include. If empty, all types are included.
        payloads: SQL expressions for the structs to flatten.
        unwanted: Flattened columns to drop.
        derived: Function returning the columns to derive from the cleaned ones.
    """

    types: Sequence[str] = ()
    payloads: Sequence[str] = ()
    unwanted: Sequence[str] = ()
    derived: Callable[[], Mapping[str, Column]] = dict

    def __call__(
        self,
        events: DataFrame,
        bounds: Bounds = BOUNDS,
        deduplicate: Deduplicator = first_per_key,
    ) -> DataFrame:
        events = conform_events(events)
        if self.types:
            events = events.filter(F.col("type.name").isin(*self.types))
        nested = events.selectExpr(
            *BASE_EVENT_COLUMNS, *self.payloads, "_file_path AS _bronze_file_path"
        )
        flat = clean_records(nested, bounds).drop(*self.unwanted)
        return deduplicate(
            flat, EVENT_KEY, _build_dedup_order(flat, F.desc("season_id"))
        ).withColumns(dict(self.derived()))


def _derive_pass_columns() -> dict[str, Column]:
    return {
        "pass_outcome_name": ev.outcome_label("pass_outcome_name"),
        "is_pass_complete": ev.is_complete("pass_outcome_name"),
        "is_pass_to_final_third": enters_final_third("start_x", "pass_end_x"),
        "is_pass_into_penalty_box": in_penalty_box("pass_end_x", "pass_end_y"),
    }


def _derive_receipt_columns() -> dict[str, Column]:
    return {
        "receipt_outcome_name": ev.outcome_label("receipt_outcome_name"),
        "is_receipt_complete": ev.is_complete("receipt_outcome_name"),
    }


def _derive_shot_columns() -> dict[str, Column]:
    return {
        "is_goal": ev.is_goal("shot_outcome_name"),
        "shot_distance": planar_distance(
            "start_x", "start_y", "shot_end_x", "shot_end_y"
        ),
    }


def _derive_carry_columns() -> dict[str, Column]:
    return {
        "carry_distance": planar_distance(
            "start_x", "start_y", "carry_end_x", "carry_end_y"
        )
    }


build_base_events = EventTableBuilder()
build_passes = EventTableBuilder(
    [ev.PASS], payloads=["pass"], unwanted=["pass_end_z"], derived=_derive_pass_columns
)
build_ball_receipts = EventTableBuilder(
    [ev.BALL_RECEIPT],
    payloads=["ball_receipt AS receipt"],
    derived=_derive_receipt_columns,
)
shots = EventTableBuilder(
    [ev.SHOT],
    payloads=["shot"],
    unwanted=["shot_freeze_frame"],
    derived=_derive_shot_columns,
)
build_carries = EventTableBuilder(
    [ev.CARRY],
    payloads=["carry"],
    unwanted=["carry_end_z"],
    derived=_derive_carry_columns,
)
build_defensive_actions = EventTableBuilder(
    ev.DEFENSIVE_TYPES,
    payloads=[
        "duel",
        "interception",
        "clearance",
        "block",
        "fifty_fifty",
        "foul_committed",
    ],
)


def shot_freeze_frames(
    events: DataFrame, deduplicate: Deduplicator = first_per_key
) -> DataFrame:
    """Return one row per identified player in a shot's freeze frame, without applying bounds or filling flags.

    A shot without a freeze frame yields one row of nulls. If a player is listed twice, the first entry is kept.
    """
    entries = (
        conform_events(events)
        .filter(F.col("type.name") == ev.SHOT)
        .selectExpr("*", "posexplode_outer(shot.freeze_frame) AS (slot, entry)")
    )
    players = entries.selectExpr(
        "competition_id",
        "match_id",
        "index",
        "id AS event_id",
        "entry.player.id AS freeze_player_id",
        "entry.player.name AS freeze_player_name",
        "entry.position.id AS freeze_position_id",
        "entry.position.name AS freeze_position_name",
        "entry.teammate AS is_teammate",
        f"entry.position.id = {ev.GOALKEEPER_POSITION} AS is_keeper",
        "get(entry.location, 0) AS freeze_x",
        "get(entry.location, 1) AS freeze_y",
        "slot",
    )
    return deduplicate(
        players, FREEZE_FRAME_KEY, _build_dedup_order(players, "slot")
    ).drop("slot")


def _explode_squad_members(lineups: DataFrame) -> DataFrame:
    return _conform_to_schema(lineups, schemas.LINEUP_SCHEMA).selectExpr(
        "*", "posexplode_outer(lineup) AS (slot, member)"
    )


_MEMBER_COLUMNS = (
    "competition_id",
    "match_id",
    "team_id",
    "team_name",
    "member.player_id",
    "member.player_name",
)


def match_lineups(
    lineups: DataFrame, deduplicate: Deduplicator = first_per_key
) -> DataFrame:
    """Return one row per squad member. The starting position comes from the first spell, even for substitutes."""
    members = _explode_squad_members(lineups).select(
        *_MEMBER_COLUMNS,
        "member.player_nickname",
        "member.jersey_number",
        F.expr("member.country.name AS country_name"),
        ev.has_played("member.positions").alias("has_played"),
        ev.is_starter("member.positions").alias("is_starter"),
        F.expr("get(member.positions, 0).position_id AS starting_position_id"),
        F.expr("get(member.positions, 0).position AS starting_position_name"),
        "_file_path",
        "slot",
    )
    return deduplicate(
        members,
        LINEUP_KEY,
        _build_dedup_order(members, F.asc_nulls_last("team_id"), "slot"),
    ).drop("slot")


def position_spells(
    lineups: DataFrame, deduplicate: Deduplicator = first_per_key
) -> DataFrame:
    """Return one row per position spell. For duplicate keys, keep the first row ordered by the non-key columns."""
    spells = _explode_squad_members(lineups).selectExpr(
        *_MEMBER_COLUMNS, "member.jersey_number", "explode(member.positions) AS spell"
    )
    flat = spells.selectExpr(
        "* EXCEPT (spell)",
        "spell.position_id",
        "spell.position AS position_name",
        "spell.`from` AS from_time",
        "spell.`to` AS to_time",
        "spell.from_period",
        "spell.to_period",
        "spell.start_reason",
        "spell.end_reason",
    )
    non_key_columns = [name for name in flat.columns if name not in SPELL_KEY]
    return deduplicate(
        flat, SPELL_KEY, [F.asc_nulls_last(name) for name in non_key_columns]
    )


def build_tracked_players(
    frames: DataFrame,
    bounds: Bounds = BOUNDS,
    deduplicate: Deduplicator = first_per_key,
) -> DataFrame:
    """Return one row per visible player, or one row of nulls for an empty frame, still keyed by ``event_uuid``.

    ``player_track_id`` is an index into the frame's array, not a player identifier. Frames are deduplicated
    before they are exploded to reduce the shuffle size; the longest version of a frame covers every index.
    """
    required_columns = (
        "competition_id",
        "match_id",
        *schemas.FRAME_SCHEMA.names,
        "_file_path",
    )
    with_counts = _conform_to_schema(frames, schemas.FRAME_SCHEMA).selectExpr(
        *required_columns, "coalesce(array_size(freeze_frame), 0) AS seen"
    )
    with_counts = with_counts.selectExpr("*", "seen = 0 AS is_empty")
    deduplicated = deduplicate(
        with_counts,
        ["match_id", "event_uuid", "is_empty"],
        _build_dedup_order(with_counts, F.desc("seen")),
    )
    players = deduplicated.selectExpr(
        "*", "posexplode_outer(freeze_frame) AS (slot, entry)"
    ).selectExpr(
        "competition_id",
        "match_id",
        "event_uuid",
        "visible_area",
        "slot AS player_track_id",
        *(f"entry.{role} AS is_{role}" for role in ("teammate", "actor", "keeper")),
        "get(entry.location, 0) AS player_x",
        "get(entry.location, 1) AS player_y",
        "_file_path",
    )
    return clean_records(players, bounds)


def tracking_frames(
    frames: DataFrame,
    bounds: Bounds = BOUNDS,
    deduplicate: Deduplicator = first_per_key,
) -> DataFrame:
    """Return the output of ``build_tracked_players`` keyed by ``event_id``, like the other silver tables."""
    return build_tracked_players(frames, bounds, deduplicate).withColumnRenamed(
        "event_uuid", "event_id"
    )


@dataclass(frozen=True)
class SilverTableSpec:
    """A silver table's source bronze ``feed``, its ``key`` and its ``build`` function.

    ``rows_per_record`` estimates the output rows per feed record. It only affects the number of tasks.
    """

    feed: str
    key: Sequence[str]
    build: Callable[..., DataFrame]
    takes_bounds: bool = False
    rows_per_record: int = 1

    def rows(
        self,
        bronze_df: DataFrame,
        bounds: Bounds = BOUNDS,
        deduplicate: Deduplicator = first_per_key,
    ) -> DataFrame:
        """Build the table's rows from the given bronze rows."""
        return (
            self.build(bronze_df, bounds, deduplicate)
            if self.takes_bounds
            else self.build(bronze_df, deduplicate)
        )


EVENT_TABLES = {
    "silver_base_events": build_base_events,
    "silver_pass": build_passes,
    "silver_ball_receipt": build_ball_receipts,
    "silver_shot": shots,
    "silver_carry": build_carries,
    "silver_defensive_action": build_defensive_actions,
}

SILVER_TABLES = {
    **{
        name: SilverTableSpec("events", EVENT_KEY, build, takes_bounds=True)
        for name, build in EVENT_TABLES.items()
    },
    "silver_shot_freeze_frame": SilverTableSpec(
        "events", FREEZE_FRAME_KEY, shot_freeze_frames
    ),
    "silver_match_lineups": SilverTableSpec(
        "lineups", LINEUP_KEY, match_lineups, rows_per_record=20
    ),
    "silver_match_player_positions": SilverTableSpec(
        "lineups", SPELL_KEY, position_spells, rows_per_record=20
    ),
    "silver_360_frames": SilverTableSpec(
        "three_sixty",
        TRACKING_KEY,
        tracking_frames,
        takes_bounds=True,
        rows_per_record=22,
    ),
}


def get_table_for_event_type(type_column: str) -> Column:
    """Map the event type in ``type_column`` to the name of its type-specific table, or null if it has none."""
    types_by_table = {
        name: builder.types for name, builder in EVENT_TABLES.items() if builder.types
    }
    return F.coalesce(
        *(
            F.when(F.col(type_column).isin(*types), name)
            for name, types in types_by_table.items()
        )
    )
