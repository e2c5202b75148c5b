"""Views that reconstruct the current events, lineups and frames from the silver tables.

The views use the feed schemas, so every analysis can run on them. Silver never deletes, so rows made stale by
a correction are filtered out here: the type-specific row of an event whose type changed, and any players and
spells that are missing from the latest delivery of a frame or lineup.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from pitchlake.analytics.facts import FieldNames
from pitchlake.functions.text import quoted
from pitchlake.operators.cleaning import UPDATED_AT
from pitchlake.operators.keyed import attach, first_per_key, union_by_name
from pitchlake.plans.bronze_tables import read_bronze_matches
from pitchlake.plans.silver_tables import (
    EVENT_KEY,
    EVENT_TABLES,
    LINEUP_KEY,
    TEAM_SHEETS_TABLE,
)
from pitchlake.sources import schemas
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BASE_EVENTS = "silver_base_events"
SQUADS = "silver_match_lineups"
FRAMES = "silver_360_frames"
_SHOT_FRAMES = "silver_shot_freeze_frame"
_SPELLS = "silver_match_player_positions"

# Silver tables used to reconstruct each feed.
SOURCE_TABLES_BY_FEED = {
    "events": (*EVENT_TABLES, _SHOT_FRAMES),
    "lineups": (SQUADS, _SPELLS, TEAM_SHEETS_TABLE),
    "three_sixty": (FRAMES,),
}

# Event fields that are renamed in silver, mapped to their silver column names.
_SILVER_COLUMN_NAMES = {
    "id": "event_id",
    "type_name": "event_type",
    "location": "start_location",
    "possession": "possession_id",
    "under_pressure": "is_under_pressure",
    "duration": "event_duration",
    "ball_receipt_outcome_name": "receipt_outcome_name",
}


def read_silver_tables(
    warehouse: Warehouse, matches: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Read each existing silver table, optionally filtered to ``matches``."""
    tables = {
        name: warehouse.table(name)
        for names in SOURCE_TABLES_BY_FEED.values()
        for name in names
    }
    existing = {name: table for name, table in tables.items() if table.exists()}
    return {
        name: table.read() if matches is None else table.read_groups(matches)
        for name, table in existing.items()
    }


def reconstruct_feeds(
    silver: Mapping[str, DataFrame], fields: FieldNames = FieldNames()
) -> dict[str, DataFrame]:
    """Reconstruct each available feed with one row per record, mapping ``fields`` to their standard names."""
    feeds = {}
    if BASE_EVENTS in silver:
        feeds["events"] = _reconstruct_events(silver, fields)
    if SQUADS in silver or TEAM_SHEETS_TABLE in silver:
        feeds["lineups"] = _reconstruct_lineups(silver)
    if FRAMES in silver:
        feeds["three_sixty"] = _reconstruct_frames(silver[FRAMES])
    return feeds


def missing_fields(silver: Mapping[str, DataFrame], fields: FieldNames) -> list[str]:
    """Log and return the ``fields`` that are absent or entirely null in a non-empty shot or pass table."""
    expected = {
        f"shot.{fields.xg}": (silver.get("silver_shot"), f"shot_{fields.xg}"),
        f"pass.{fields.recipient}": (
            silver.get("silver_pass"),
            f"pass_{fields.recipient}_id",
        ),
    }
    missing = [
        path
        for path, (df, column) in expected.items()
        if df is not None
        and df.filter(_column_or_null(df, column).isNotNull()).isEmpty()
        and not df.isEmpty()
    ]
    if missing:
        log.warning("No event has %s; figures that need it are 0", " or ".join(missing))
    return missing


def read_as_feed_tables(
    warehouse: Warehouse, fields: FieldNames = FieldNames()
) -> dict[str, DataFrame]:
    """Read a warehouse's matches and current feeds, which analyses and models accept in place of a directory."""
    silver = read_silver_tables(warehouse)
    missing_fields(silver, fields)
    matches = read_bronze_matches(warehouse).withColumn(
        "last_updated", F.col("_load_dttm")
    )
    struct_fields = (
        field
        for field in schemas.MATCH_SCHEMA
        if isinstance(field.dataType, StructType)
    )
    column_mapping = {
        f"{parent.name}_{name}": name
        for parent in struct_fields
        for name in parent.dataType.names
    }
    tables = {
        schemas.RAW_TABLE_BY_FEED[feed]: df
        for feed, df in reconstruct_feeds(silver, fields).items()
    }
    return tables | {
        "raw_matches": matches.select(
            _nest_columns(
                matches, schemas.FEED_TABLE_SCHEMAS["raw_matches"], column_mapping
            )
        )
    }


def _reconstruct_events(
    silver: Mapping[str, DataFrame], fields: FieldNames
) -> DataFrame:
    events, join_key = silver[BASE_EVENTS], [*EVENT_KEY, "event_type"]
    type_tables = {
        name: silver[name]
        for name in EVENT_TABLES
        if name in silver and name != BASE_EVENTS
    }
    payloads = {
        name: df.drop(*(set(events.columns) - set(join_key)))
        for name, df in type_tables.items()
    }
    if "silver_shot" in payloads and _SHOT_FRAMES in silver:
        payloads["silver_shot"] = attach(
            payloads["silver_shot"],
            _reconstruct_shot_frames(silver[_SHOT_FRAMES]),
            EVENT_KEY,
            "left",
        )
    if payloads:
        events = attach(events, union_by_name(*payloads.values()), join_key, "left")

    for prefix in ("pass", "receipt"):
        if (outcome_column := f"{prefix}_outcome_name") in events.columns:
            events = events.withColumn(
                outcome_column,
                F.expr(f"if(is_{prefix}_complete, NULL, {outcome_column})"),
            )
    column_mapping = {"shot_xg": f"shot_{fields.xg}"}
    column_mapping |= {
        f"pass_recipient_{subfield}": f"pass_{fields.recipient}_{subfield}"
        for subfield in schemas.ENTITY_STRUCT.names
    }
    return events.select(
        "competition_id",
        "match_id",
        *_nest_columns(
            events, schemas.EVENT_SCHEMA, _SILVER_COLUMN_NAMES | column_mapping
        ),
    )


def _reconstruct_shot_frames(players: DataFrame) -> DataFrame:
    entry_expr = """struct(
        struct(freeze_player_id AS id, freeze_player_name AS name) AS player,
        struct(freeze_position_id AS id, freeze_position_name AS name) AS position,
        is_teammate AS teammate, array(freeze_x, freeze_y) AS location)"""
    has_entry = (
        "coalesce(freeze_player_id, freeze_position_id, freeze_x, freeze_y) IS NOT NULL"
    )
    frames = _collect_latest_entries(
        players, EVENT_KEY, "freeze_player_id", f"if({has_entry}, {entry_expr}, NULL)"
    )
    return frames.selectExpr(*EVENT_KEY, "entries AS shot_freeze_frame")


def _reconstruct_frames(players: DataFrame) -> DataFrame:
    role_fields = "is_teammate AS teammate, is_actor AS actor, is_keeper AS keeper"
    entry_expr = f"struct({role_fields}, array(player_x, player_y) AS location)"
    area_on_first_row = players.withColumn(
        "visible_area", F.expr("if(player_track_id > 0, NULL, visible_area)")
    )
    latest_area = F.expr(
        f"max(struct({UPDATED_AT}, visible_area)).visible_area AS visible_area"
    )
    frames = _collect_latest_entries(
        area_on_first_row,
        EVENT_KEY,
        "player_track_id",
        f"nvl2(player_track_id, {entry_expr}, NULL)",
        latest_area,
    )
    return frames.selectExpr(
        "match_id", "event_id AS event_uuid", "visible_area", "entries AS freeze_frame"
    )


def _reconstruct_lineups(silver: Mapping[str, DataFrame]) -> DataFrame:
    versions = (
        [_reconstruct_squad_lists(silver[SQUADS], silver.get(_SPELLS))]
        if SQUADS in silver
        else []
    )
    versions += (
        [silver[TEAM_SHEETS_TABLE].withColumn("is_sheet", F.lit(True))]
        if TEAM_SHEETS_TABLE in silver
        else []
    )
    lineups = union_by_name(*versions)
    if len(versions) > 1:
        lineups = first_per_key(
            lineups, ["match_id", "team_id"], [F.desc(UPDATED_AT), F.desc("is_sheet")]
        )
    return lineups.select("match_id", *schemas.LINEUP_SCHEMA.names)


def _reconstruct_squad_lists(squads: DataFrame, spells: DataFrame | None) -> DataFrame:
    if spells is not None:
        spell_fields = _nest_columns(
            spells,
            schemas.SPELL_SCHEMA,
            {"position": "position_name", "from": "from_time", "to": "to_time"},
        )
        sortable_spell = F.struct(
            "from_period",
            F.length("from_time"),
            "from_time",
            F.struct(*spell_fields).alias("spell"),
        )
        positions = F.sort_array(F.collect_list(sortable_spell))["spell"].alias(
            "positions"
        )
        join_key = [*LINEUP_KEY, UPDATED_AT]
        squads = attach(
            squads, spells.groupBy(join_key).agg(positions), join_key, "left"
        )
    members = squads.withColumn(
        "member", F.struct(*_nest_columns(squads, schemas.SQUAD_MEMBER_SCHEMA, {}))
    )
    latest_team_name = F.max_by("team_name", UPDATED_AT).alias("team_name")
    lineups = _collect_latest_entries(
        members, ("match_id", "team_id"), "player_id", "member", latest_team_name
    )
    return lineups.withColumnRenamed("entries", "lineup")


def _collect_latest_entries(
    df: DataFrame,
    key: tuple[str, ...],
    order_by: str,
    entry_expr: str,
    *extra_aggs: Column,
) -> DataFrame:
    """Collect the ``entries`` from each key's latest load. A key's rows come from one array, so groups are small."""
    all_entries = F.expr(
        f"sort_array(collect_list(struct({order_by}, {UPDATED_AT} AS written, {entry_expr} AS entry))) AS entries"
    )
    latest_entries = F.expr(
        f"array_compact(filter(entries, e -> e.written = {UPDATED_AT}).entry)"
    )
    return (
        df.groupBy(*key)
        .agg(all_entries, F.max(UPDATED_AT).alias(UPDATED_AT), *extra_aggs)
        .withColumn("entries", latest_entries)
    )


def _nest_columns(
    flat_df: DataFrame, schema: StructType, column_mapping: Mapping[str, str]
) -> list[Column]:
    """Build the nested fields of ``schema`` from flattened columns, using null for missing columns."""

    def build_column(name: str, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            return F.struct(
                *(
                    build_column(f"{name}_{field.name}", field.dataType).alias(
                        field.name
                    )
                    for field in data_type
                )
            )
        return _column_or_null(flat_df, column_mapping.get(name, name)).try_cast(
            data_type
        )

    return [
        build_column(field.name, field.dataType).alias(field.name) for field in schema
    ]


def _column_or_null(df: DataFrame, name: str) -> Column:
    return F.col(quoted(name)) if name in df.columns else F.lit(None)
