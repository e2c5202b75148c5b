"""Schemas for the fields the library relies on in each feed. Source data may omit fields or add new ones."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
FLAG = BooleanType()
INSTANT = TimestampType()


def record(*parts: StructType | dict[str, DataType], **fields: DataType) -> StructType:
    """Build a ``StructType`` from the given schemas and fields. For duplicate names, the last type is used."""
    field_types = {}
    for part in (*parts, fields):
        field_types |= (
            part
            if isinstance(part, dict)
            else {field.name: field.dataType for field in part}
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


POINT_TYPE = ArrayType(REAL)
NAME_STRUCT = record(name=TEXT)
ENTITY_STRUCT = record(id=WHOLE, name=TEXT)
OUTCOME_STRUCT = record(outcome=NAME_STRUCT)

EVENT_SCHEMA = record(
    {
        "id": TEXT,
        "index": WHOLE,
        "period": WHOLE,
        "timestamp": TEXT,
        "minute": WHOLE,
        "second": WHOLE,
        "type": NAME_STRUCT,
        "play_pattern": NAME_STRUCT,
        "player": ENTITY_STRUCT,
        "team": ENTITY_STRUCT,
        "possession": WHOLE,
        "possession_team": ENTITY_STRUCT,
        "location": POINT_TYPE,
        "under_pressure": FLAG,
        "duration": REAL,
        "related_events": ArrayType(TEXT),
        "pass": record(
            end_location=POINT_TYPE,
            outcome=NAME_STRUCT,
            goal_assist=FLAG,
            recipient=ENTITY_STRUCT,
            body_part=NAME_STRUCT,
            height=NAME_STRUCT,
        ),
        "ball_receipt": OUTCOME_STRUCT,
        "shot": record(
            end_location=POINT_TYPE,
            outcome=NAME_STRUCT,
            body_part=NAME_STRUCT,
            xg=REAL,
            freeze_frame=ArrayType(
                record(
                    player=ENTITY_STRUCT,
                    position=ENTITY_STRUCT,
                    teammate=FLAG,
                    location=POINT_TYPE,
                )
            ),
        ),
        "carry": record(end_location=POINT_TYPE),
        "duel": OUTCOME_STRUCT,
        "interception": OUTCOME_STRUCT,
        "clearance": record(aerial_won=FLAG),
        "block": record(deflection=FLAG),
        "fifty_fifty": OUTCOME_STRUCT,
        "foul_committed": record(advantage=FLAG, card=NAME_STRUCT),
    }
)

# Maps feed table field names to the names used in the raw JSON files, and therefore in the bronze table.
RAW_FIELD_NAMES = {"fifty_fifty": "50_50"}

SPELL_SCHEMA = record(
    {
        "position_id": WHOLE,
        "position": TEXT,
        "from": TEXT,
        "to": TEXT,
        "from_period": WHOLE,
        "to_period": WHOLE,
        "start_reason": TEXT,
        "end_reason": TEXT,
    }
)
SQUAD_MEMBER_SCHEMA = record(
    player_id=WHOLE,
    player_name=TEXT,
    player_nickname=TEXT,
    jersey_number=WHOLE,
    country=NAME_STRUCT,
    positions=ArrayType(SPELL_SCHEMA),
)
LINEUP_SCHEMA = record(
    team_id=WHOLE, team_name=TEXT, lineup=ArrayType(SQUAD_MEMBER_SCHEMA)
)

FRAME_SCHEMA = record(
    event_uuid=TEXT,
    visible_area=ArrayType(REAL),
    freeze_frame=ArrayType(
        record(teammate=FLAG, actor=FLAG, keeper=FLAG, location=POINT_TYPE)
    ),
)

MATCH_SCHEMA = record(
    match_id=WHOLE,
    match_date=TEXT,
    kick_off=TEXT,
    home_score=WHOLE,
    away_score=WHOLE,
    competition=record(competition_id=WHOLE, competition_name=TEXT, country_name=TEXT),
    season=record(season_id=WHOLE, season_name=TEXT),
    home_team=record(home_team_id=WHOLE, home_team_name=TEXT),
    away_team=record(away_team_id=WHOLE, away_team_name=TEXT),
    match_status=TEXT,
    match_status_360=TEXT,
)

SEASON_SCHEMA = record(
    competition_id=WHOLE,
    season_id=WHOLE,
    competition_name=TEXT,
    season_name=TEXT,
    country_name=TEXT,
)

# Schemas of the raw JSON files. Scores in season files can be either numbers or strings.
MATCH_FILE_SCHEMA = record(
    MATCH_SCHEMA, match_id=TEXT, home_score=VariantType(), away_score=VariantType()
)
FEED_FILE_SCHEMAS = {
    "events": record(
        {
            RAW_FIELD_NAMES.get(field.name, field.name): field.dataType
            for field in EVENT_SCHEMA
        }
    ),
    "lineups": LINEUP_SCHEMA,
    "three_sixty": FRAME_SCHEMA,
}
FEEDS = tuple(FEED_FILE_SCHEMAS)

# Names and schemas of the Parquet feed tables.
RAW_TABLE_BY_FEED = {
    "events": "raw_events",
    "lineups": "raw_lineups",
    "three_sixty": "raw_frames",
}
DELIVERY_METADATA_SCHEMA = record(match_id=WHOLE, received_at=INSTANT)
FEED_TABLE_SCHEMAS = {
    "season_catalog": SEASON_SCHEMA,
    "raw_matches": record(MATCH_SCHEMA, last_updated=INSTANT),
    "raw_events": record(DELIVERY_METADATA_SCHEMA, EVENT_SCHEMA),
    "raw_lineups": record(LINEUP_SCHEMA, match_id=WHOLE),
    "raw_frames": record(DELIVERY_METADATA_SCHEMA, FRAME_SCHEMA),
    "event_corrections": record(
        DELIVERY_METADATA_SCHEMA, EVENT_SCHEMA, correction_id=WHOLE
    ),
    "frame_corrections": record(
        DELIVERY_METADATA_SCHEMA, FRAME_SCHEMA, correction_id=WHOLE
    ),
    "lineup_corrections": record(
        DELIVERY_METADATA_SCHEMA, LINEUP_SCHEMA, correction_id=WHOLE
    ),
    "landed_files": record(file_path=TEXT, content=TEXT, modified_at=INSTANT),
    "fetch_log": record(
        attempt_id=WHOLE,
        run_id=WHOLE,
        match_id=WHOLE,
        feed=TEXT,
        force_refresh=FLAG,
        existing_bytes=WHOLE,
        http_status=IntegerType(),
        error_text=TEXT,
        attempted_at=INSTANT,
    ),
}
