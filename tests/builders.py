"""Helpers for building feed records and files and for collecting results in tests. All values are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake.analytics.facts import build_event_facts
from pitchlake.sources.schemas import FEED_TABLE_SCHEMAS

KICK_OFF = datetime(2024, 5, 1, 18, tzinfo=UTC)
NEXT_DAY = KICK_OFF + timedelta(days=1)


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def make_arrow_feed(table_name: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the given feed table. Omitted fields are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(FEED_TABLE_SCHEMAS[table_name])
    )


def feed(spark: SparkSession, table_name: str, *records: dict) -> DataFrame:
    """Return the result of ``make_arrow_feed`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_feed(table_name, records))


def make_bronze_df(
    spark: SparkSession,
    table_name: str,
    *records: dict,
    competition: int = 43,
    season: int = 1,
) -> DataFrame:
    """Create a DataFrame of feed records with the match context columns that the bronze layer adds."""
    context_columns = (
        f"{competition} AS competition_id",
        f"{season} AS season_id",
        "string(match_id) AS match_id",
    )
    return feed(spark, table_name, *records).selectExpr(
        "* EXCEPT (match_id)", *context_columns
    )


def facts(spark: SparkSession, *events: dict) -> DataFrame:
    """Build the event facts for the given events."""
    return build_event_facts(feed(spark, "raw_events", *events))


def make_event(
    index: int,
    kind: str | None = "Pass",
    payload: dict | None = None,
    team=1,
    player=1,
    **fields,
) -> dict:
    """Build an event for match 1. ``payload`` is stored in the field named after the event type."""
    payload_field = (
        {kind.lower().rstrip("*").replace(" ", "_"): payload} if payload else {}
    )
    return {
        "match_id": 1,
        "id": f"e{index}",
        "index": index,
        "period": 1,
        "minute": 0,
        "second": index,
        "possession": 1,
        "type": {"name": kind},
        "team": {"id": team},
        "possession_team": {"id": team},
        "player": {"id": player},
        "location": [60, 40],
        "received_at": KICK_OFF,
        **payload_field,
        **fields,
    }


def make_goal(index: int, xg: float = 0.5, **fields) -> dict:
    """Build a shot event whose outcome is a goal."""
    return make_event(index, "Shot", {"outcome": {"name": "Goal"}, "xg": xg}, **fields)


def make_frame(index: int, *players: dict | None, **fields) -> dict:
    """Build the tracking frame for ``make_event(index)``."""
    return {
        "match_id": 1,
        "event_uuid": f"e{index}",
        "freeze_frame": players,
        "received_at": KICK_OFF,
        **fields,
    }


def make_frame_player(x: float, y: float, **flags: bool) -> dict:
    """Build a player entry for a frame. The player is an opponent unless ``flags`` specify otherwise."""
    return {"location": [x, y], **flags}


def make_lineup(*members: dict, team: int = 1, match: int = 1) -> dict:
    """Build one team's lineup for a match."""
    return {"match_id": match, "team_id": team, "lineup": members}


def make_squad_member(player: int | None, *spells: dict, **fields) -> dict:
    """Build a player entry for a lineup."""
    return {"player_id": player, "positions": spells, **fields}


def make_spell(
    start: str, stop: str | None = None, position: int = 5, **fields
) -> dict:
    """Build a time interval played in one position during the first period."""
    return {
        "position_id": position,
        "from": start,
        "to": stop,
        "from_period": 1,
        "to_period": 1,
        **fields,
    }


def match(
    match_id: int, competition: int = 43, season: int | None = 1, **fields
) -> dict:
    """Build a match record in the format used by season files."""
    listing = {
        "competition": {"competition_id": competition},
        "season": {"season_id": season},
    }
    return {"match_id": match_id, **listing, **fields}


def write_files(directory: Path, files: Mapping[str, list | str]) -> str:
    """Write files at relative paths under ``directory``: lists as multiline JSON, strings verbatim."""
    for relative_path, content in files.items():
        (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (directory / relative_path).write_text(
            content
            if isinstance(content, str)
            else json.dumps(content, indent=1, default=str)
        )
    return str(directory)


def list_data_files(directory: Path) -> set[str]:
    """Return the relative paths of the Parquet files visible to a reader of ``directory``."""
    paths = (path.relative_to(directory) for path in directory.rglob("*.parquet"))
    return {str(path) for path in paths if not path.parts[0].startswith((".", "_"))}


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows, or the given SQL expressions over them, as tuples sorted ascending with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
