"""Generate small feed tables that cover edge cases in source data.

All values are synthetic, including the malformed files. Values are sampled from small pools to produce duplicate
keys and ties in sort order, and nullable fields are frequently null.
"""

import json
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from pitchlake.sources.schemas import FEED_TABLE_SCHEMAS

_TEAMS = (1, 1, 1, 2, 2, 2**40)
_PLAYERS = (1, 2, 3, 4, 2**41)
_NAMES = ("Ana", "ana", "Ana ", "Åsa", 'O\'Neil, "Jo"', "Νίκος", "")
_PARTITION_VALUES = (
    "2019/2020",
    "a=b, {c}",
    "100%2F",
    "007",
    "..",
    "__HIVE_DEFAULT_PARTITION__",
    "long " * 90,
    "\t",
)
_TIMES = ("00:00:00.000", "00:00:01.250", "00:47:59.999", "23:59:59.999")
_CLOCKS = (
    "00:00",
    "00:00",
    "0:30",
    "01:00",
    "01:00",
    "45:00",
    "101:30",
    "1000:00",
    "12:60",
    "soon",
    "01:00\n",
)
_EVENT_TYPES = (
    *["Pass"] * 9,
    *["Shot"] * 4,
    "Carry",
    "Carry",
    "Pressure",
    "Pressure",
    "Ball Receipt*",
    "50/50",
    "pass",
)
_X_COORDINATES = (
    -5.5,
    -5,
    0,
    7.5,
    20,
    60,
    63,
    65,
    79.75,
    80,
    100,
    102,
    110,
    115,
    120,
    120,
    125,
    125.5,
)
_Y_COORDINATES = (-5.25, -5, 0, 18, 20, 36, 38, 40, 40, 44, 62, 80, 85, 86)
_TIMESTAMPS = tuple(
    datetime(2023, 7, 1, tzinfo=UTC) + timedelta(seconds=s)
    for s in (-1, 0, 299.5, 300, 600, 601, 4e5)
)

# Candidate values keyed by field path suffix. The longest matching suffix takes precedence.
_VALUES_BY_COLUMN = {
    "match_id": (1, 1, 1, 1, 2, 2, 3, 9, 10, 11, 12, 13, 14, 2**42),
    "competition_id": (43, 43, 2, 0),
    "season_id": (1, 1, 27),
    "id": tuple(f"e{number}" for number in range(250)),
    "index": (-1, 0, *range(1, 30), 300, 10**6),
    "period": (1, 1, 2),
    "minute": (0, 0, 0, 1, 45, 101),
    "second": (0, 1, 5, 6, 30),
    "possession": (1, 1, 1, 2, 3),
    "type.name": _EVENT_TYPES,
    "pass.outcome.name": (None, None, None, None, "Out", "Complete"),
    "shot.outcome.name": ("Goal", "Goal", "Saved", "Off T", "goal"),
    "team.id": _TEAMS,
    "team_id": _TEAMS,
    "player.id": _PLAYERS,
    "player_id": (*_PLAYERS, 5),
    "recipient.id": _PLAYERS,
    "position.id": (1, 2, 3),
    "position_id": (1, 2, 3),
    "from": _CLOCKS,
    "to": (*_CLOCKS, None, None, None),
    "start_reason": ("Starting XI", "Substitution", "starting xi"),
    "match_date": (
        *(f"2023-0{month}-01" for month in (1, 1, 2, 3, 4, 5, 6)),
        "2023-02-30",
        "01/02/2023",
        "2023-1-5",
    ),
    "match_status_360": ("available", "scheduled"),
    "feed": ("events", "lineups", "Events"),
    "http_status": (200, 404, 500),
    "error_text": (None, None, "timed out"),
}
_VALUES_BY_COLUMN |= dict.fromkeys(
    ("timestamp", "kick_off"),
    (*_TIMES, *_TIMES, "24:00:00.000", "00:00:01", "00:00:01.000\n"),
)
_VALUES_BY_COLUMN |= dict.fromkeys(
    ("competition_name", "season_name"), (*_NAMES, *_PARTITION_VALUES)
)
_VALUES_BY_COLUMN |= {
    "event_uuid": _VALUES_BY_COLUMN["id"],
    "related_events": _VALUES_BY_COLUMN["id"],
}
_VALUES_BY_TYPE = {
    "bool": (True, False),
    "double": (-0.5, 0, 0.125, 0.5, 3),
    "int64": (0, 1, 2),
    "string": _NAMES,
}

# Per table: row count, key columns (rows sharing a key are exact duplicates) and additional non-null columns.
_EVENT_NON_NULL_COLUMNS = (
    "id match_id index period minute second possession received_at"
)
_TABLE_SPECS = {
    "season_catalog": (12, "competition_id season_id", "competition_name season_name"),
    "raw_matches": (30, "match_id last_updated", ""),
    "raw_events": (1200, "id match_id", _EVENT_NON_NULL_COLUMNS),
    "raw_lineups": (40, "match_id team_id", ""),
    "raw_frames": (900, "event_uuid match_id", "received_at"),
    "event_corrections": (300, "correction_id", _EVENT_NON_NULL_COLUMNS),
    "frame_corrections": (200, "correction_id", "event_uuid match_id received_at"),
    "lineup_corrections": (25, "correction_id", "match_id team_id received_at"),
    "fetch_log": (200, "attempt_id", "run_id match_id feed force_refresh attempted_at"),
}
_SEQUENTIAL_ID_COLUMNS = ("correction_id", "attempt_id")
_FEED_BY_TABLE = {
    "raw_events": "events",
    "raw_lineups": "lineups",
    "raw_frames": "three_sixty",
}
_MALFORMED_FILES = {
    "events/9.json": '[{"id": "e1"}, {"id": "e',
    "events/10.json": "",
    "events/11.json": " [ ]\n",
    "events/v2_1.json": '[{"id": "e1"}]',
    "events/1.json.tmp": '[{"id": "e1"}]',
    "events/01.json": '[{"id": "e1"}]',
    "lineups/9.json": '{"team_id": 1}',
    "lineups/10.json": '[{"team_id": 1}, 7]',
    "lineups/11.json": '[{"team_id": 1}] [{"team_id": 2}]',
    "lineups/12.json": '[{"team_id": 1}]],"x":[1',
    "three_sixty/9.json": "<html>Not found</html>",
    "three_sixty/10.json": " \n",
    "matches/43/27_9.json": '[{"match_id": 77, "competition": {"competition_id": 43}}',
    "matches/2/27_9.json": "",
    "matches/5/1.json": '[{"match_id": 78, "competition": {"competition_id": 43}}]',
}


def write_empty_tables(output_dir: Path, like: str) -> str:
    """Write empty tables with the same schemas as the tables in the ``like`` directory."""
    for name in FEED_TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{like}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, like: str, seed: int = 1) -> str:
    """Write tables of edge-case rows with the same schemas as the tables in the ``like`` directory."""
    rng = Random(seed)
    schemas = {
        name: pq.read_schema(f"{like}/{name}.parquet") for name in FEED_TABLE_SCHEMAS
    }
    tables = {
        name: _rows(rng, schemas[name], *spec) for name, spec in _TABLE_SPECS.items()
    }
    tables["raw_events"] += _generate_pass_chain_events(rng, tables["raw_events"][0])
    tables["landed_files"] = [
        {
            "file_path": path,
            "content": content,
            "modified_at": rng.choice(_TIMESTAMPS[:2]),
        }
        for path, content in (
            _generate_valid_files(rng, tables) | _MALFORMED_FILES
        ).items()
    ]
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, schemas[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _rows(
    rng: Random,
    schema: pa.Schema,
    row_count: int,
    key_columns: str,
    required_columns: str,
) -> list[dict]:
    non_null_columns = {*key_columns.split(), *required_columns.split()}
    rows_by_key = {}
    rows = [
        {
            f.name: _generate_value(rng, f.name, f.type, f.name in non_null_columns)
            for f in schema
        }
        for _ in range(row_count)
    ]
    if key_columns in _SEQUENTIAL_ID_COLUMNS:
        return [row | {key_columns: i} for i, row in enumerate(rows)]
    return [
        rows_by_key.setdefault(tuple(row[name] for name in key_columns.split()), row)
        for row in rows
    ]


def _generate_pass_chain_events(rng: Random, template: dict) -> list[dict]:
    """Generate a match in which each recipient makes the next pass, since random events rarely form pass chains."""
    players = [{"id": rng.choice(_PLAYERS)} for _ in range(80)]
    base_event = template | {
        "match_id": 20,
        "type": {"name": "Pass"},
        "team": {"id": 1},
    }
    return [
        base_event
        | {
            "id": f"d{i:02}",
            "index": i // 2,
            "player": passer,
            "pass": {"recipient": recipient},
        }
        for i, (passer, recipient) in enumerate(pairwise(players))
    ]


def _generate_value(
    rng: Random, path: str, data_type: pa.DataType, non_null: bool = False
) -> object:
    if not non_null and rng.random() < 0.07:
        return None
    if pa.types.is_struct(data_type):
        return {
            field.name: _generate_value(rng, f"{path}.{field.name}", field.type)
            for field in data_type
        }
    if path.endswith("location"):
        point = [
            rng.choice((*axis, None))
            for axis in (_X_COORDINATES, _Y_COORDINATES, (0, 2.5))
        ]
        return point[: rng.choice((0, 1, *[2] * 12, 3, 3))]
    if pa.types.is_list(data_type):
        max_length = {
            "related_events": 2,
            "freeze_frame": 22,
            "lineup.positions": 4,
        }.get(path, 8)
        return [
            _generate_value(rng, path, data_type.value_type)
            for _ in range(rng.randint(0, max_length))
        ]
    if pa.types.is_timestamp(data_type):
        return rng.choice(_TIMESTAMPS)
    if path.endswith(("actor", "keeper")):
        return rng.random() < 0.15
    suffixes = [
        suffix
        for suffix in _VALUES_BY_COLUMN
        if path == suffix or (suffix != "id" and path.endswith(suffix))
    ]
    return rng.choice(
        _VALUES_BY_COLUMN[max(suffixes, key=len)]
        if suffixes
        else _VALUES_BY_TYPE[str(data_type)]
    )


def _generate_valid_files(rng: Random, tables: dict[str, list[dict]]) -> dict[str, str]:
    records_by_path: dict[str, list[dict]] = {}
    for match in tables["raw_matches"]:
        competition_id = (match["competition"] or {}).get("competition_id") or 0
        path = (
            f"matches/{competition_id}/{rng.choice(('1', '1_2', '27_1', 'extra'))}.json"
        )
        records_by_path.setdefault(path, []).append(
            {name: value for name, value in match.items() if name != "last_updated"}
        )
    for table, feed in _FEED_BY_TABLE.items():
        for row in tables[table][:200]:
            record = {
                name: value
                for name, value in row.items()
                if name not in ("match_id", "received_at")
            }
            records_by_path.setdefault(f"{feed}/{row['match_id']}.json", []).append(
                record
            )
    json_by_path = {
        path: json.dumps(records, indent=rng.choice((None, 1)))
        for path, records in records_by_path.items()
    }
    return {
        path: text.replace('"fifty_fifty"', '"50_50"')
        for path, text in json_by_path.items()
    }
