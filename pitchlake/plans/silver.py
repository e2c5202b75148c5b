"""Jobs that refresh the silver tables.

Every job is an upsert: matching keys are updated, new keys are inserted and nothing is deleted. A run that
fails at any point can therefore be completed by rerunning it.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from pitchlake.functions.pitch import BOUNDS, Bounds
from pitchlake.operators.cleaning import INSERTED_AT, add_audit_columns
from pitchlake.operators.keyed import (
    attach,
    content_tiebreaker,
    first_per_key,
    require_unique_keys,
)
from pitchlake.operators.schema import add_missing_fields
from pitchlake.plans.bronze_tables import read_bronze_feeds
from pitchlake.plans.filing import file_once, irregular_matches
from pitchlake.plans.silver_tables import (
    SILVER_TABLES,
    TEAM_SHEETS_TABLE,
    get_table_for_event_type,
    build_tracked_players,
)
from pitchlake.runtime import run_jobs_concurrently
from pitchlake.sources.layout import BY_COMPETITION_AND_MATCH, BY_MATCH, PartitionLayout
from pitchlake.sources.schemas import LINEUP_SCHEMA
from pitchlake.sources.versions import get_latest_corrections
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Result of a refresh: the tables written, the tables skipped for a missing feed, and the load timestamp."""

    refreshed: list[str]
    without_feed: list[str]
    loaded_at: datetime


def refresh_silver(
    warehouse: Warehouse,
    feeds: Mapping[str, DataFrame] | None = None,
    tables: Iterable[str] = tuple(SILVER_TABLES),
    *,
    loaded_at: datetime | None = None,
    bounds: Bounds = BOUNDS,
    layout: PartitionLayout = BY_COMPETITION_AND_MATCH,
    check_keys: bool = False,
    parallelism: int = len(SILVER_TABLES),
) -> RefreshReport:
    """Build ``tables`` from bronze rows and upsert each on its key, creating it if it does not exist.

    ``feeds`` maps ``events``, ``lineups`` and ``three_sixty`` to the bronze rows to process, and defaults to all
    bronze rows in the warehouse. Tables whose feed is missing are skipped and reported. Updated rows keep their
    original insert timestamp. ``check_keys`` reads each table back and raises ``ValueError`` on duplicate keys.
    """
    feeds = read_bronze_feeds(warehouse) if feeds is None else feeds
    tables, loaded_at = list(tables), loaded_at or datetime.now(UTC)
    to_refresh = [name for name in tables if SILVER_TABLES[name].feed in feeds]
    feed_names = list({SILVER_TABLES[name].feed for name in to_refresh})
    irregular_results = run_jobs_concurrently(
        warehouse.spark,
        [partial(irregular_matches, feeds[feed]) for feed in feed_names],
    )
    irregular_by_feed = dict(zip(feed_names, irregular_results, strict=True))
    record_counts = dict(
        zip(
            feed_names,
            run_jobs_concurrently(
                warehouse.spark, [feeds[feed].count for feed in feed_names]
            ),
            strict=True,
        )
    )

    def refresh_table(name: str) -> None:
        spec = SILVER_TABLES[name]
        table = warehouse.table(name, layout)
        estimated_rows = record_counts[spec.feed] * spec.rows_per_record
        deduplicate = partial(
            file_once,
            layout=table.stored_layout(),
            irregular=irregular_by_feed[spec.feed],
            row_count=estimated_rows,
        )
        updates = add_audit_columns(
            spec.rows(feeds[spec.feed], bounds, deduplicate), name, loaded_at
        )
        table.upsert(
            updates, spec.key, keep=[INSERTED_AT], known_unique=True, is_arranged=True
        )
        if check_keys:
            require_unique_keys(table.read(), spec.key)
        log.info("Refreshed %s", name)

    skipped = [name for name in tables if name not in to_refresh]
    if skipped:
        log.warning("No feed for %s", ", ".join(skipped))
    run_jobs_concurrently(
        warehouse.spark,
        [partial(refresh_table, name) for name in to_refresh],
        parallelism,
    )
    return RefreshReport(to_refresh, skipped, loaded_at)


def apply_frame_corrections(
    warehouse: Warehouse,
    corrections: DataFrame,
    loaded_at: datetime | None = None,
    bounds: Bounds = BOUNDS,
) -> RefreshReport:
    """Upsert the latest correction of each frame. Player slots missing from it keep their existing rows."""
    name = "silver_360_frames"
    loaded_at = loaded_at or datetime.now(UTC)
    players = build_tracked_players(
        get_latest_corrections(corrections, ["match_id", "event_uuid"]), bounds
    )
    warehouse.table(name, BY_COMPETITION_AND_MATCH).upsert(
        add_audit_columns(players, name, loaded_at),
        {
            "match_id": "match_id",
            "event_id": "event_uuid",
            "player_track_id": "player_track_id",
        },
        keep=[INSERTED_AT],
        known_unique=True,
    )
    return RefreshReport([name], [], loaded_at)


def upsert_team_sheets(
    warehouse: Warehouse, lineups: DataFrame, loaded_at: datetime | None = None
) -> RefreshReport:
    """Upsert full lineups, one row per match and team, into ``silver_team_sheets``.

    The squad and position tables store player-level rows and never delete them. A team sheet replaces the
    team's entire lineup, even when it is empty, and gold prefers it to any earlier rows in those tables.
    """
    loaded_at = loaded_at or datetime.now(UTC)
    key = ["match_id", "team_id"]
    sheets = add_missing_fields(lineups, LINEUP_SCHEMA).selectExpr(
        "string(match_id) AS match_id", *LINEUP_SCHEMA.names
    )
    updates = add_audit_columns(
        first_per_key(sheets, key, [content_tiebreaker(sheets)]),
        TEAM_SHEETS_TABLE,
        loaded_at,
    )
    warehouse.table(TEAM_SHEETS_TABLE, BY_MATCH).upsert(
        updates, key, keep=[INSERTED_AT], known_unique=True
    )
    return RefreshReport([TEAM_SHEETS_TABLE], [], loaded_at)


def find_stale_rows(events: DataFrame, corrections: DataFrame) -> DataFrame:
    """Find events that a correction moved out of a type-specific table, where the upsert leaves a stale row."""
    original = events.selectExpr("match_id", "id", "type.name AS old_type")
    corrected = get_latest_corrections(
        corrections.selectExpr(
            "match_id", "id", "type.name AS new_type", "received_at", "correction_id"
        )
    )
    return (
        attach(original, corrected, ["match_id", "id"])
        .withColumns(
            {
                "stale_table": get_table_for_event_type("old_type"),
                "new_table": get_table_for_event_type("new_type"),
            }
        )
        .filter("stale_table IS NOT NULL AND stale_table IS DISTINCT FROM new_table")
        .selectExpr(
            "string(match_id) AS match_id",
            "id AS event_id",
            "stale_table",
            "old_type",
            "new_type",
            "new_table",
            "correction_id",
        )
        .distinct()
    )
