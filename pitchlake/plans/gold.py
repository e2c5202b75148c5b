"""Gold tables: per-match analytics built only from the silver tables and kept in sync with them."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics import defence, passing, players, possessions, space, teams
from pitchlake.analytics.facts import FieldNames, build_event_facts
from pitchlake.analytics.features import build_action_features
from pitchlake.operators.cleaning import UPDATED_AT
from pitchlake.operators.keyed import union_by_name
from pitchlake.plans.silver_tables import EVENT_KEY
from pitchlake.plans.silver_views import (
    BASE_EVENTS,
    SOURCE_TABLES_BY_FEED,
    reconstruct_feeds,
    missing_fields,
    read_silver_tables,
)
from pitchlake.runtime import (
    bounded_tasks,
    checkpoint,
    materialize,
    run_jobs_concurrently,
)
from pitchlake.sources.layout import BY_MATCH
from pitchlake.sources.schemas import FEED_TABLE_SCHEMAS
from pitchlake.sources.versions import add_null_listing
from pitchlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEATURES_TABLE = "gold_action_features"


@dataclass(frozen=True)
class GoldTableSpec:
    """Definition of a gold table. Its rows for a match must depend only on that match.

    ``build`` takes the ``feeds``, with events converted to facts. ``payloads`` lists the typed silver tables whose
    type-specific fields it reads, and ``facts`` the columns it reads besides the event key (all columns if empty).
    Only these inputs are shuffled and materialized for the table.
    """

    build: Callable[..., DataFrame]
    feeds: tuple[str, ...] = ("events",)
    payloads: tuple[str, ...] = (
        "silver_pass",
        "silver_ball_receipt",
        "silver_shot",
        "silver_carry",
    )
    facts: tuple[str, ...] = ()


def _build_match_kpis(facts: DataFrame) -> DataFrame:
    match_competitions_df = facts.groupBy("match_id").agg(
        F.min("competition_id").alias("competition_id")
    )
    return teams.match_kpis(facts).join(match_competitions_df, "match_id")


_METRIC_COLUMNS = (
    "is_pass",
    "is_completed_pass",
    "is_shot",
    "is_goal",
    "xg",
    "is_defensive",
)
_PASS_EDGE_COLUMNS = ("is_completed_pass", "team_id", "player_id", "recipient_id")
_START_COLUMNS = ("start_x", "start_y")

GOLD_TABLES = {
    "gold_match_kpis": GoldTableSpec(
        _build_match_kpis,
        payloads=("silver_pass", "silver_shot"),
        facts=(
            "competition_id",
            "team_id",
            "possession_team_id",
            "duration",
            *_METRIC_COLUMNS,
        ),
    ),
    "gold_passing_edges": GoldTableSpec(
        passing.network_edges, payloads=("silver_pass",), facts=_PASS_EDGE_COLUMNS
    ),
    "gold_passing_nodes": GoldTableSpec(
        passing.network_nodes,
        payloads=("silver_pass",),
        facts=(*_PASS_EDGE_COLUMNS, *_START_COLUMNS),
    ),
    "gold_possessions": GoldTableSpec(possessions.possession_sequences),
    "gold_player_kpis": GoldTableSpec(
        players.player_kpis,
        ("events", "lineups"),
        facts=(
            "player_id",
            "clock",
            "is_completed_receipt",
            "is_carry",
            *_METRIC_COLUMNS,
            *_START_COLUMNS,
            "end_x",
            "end_y",
        ),
    ),
    "gold_tracked_events": GoldTableSpec(
        space.tracked_events, ("events", "three_sixty")
    ),
    "gold_line_breaks": GoldTableSpec(
        defence.line_breaking_passes, ("events", "three_sixty")
    ),
    "gold_gap_vectors": GoldTableSpec(
        defence.gap_vector_index, ("events", "three_sixty")
    ),
}

# Metrics that ``build_match_overview`` can add to the match KPIs, as (source table, aggregate expression).
TEAM_METRICS = {
    "network_edges": ("gold_passing_edges", "count(*)"),
    "network_players": ("gold_passing_nodes", "count(*)"),
    "possessions": ("gold_possessions", "count(*)"),
    "squad_players": ("gold_player_kpis", "count(*)"),
    "tracked_events": ("gold_tracked_events", "sum(tracked_events)"),
    "bypassed": ("gold_line_breaks", "sum(bypassed)"),
}


@dataclass(frozen=True)
class GoldReport:
    """Summary of a gold refresh: the tables written and the configured fields missing from all events."""

    refreshed: list[str]
    missing_fields: list[str]


def refresh_gold(
    warehouse: Warehouse,
    tables: Iterable[str] = tuple(GOLD_TABLES),
    changed_since: datetime | None = None,
    fields: FieldNames = FieldNames(),
) -> GoldReport:
    """Refresh each of ``tables`` whose input feeds are available in silver.

    With ``changed_since``, the refresh is incremental: it recomputes only matches with a silver event, lineup or
    frame row written at or after that time. All their gold rows are replaced, which removes stale rows.
    A missing or empty table is always built in full.
    """
    silver = read_silver_tables(warehouse)
    feeds = reconstruct_feeds(silver, fields)
    buildable_tables = [
        name for name in tables if set(feeds).issuperset(GOLD_TABLES[name].feeds)
    ]
    populated_tables = [
        name
        for name in buildable_tables
        if warehouse.table(name).exists() and not warehouse.read(name).isEmpty()
    ]

    if populated_tables:
        source_tables = {
            source
            for name in populated_tables
            for feed in GOLD_TABLES[name].feeds
            for source in SOURCE_TABLES_BY_FEED[feed]
        }
        updates_df = union_by_name(
            *(
                silver[source].select("match_id", UPDATED_AT)
                for source in source_tables & set(silver)
            )
        )
        changed_df = (
            updates_df.filter(F.col(UPDATED_AT) >= changed_since)
            if changed_since
            else updates_df
        )
        # Materialize so Spark has size statistics and can filter silver to these matches without a shuffle.
        match_ids_df = materialize(changed_df.select("match_id").distinct())
        _build(
            warehouse,
            populated_tables,
            read_silver_tables(warehouse, match_ids_df) if changed_since else silver,
            fields,
            match_ids_df,
        )
    if empty_tables := [
        name for name in buildable_tables if name not in populated_tables
    ]:
        _build(warehouse, empty_tables, silver, fields)
    return GoldReport(buildable_tables, missing_fields(silver, fields))


def write_action_features(
    warehouse: Warehouse, facts: DataFrame, frames_df: DataFrame, matches_df: DataFrame
) -> None:
    """Write the output of ``build_action_features`` to ``gold_action_features``.

    A correction affects a player's history in all their later matches, so the table is always fully rebuilt.
    """
    table = warehouse.table(FEATURES_TABLE, BY_MATCH)
    with bounded_tasks(warehouse.spark, max(facts.count(), frames_df.count())):
        features_df = build_action_features(facts, frames_df, matches_df)
        if table.exists():
            all_match_ids_df = (
                table.read()
                .select("match_id")
                .union(facts.select("match_id"))
                .distinct()
            )
            table.replace_groups(features_df, checkpoint(all_match_ids_df))
        else:
            table.replace_partitions(features_df)


def build_match_overview(warehouse: Warehouse, *metrics: str) -> DataFrame:
    """Return the requested ``metrics`` per team and match from the stored gold tables.

    Each metric is either a match KPI column or an aggregate from another table, such as ``network_edges``.
    Aggregates default to 0 if their table does not exist or has no rows for the team.
    """
    join_keys = list(teams.TEAM_MATCH_KEY)
    kpi_table = warehouse.table("gold_match_kpis")
    if kpi_table.exists():
        overview_df = kpi_table.read()
    else:
        empty_events_df = add_null_listing(
            warehouse.spark.createDataFrame([], FEED_TABLE_SCHEMAS["raw_events"])
        )
        overview_df = _build_match_kpis(
            build_event_facts(empty_events_df, "competition_id")
        )
    for metric in (metric for metric in metrics if metric in TEAM_METRICS):
        table_name, agg_expr = TEAM_METRICS[metric]
        if warehouse.table(table_name).exists():
            totals_df = (
                warehouse.read(table_name)
                .groupBy(join_keys)
                .agg(F.expr(agg_expr).alias(metric))
            )
            overview_df = overview_df.join(totals_df, join_keys, "left").fillna(
                0, [metric]
            )
        else:
            overview_df = overview_df.withColumn(metric, F.lit(0).cast("long"))
    return overview_df.select(*join_keys, *metrics)


def _select_required_feeds(
    tables: list[GoldTableSpec], silver: dict[str, DataFrame], fields: FieldNames
) -> dict[str, DataFrame]:
    """Return the current feeds pruned to what ``tables`` read, with events converted to fact rows."""
    unused_tables = set(SOURCE_TABLES_BY_FEED["events"]) - {
        BASE_EVENTS,
        *(name for spec in tables for name in spec.payloads),
    }
    feeds = reconstruct_feeds(
        {name: df for name, df in silver.items() if name not in unused_tables}, fields
    )
    feeds["events"] = build_event_facts(feeds["events"], "competition_id").drop(
        "shot_frame"
    )
    if all(spec.facts for spec in tables):
        columns = {column for spec in tables for column in spec.facts}
        feeds["events"] = feeds["events"].select(*EVENT_KEY, *sorted(columns))
    return {feed: feeds[feed] for spec in tables for feed in spec.feeds}


def _build(
    warehouse: Warehouse,
    tables: list[str],
    silver: dict[str, DataFrame],
    fields: FieldNames,
    match_ids_df: DataFrame | None = None,
) -> None:
    """Build and write ``tables``. Each feed is materialized once, so every table reads only the columns it needs."""
    spark = warehouse.spark
    required_feeds = _select_required_feeds(
        [GOLD_TABLES[name] for name in tables], silver, fields
    )

    def write_table(name: str, feeds: dict[str, DataFrame]) -> None:
        spec = GOLD_TABLES[name]
        table = warehouse.table(name, BY_MATCH)
        df = spec.build(*(feeds[feed] for feed in spec.feeds))
        if match_ids_df is None:
            table.replace_partitions(df)
        else:
            table.replace_groups(df, match_ids_df)
        log.info("Refreshed %s", name)

    with bounded_tasks(spark, silver[BASE_EVENTS].count()):
        materialized_dfs = run_jobs_concurrently(
            spark, [partial(materialize, df) for df in required_feeds.values()]
        )
        run_jobs_concurrently(
            spark,
            [
                partial(
                    write_table,
                    name,
                    dict(zip(required_feeds, materialized_dfs, strict=True)),
                )
                for name in tables
            ],
        )
