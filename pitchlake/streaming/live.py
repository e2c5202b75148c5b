"""Live metrics from streams of nested events. Results do not depend on row order or batching.

Duplicates and late events can arrive days later, so by default there is no watermark and every event key
stays in the state store. If a feed guarantees a maximum delay, pass it as ``lateness``, such as ``"7 days"``:
older keys are then evicted from state and rows that arrive behind the watermark are dropped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlake.analytics.facts import (
    EVENT_ORDER_KEY,
    build_event_facts,
    get_measure_input_columns,
    build_measures,
)
from pitchlake.analytics.possessions import POSSESSION_KEY
from pitchlake.analytics.teams import TEAM_MATCH_KEY
from pitchlake.operators.keyed import union_by_name
from pitchlake.operators.schema import as_nullable
from pitchlake.plans.silver_tables import EVENT_KEY
from pitchlake.sources.layout import BY_MATCH
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming.runner import start_upsert_stream, start

MATCH_KPIS_TABLE = "live_match_kpis"
POSSESSIONS_TABLE = "live_possessions"
ARRIVAL_WINDOWS_TABLE = "live_arrival_windows"
EVENT_FRAMES_TABLE = "live_event_frames"


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` has no map-side step and would send every duplicate of an event to the same task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, as_nullable(df.schema))


def _deduplicate_stream(df: DataFrame, lateness: str | None) -> DataFrame:
    """Drop duplicate events. Duplicates share ``received_at``, which lets a watermark evict their keys."""
    prepared_df = (
        _deduplicate_within_batches(df).withWatermark("received_at", lateness)
        if lateness
        else _deduplicate_within_batches(df)
    )
    return prepared_df.dropDuplicates([*EVENT_KEY, "received_at"])


def _get_deduplicated_facts(
    events: DataFrame, lateness: str | None, *columns: str
) -> DataFrame:
    return _deduplicate_stream(
        build_event_facts(events, "received_at").select(
            *EVENT_KEY, "received_at", *columns
        ),
        lateness,
    )


def start_match_kpis(
    warehouse: Warehouse,
    events: DataFrame,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each team's running totals of passes, shots, goals and expected goals in ``live_match_kpis``."""
    measure_names = (
        "event_count",
        "passes",
        "completed_passes",
        "shots",
        "goals",
        "xg",
    )
    facts_df = _get_deduplicated_facts(
        events.filter("team.id IS NOT NULL"),
        lateness,
        "team_id",
        "index",
        *get_measure_input_columns(*measure_names),
    )
    kpis_df = facts_df.groupBy(*TEAM_MATCH_KEY).agg(
        *build_measures(*measure_names), F.max("index").alias("last_index")
    )
    return start_upsert_stream(
        kpis_df, warehouse, MATCH_KPIS_TABLE, TEAM_MATCH_KEY, every
    )


def start_possessions(
    warehouse: Warehouse,
    events: DataFrame,
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a summary of each possession in ``live_possessions``. Late events update existing summaries.

    A possession has a gap if it has fewer distinct indexes than its index range spans. Counting each index on
    first occurrence keeps the aggregation state per possession constant in size, regardless of its length.
    """
    facts_df = _get_deduplicated_facts(
        events,
        lateness,
        "possession_id",
        "index",
        "possession_team_id",
        "event_type",
        "is_pass",
    )
    index_key = [*POSSESSION_KEY, "index"]
    indexes_df = _deduplicate_within_batches(
        build_event_facts(events, "received_at").selectExpr(
            *index_key, "received_at", "true AS is_new_index"
        )
    )
    if lateness:
        indexes_df = indexes_df.withWatermark(
            "received_at", lateness
        ).dropDuplicatesWithinWatermark(index_key)
    else:
        indexes_df = indexes_df.dropDuplicates(index_key)
    summaries_df = (
        union_by_name(facts_df, indexes_df)
        .groupBy(*POSSESSION_KEY)
        .agg(
            F.expr(
                f"min_by(possession_team_id, if(possession_team_id IS NULL, NULL, {EVENT_ORDER_KEY})) AS team_id"
            ),
            F.expr("min(index) AS first_index"),
            F.expr("max(index) AS last_index"),
            F.expr("count(event_id) AS event_count"),
            F.expr("count_if(is_pass) AS pass_count"),
            F.expr(f"max_by(event_type, {EVENT_ORDER_KEY}) AS last_event_type"),
            F.expr("count(is_new_index) <= max(index) - min(index) AS has_gap"),
        )
    )
    return start_upsert_stream(
        summaries_df, warehouse, POSSESSIONS_TABLE, POSSESSION_KEY, every
    )


def start_arrival_windows(
    warehouse: Warehouse,
    events: DataFrame,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain event, shot and xG totals per match and sliding arrival-time window in ``live_arrival_windows``."""
    measure_names = ("event_count", "shots", "xg")
    windowed_df = (
        _get_deduplicated_facts(
            events, lateness, *get_measure_input_columns(*measure_names)
        )
        .groupBy("match_id", F.window("received_at", length, slide))
        .agg(*build_measures(*measure_names))
        .selectExpr("match_id", "window.start AS window_start", *measure_names)
    )
    return start_upsert_stream(
        windowed_df,
        warehouse,
        ARRIVAL_WINDOWS_TABLE,
        ["match_id", "window_start"],
        every,
    )


def start_event_frames(
    warehouse: Warehouse,
    events: DataFrame,
    frames: DataFrame,
    max_lag: str = "10 minutes",
    lateness: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Join each event to its frame if they arrived at most ``max_lag`` apart, and append to ``live_event_frames``."""
    player_counts_df = frames.selectExpr(
        "string(match_id) AS match_id",
        "event_uuid AS event_id",
        "received_at",
        "coalesce(array_size(freeze_frame.actor), 0) AS visible_players",
    )
    join_condition = F.expr(
        f"""event.match_id = frame.match_id AND event.event_id = frame.event_id
            AND frame.received_at >= event.received_at - INTERVAL {max_lag}
            AND frame.received_at <= event.received_at + INTERVAL {max_lag}"""
    )
    joined_df = (
        _get_deduplicated_facts(events, lateness, "event_type", "team_id")
        .alias("event")
        .join(
            _deduplicate_stream(player_counts_df, lateness).alias("frame"),
            join_condition,
        )
        .selectExpr(
            "event.match_id",
            "event.event_id",
            "event_type",
            "team_id",
            "visible_players",
            "(unix_micros(frame.received_at) - unix_micros(event.received_at)) / 1e6 AS lag_seconds",
        )
    )
    return start(
        warehouse.table(EVENT_FRAMES_TABLE, BY_MATCH).stream_appender(joined_df),
        warehouse,
        EVENT_FRAMES_TABLE,
        every,
    )
