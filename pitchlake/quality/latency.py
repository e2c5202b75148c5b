"""Feed latency: the delay between when an event occurs and when it is received."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import parse_time_micros
from pitchlake.operators.crowding import find_skewed_keys
from pitchlake.operators.keyed import attach
from pitchlake.operators.ordered import (
    GroupOrdering,
    RunningAggregate,
    add_running_aggregates,
)
from pitchlake.runtime import materialize


def measure_feed_latency(
    events: DataFrame, matches: DataFrame, break_minutes: int = 15
) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum event delay per match, in seconds.

    The first period starts at the kick-off time in ``matches``, interpreted as UTC. The second starts ``break_minutes``
    after the last timestamp of the first. Events in other periods or without a parseable timestamp are not measured.
    """
    event_times = events.select(
        F.expr("string(match_id) AS match_id"),
        "id",
        "period",
        "received_at",
        parse_time_micros("timestamp").alias("elapsed"),
    )
    skewed_keys = find_skewed_keys(event_times, ["match_id"])
    event_times = materialize(event_times.distinct())
    kick_off_micros = F.unix_date("match_date").cast(
        "long"
    ) * 86_400_000_000 + parse_time_micros("kick_off")
    first_half_duration = F.expr("max(if(period = 1, elapsed, NULL)) AS first_half")
    match_stats = event_times.groupBy("match_id").agg(
        F.count("*").alias("event_count"), first_half_duration
    )
    match_stats = materialize(
        match_stats.join(
            matches.select("match_id", kick_off_micros.alias("began")),
            "match_id",
            "left",
        )
    )

    period_start = f"began + CASE period WHEN 1 THEN 0 WHEN 2 THEN first_half + {break_minutes * 60_000_000} END"
    delay = F.expr(f"unix_micros(received_at) - ({period_start}) - elapsed AS delay")
    histogram = (
        attach(event_times, match_stats, ["match_id"])
        .groupBy("match_id", delay)
        .count()
        .filter("delay IS NOT NULL")
    )
    aggs = {
        "below": RunningAggregate(F.sum, "count"),
        "above": RunningAggregate(F.sum, "count", ahead=True),
    }
    ranked = add_running_aggregates(
        histogram, GroupOrdering(["match_id"], ["delay"], skewed_keys), **aggs
    ).fillna(0, list(aggs))
    percentiles = (
        F.expr(
            f"min(if(100 * (below + count) >= {percent} * (below + count + above), delay, NULL)) / 1e6 AS {name}"
        )
        for name, percent in {
            "p50_delay": 50,
            "p99_delay": 99,
            "max_delay": 100,
        }.items()
    )
    latency_stats = ranked.groupBy("match_id").agg(
        F.sum("count").alias("measured"), *percentiles
    )
    return match_stats.join(latency_stats, "match_id", "left").selectExpr(
        "match_id",
        "timestamp_micros(began) AS kick_off_at",
        "event_count",
        "coalesce(measured, 0) AS measured_events",
        *("p50_delay", "p99_delay", "max_delay"),
    )
