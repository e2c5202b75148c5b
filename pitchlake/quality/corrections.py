"""Measure what the provider's corrections change and how long after the original delivery they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.keyed import attach
from pitchlake.sources.versions import get_latest_corrections

# Event fields compared for each aspect.
FIELDS_BY_ASPECT = {
    "type": ("type.name",),
    "actor": ("team.id", "player.id"),
    "moment": ("index", "period", "minute", "second"),
    "possession": ("possession", "possession_team.id"),
    "start_point": ("location",),
    "end_point": ("pass.end_location", "carry.end_location", "shot.end_location"),
    "outcome": (
        "pass.outcome.name",
        "pass.recipient.id",
        "ball_receipt.outcome.name",
        "shot.outcome.name",
    ),
    "xg": ("shot.xg",),
}


def measure_correction_impact(events: DataFrame, corrections: DataFrame) -> DataFrame:
    """For each aspect, count the events whose latest correction changed it and report the delay in hours.

    The ``new_event`` aspect counts events that appear only in corrections. The delays indicate how long
    metrics that depend on an aspect remain provisional.
    """
    key = ["match_id", "id"]
    aspect_structs = (
        f"struct({', '.join(fields)}) AS {aspect}"
        for aspect, fields in FIELDS_BY_ASPECT.items()
    )
    version_struct = f"struct({', '.join(aspect_structs)}, received_at)"
    corrected = get_latest_corrections(corrections).selectExpr(
        *key, f"{version_struct} AS now"
    )
    originals = attach(events, corrections.select(*key), key, "left_semi").selectExpr(
        *key, f"{version_struct} AS was"
    )
    joined = attach(corrected, originals.distinct(), key, "left")

    changed_aspects = ", ".join(
        f"if(was.{aspect} != now.{aspect}, '{aspect}', NULL)"
        for aspect in FIELDS_BY_ASPECT
    )
    changes = joined.selectExpr(
        *key,
        f"explode(if(was IS NULL, array('new_event'), array_compact(array({changed_aspects})))) AS aspect",
        "(unix_micros(now.received_at) - unix_micros(was.received_at)) / 3.6e9 AS delay_hours",
    )
    return changes.groupBy("aspect").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("match_id").alias("match_count"),
        F.avg("delay_hours").alias("mean_delay_hours"),
        F.max("delay_hours").alias("max_delay_hours"),
    )
