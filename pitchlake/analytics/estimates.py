"""Statistics over the whole event store, computed from mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.analytics.facts import HAS_END, HAS_START, deduplicate_events
from pitchlake.functions.pitch import planar_distance
from pitchlake.operators.keyed import union_by_name
from pitchlake.sources.versions import SEASON_KEY, join_listings


def distinct_players(
    facts: DataFrame, listings: DataFrame, sketch_bits: int = 15
) -> DataFrame:
    """Estimate distinct player and match counts per season, per competition and overall.

    HyperLogLog sketches are built from the events once per season, then merged for the higher levels.
    The standard error is about ``1.04 / sqrt(2 ** sketch_bits)``, by default 0.6%.
    """
    distinct_count_columns = {"players": "player_id", "match_count": "match_id"}
    sketches = (
        join_listings(facts.select("match_id", "player_id").distinct(), listings)
        .groupBy(*SEASON_KEY)
        .agg(
            *(
                F.hll_sketch_agg(column, sketch_bits).alias(name)
                for name, column in distinct_count_columns.items()
            )
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in distinct_count_columns
    ]
    level = F.expr("if(grouping(season_id) = 1, 'competition', 'season') AS level")
    subtotals = sketches.groupingSets(
        [list(SEASON_KEY), ["competition_id"]], *SEASON_KEY
    ).agg(level, *estimates)
    grand_total = sketches.agg(F.lit("all").alias("level"), *estimates)
    return union_by_name(subtotals, grand_total).select(
        "level", *SEASON_KEY, *distinct_count_columns
    )


def move_distance_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each team's median, 90th and 99th percentile pass and carry distance, to within ``rank_error``."""
    moves = deduplicate_events(
        facts.filter(
            f"(is_pass OR is_carry) AND team_id IS NOT NULL AND {HAS_START} AND {HAS_END}"
        ),
        "team_id",
        "event_type",
        planar_distance("start_x", "start_y", "end_x", "end_y").alias("distance"),
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "distance", list(percentiles.values()), round(1 / rank_error)
    )
    return (
        moves.groupBy("team_id", "event_type")
        .agg(F.count("*").alias("moves"), quantiles.alias("quantiles"))
        .selectExpr(
            "* EXCEPT (quantiles)",
            *(f"quantiles[{i}] AS {name}" for i, name in enumerate(percentiles)),
        )
    )


def frequent_pass_pairs(facts: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return the passer-recipient pairs that account for at least ``min_share`` of all completed passes.

    The counts are exact. Event deduplication is the larger shuffle, so a sketch would save little.
    """
    passes = facts.filter(
        "is_completed_pass AND player_id IS NOT NULL AND recipient_id IS NOT NULL"
    )
    pair_counts = (
        deduplicate_events(passes, "player_id AS passer_id", "recipient_id")
        .groupBy("passer_id", "recipient_id")
        .agg(F.count("*").alias("pass_count"))
    )
    return pair_counts.filter(
        F.col("pass_count") / pair_counts.agg(F.sum("pass_count")).scalar() >= min_share
    )
