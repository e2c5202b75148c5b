"""Deduplicate versioned match records and corrections to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import parse_iso_date
from pitchlake.operators.keyed import attach, first_per_key, union_by_name

SEASON_KEY = ("competition_id", "season_id")
LISTING_KEY = ("match_id", *SEASON_KEY)


def flatten_match_versions(matches_df: DataFrame) -> DataFrame:
    """Flatten nested match records into typed columns."""
    return matches_df.selectExpr(
        "string(match_id) AS match_id",
        "try_cast(competition.competition_id AS INT) AS competition_id",
        "try_cast(season.season_id AS INT) AS season_id",
        "match_date",
        "kick_off",
        "home_team.home_team_id",
        "away_team.away_team_id",
        "home_score",
        "away_score",
        "match_status_360 <=> 'available' AS has_published_frames",
        "last_updated",
    ).withColumn("match_date", parse_iso_date("match_date"))


def get_latest_matches(matches_df: DataFrame) -> DataFrame:
    """Return the most recently updated version of each match, flattened."""
    return _select_match_version(matches_df, "max_by")


def get_earliest_matches(matches_df: DataFrame) -> DataFrame:
    """Return the first published version of each match, flattened."""
    return _select_match_version(matches_df, "min_by")


def _select_match_version(matches_df: DataFrame, agg_func: str) -> DataFrame:
    versions_df = flatten_match_versions(matches_df)
    value_columns = [
        name for name in versions_df.columns if name not in ("match_id", "last_updated")
    ]
    return versions_df.groupBy("match_id").agg(
        *(
            F.expr(f"{agg_func}({name}, last_updated) AS {name}")
            for name in value_columns
        )
    )


def find_relisted_matches(matches_df: DataFrame) -> DataFrame:
    """Return the latest listing of each match that was first published under another competition or season."""
    listing_expr = f"struct({', '.join(SEASON_KEY)})"
    return (
        flatten_match_versions(matches_df)
        .groupBy("match_id")
        .agg(
            F.expr(f"min_by({listing_expr}, last_updated) AS was"),
            F.expr(f"max_by({listing_expr}, last_updated) AS now"),
        )
        .filter("now != was")
        .select("match_id", "now.*")
    )


def join_listings(df: DataFrame, listings: DataFrame) -> DataFrame:
    """Join on ``match_id`` to add ``competition_id`` and ``season_id``, once per listing. Unlisted matches are dropped."""
    keyed_df = df.withColumn("match_id", F.expr("string(match_id)"))
    return attach(keyed_df, listings.select(*LISTING_KEY), ["match_id"])


def add_null_listing(df: DataFrame) -> DataFrame:
    """Return all rows with the same columns as ``join_listings``, but a null competition and season."""
    null_columns = dict.fromkeys(SEASON_KEY, F.lit(None).cast("int"))
    return df.withColumns({"match_id": F.expr("string(match_id)"), **null_columns})


def get_latest_corrections(
    corrections_df: DataFrame, key_columns: Sequence[str] = ("match_id", "id")
) -> DataFrame:
    """Return the most recently received correction per key, breaking ties by highest ``correction_id``."""
    return first_per_key(
        corrections_df, key_columns, [F.desc("received_at"), F.desc("correction_id")]
    )


def get_current_events(events_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Return one row per event: its latest correction, or else the original event with a null ``correction_id``."""
    sort_order = [
        F.isnull("correction_id"),
        F.desc("received_at"),
        F.desc("correction_id"),
    ]
    return first_per_key(
        union_by_name(events_df, corrections_df), ["match_id", "id"], sort_order
    )
