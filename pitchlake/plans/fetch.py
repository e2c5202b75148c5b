"""Plan downloads into the raw folder and report on past runs. This module does not download anything."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.functions.text import STRICT_JSON_OPTIONS, json_record_count
from pitchlake.operators.keyed import attach
from pitchlake.plans.bronze_tables import get_competition_ids
from pitchlake.sources import schemas
from pitchlake.sources.raw_folder import SEASON_DIR, LandingZone, list_expected_files
from pitchlake.sources.versions import SEASON_KEY

_ATTEMPT_STATUS_SQL = """
    CASE WHEN NOT force_refresh AND existing_bytes > 0 THEN 'skipped'
         WHEN error_text IS NOT NULL THEN 'error'
         WHEN http_status = 200 THEN 'saved'
         WHEN http_status = 404 THEN 'not_found'
         ELSE 'error' END AS status
"""


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog of competitions and seasons from the provider's JSON array or from Parquet."""
    reader = spark.read.schema(schemas.SEASON_SCHEMA)
    return (
        reader.json(path, multiLine=True, mode="FAILFAST")
        if path.endswith(".json")
        else reader.parquet(path)
    )


def select_catalog_seasons(
    catalog_df: DataFrame, competitions: Iterable[int] | None = None
) -> DataFrame:
    """Return the distinct seasons of ``competitions`` (default: all). Raises ``ValueError`` for an unknown ID."""
    id_exprs = (f"int({key}) AS {key}" for key in SEASON_KEY)
    seasons_df = catalog_df.selectExpr(
        *id_exprs, "competition_name", "season_name"
    ).dropDuplicates(list(SEASON_KEY))
    if competitions is None:
        return seasons_df
    requested_ids = set(competitions)
    seasons_df = seasons_df.filter(F.col("competition_id").isin(list(requested_ids)))
    if unknown_ids := requested_ids - set(get_competition_ids(seasons_df)):
        raise ValueError(
            f"The catalogue has no competition {', '.join(map(str, sorted(unknown_ids)))}"
        )
    return seasons_df


def _filter_season_files(files_df: DataFrame, seasons_df: DataFrame) -> DataFrame:
    """Keep the files, paginated or not, whose path matches a season in ``seasons_df``, and add that season's IDs."""
    id_pattern = r"(0|-?[1-9]\d*)"
    path_pattern = rf"^{SEASON_DIR}/{id_pattern}/{id_pattern}(?:_\d+)?\.json\z"
    id_columns = {
        key: F.regexp_extract("file_path", path_pattern, n).try_cast("int")
        for n, key in enumerate(SEASON_KEY, 1)
    }
    season_files_df = files_df.filter(
        F.col("file_path").startswith(f"{SEASON_DIR}/")
    ).withColumns(id_columns)
    return attach(season_files_df, seasons_df, SEASON_KEY, "left_semi")


def count_cached_season_files(
    catalog_df: DataFrame,
    files_df: DataFrame,
    competitions: Iterable[int] | None = None,
) -> DataFrame:
    """Count the non-empty cached files of each catalog season. A season with none is due for download."""
    seasons_df = select_catalog_seasons(catalog_df, competitions)
    file_counts_df = (
        _filter_season_files(files_df, seasons_df)
        .filter("content != ''")
        .groupBy(*SEASON_KEY)
        .count()
    )
    return seasons_df.join(file_counts_df, list(SEASON_KEY), "left").select(
        *seasons_df.columns,
        F.count("*").over(Window.partitionBy("competition_id")).alias("season_count"),
        F.expr("coalesce(count, 0) AS cached_files"),
        F.expr("count IS NULL AS is_due"),
    )


def _parse_listed_matches(files_df: DataFrame, seasons_df: DataFrame) -> DataFrame:
    """Return one row per match record in the given seasons' valid files, with the season key from the file path."""
    records = F.from_json(
        "content", "array<struct<match_id string>>", STRICT_JSON_OPTIONS
    )
    match_ids = F.when(json_record_count("content") > 0, records["match_id"])
    matches_df = _filter_season_files(files_df, seasons_df).select(
        *SEASON_KEY, F.explode_outer(match_ids).alias("match_id")
    )
    return matches_df.filter("match_id IS NOT NULL")


def discover_match_ids(
    catalog_df: DataFrame,
    files_df: DataFrame,
    competitions: Iterable[int] | None = None,
) -> DataFrame:
    """Return each competition's distinct match IDs, with the number of records and seasons each appears in."""
    matches_df = _parse_listed_matches(
        files_df, select_catalog_seasons(catalog_df, competitions)
    )
    return matches_df.groupBy("competition_id", "match_id").agg(
        F.count("*").alias("record_count"),
        F.count_distinct("season_id").alias("season_count"),
    )


def plan_fetch(
    catalog_df: DataFrame,
    raw_folder: str,
    competitions: Iterable[int] | None = None,
    force: bool = False,
) -> DataFrame:
    """Decide whether to download or skip each feed file of every listed match.

    Missing and zero-byte files are marked for download, so a run backfills gaps left by earlier ones; ``force``
    marks all files. Tasks look up the size of each expected file, which avoids listing the feed directories.
    """
    landing_zone = LandingZone(catalog_df.sparkSession, raw_folder)
    competitions = None if competitions is None else list(competitions)
    matches_df = _parse_listed_matches(
        landing_zone.season_files(competitions),
        select_catalog_seasons(catalog_df, competitions),
    )
    return landing_zone.with_sizes(list_expected_files(matches_df)).selectExpr(
        "match_id",
        "feed",
        "file_path",
        "CASE WHEN size_bytes > 0 THEN 'present' WHEN size_bytes = 0 THEN 'empty' ELSE 'missing' END AS file_state",
        f"if(size_bytes > 0 AND NOT {bool(force)}, 'skip', 'download') AS action",
    )


def build_coverage_report(fetch_log_df: DataFrame) -> DataFrame:
    """Count download outcomes by run and feed, plus a total row per run with a null feed."""
    status_by_column = {
        "saved": "saved",
        "skipped": "skipped",
        "not_found": "not_found",
        "errors": "error",
    }
    attempts_df = fetch_log_df.selectExpr("run_id", "feed", _ATTEMPT_STATUS_SQL)
    return attempts_df.groupingSets(
        [["run_id", "feed"], ["run_id"]], "run_id", "feed"
    ).agg(
        F.count("*").alias("attempts"),
        *(
            F.expr(f"count_if(status = '{status}') AS {name}")
            for name, status in status_by_column.items()
        ),
    )


def build_retry_backlog(fetch_log_df: DataFrame) -> DataFrame:
    """Return the files whose latest non-skipped attempt failed, with a summary of their consecutive failures.

    These are the errors after the file's last ``saved`` or ``not_found`` attempt, which avoids sorting its history.
    """
    file_key = ["match_id", "feed"]
    attempts_df = fetch_log_df.selectExpr(
        "*", _ATTEMPT_STATUS_SQL, "struct(attempted_at, attempt_id) AS moment"
    )
    last_resolved_df = (
        attempts_df.filter("status IN ('saved', 'not_found')")
        .groupBy(*file_key)
        .agg(
            F.max("moment").alias("settled_at"),
            F.expr("bool_or(status = 'saved') AS was_saved"),
        )
    )
    return (
        attach(
            attempts_df.filter("status = 'error'"), last_resolved_df, file_key, "left"
        )
        .filter("settled_at IS NULL OR moment > settled_at")
        .groupBy(F.expr("string(match_id) AS match_id"), "feed")
        .agg(
            F.count("*").alias("failures"),
            F.min("attempted_at").alias("failing_since"),
            F.max_by("http_status", "moment").alias("last_http_status"),
            F.max_by("error_text", "moment").alias("last_error_text"),
            F.expr("bool_or(was_saved IS TRUE) AS ever_saved"),
        )
    )
