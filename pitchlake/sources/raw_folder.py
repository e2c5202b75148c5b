"""Read and validate the landing zone for a provider's raw JSON files.

    matches/<competition_id>/<any name>.json      season files, which list matches
    <feed>/<match_id>.json                        events, lineups and three_sixty

A valid file contains exactly one JSON array of objects, either single-line or multiline.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.text import json_record_count
from pitchlake.runtime import checkpoint, apply_default_config
from pitchlake.sources.filesystem import HadoopDirectory, get_task_filesystem
from pitchlake.sources.schemas import FEEDS

SEASON_DIR = "matches"
REJECTED_STATUSES = ("misnamed", "empty", "malformed")

_SEASON_PATH_PATTERN = rf"^{SEASON_DIR}/(\d+)/[^/]+\.json\z"
_FEED_PATH_PATTERN = rf"^(?:{'|'.join(FEEDS)})/(\d+)\.json\z"

_FILES_PER_TASK = 128
_BATCH_BYTES = 8 * 2**20


def extract_match_id(file_path: str) -> Column:
    """Extract the match ID from a feed file path; null unless the path is exactly ``<feed>/<digits>.json``."""
    return F.expr(
        f"nullif(regexp_extract({file_path}, r'{_FEED_PATH_PATTERN}', 1), '')"
    )


def extract_competition_id(file_path: str) -> Column:
    """Extract the competition ID from a season file path; null for any other path."""
    return F.expr(
        f"try_cast(regexp_extract({file_path}, r'{_SEASON_PATH_PATTERN}', 1) AS INT)"
    )


def list_expected_files(
    matches_df: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return the ``feed`` and ``file_path`` of every file expected for each distinct ``match_id``."""
    return add_feed_file_paths(matches_df.select("match_id").dropna().distinct(), feeds)


def add_feed_file_paths(matches_df: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Explode each row into one row per ``feed`` and add the match's ``file_path`` in that feed."""
    match_feeds_df = matches_df.withColumn("feed", F.explode(F.lit(list(feeds))))
    return match_feeds_df.selectExpr(
        "*", "concat(feed, '/', match_id, '.json') AS file_path"
    )


def add_file_status(files_df: DataFrame) -> DataFrame:
    """Classify files by ``file_path`` and ``content``: misnamed, empty, malformed, no_records or ok.

    Adds ``feed``, ``match_id``, ``size_bytes``, ``record_count`` and ``status``.
    """
    is_valid_path = F.col("file_path").rlike(
        f"{_SEASON_PATH_PATTERN}|{_FEED_PATH_PATTERN}"
    )
    file_stats_df = files_df.withColumns(
        {
            "feed": F.when(is_valid_path, F.substring_index("file_path", "/", 1)),
            "match_id": extract_match_id("file_path"),
            "size_bytes": F.expr("bigint(octet_length(content))"),
            "record_count": F.when(is_valid_path, json_record_count("content")).cast(
                "bigint"
            ),
        }
    )
    return file_stats_df.selectExpr(
        "*",
        """CASE WHEN feed IS NULL THEN 'misnamed'
                WHEN size_bytes = 0 THEN 'empty'
                WHEN record_count IS NULL THEN 'malformed'
                WHEN record_count = 0 THEN 'no_records'
                ELSE 'ok' END AS status""",
    )


class LandingZone:
    """Reader for a directory of raw JSON files. Paths are relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = HadoopDirectory(spark, root)
        self.root = self._folder.uri

    def has(self, directory: str) -> bool:
        """Return whether a directory such as ``events`` exists."""
        return self._folder.has(directory)

    def season_folders(
        self, competition_ids: Iterable[int] | None = None
    ) -> dict[str, int]:
        """Map each existing season directory to its competition ID, optionally filtered by ``competition_ids``."""
        requested_ids = None if competition_ids is None else set(competition_ids)
        dir_names = (
            name
            for name in self._folder.names(SEASON_DIR)
            if name.isascii() and name.isdigit()
        )
        return {
            f"{SEASON_DIR}/{name}": int(name)
            for name in dir_names
            if requested_ids is None or int(name) in requested_ids
        }

    def texts(self, files_df: DataFrame) -> DataFrame:
        """Read each ``file_path``, adding ``content`` and lineage columns. Rows for missing files are dropped.

        Each task opens only the files named in its own rows, which avoids listing directories or collecting
        paths to the driver. Unlike a Spark file scan, this also reads zero-byte files and names starting with _.
        """
        root = self.root

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = get_task_filesystem(root)
            for batch in batches:
                content_by_row, buffered_bytes = {}, 0
                for row_index, path in enumerate(batch["file_path"].to_pylist()):
                    if filesystem.get_file_info(f"{base_path}/{path}").is_file:
                        with filesystem.open_input_stream(
                            f"{base_path}/{path}", compression=None
                        ) as file:
                            content_by_row[row_index] = file.read()
                        buffered_bytes += len(content_by_row[row_index])
                    if content_by_row and (
                        buffered_bytes >= _BATCH_BYTES or row_index == len(batch) - 1
                    ):
                        yield batch.take(list(content_by_row)).append_column(
                            "content", pa.array(content_by_row.values(), pa.binary())
                        )
                        content_by_row, buffered_bytes = {}, 0

        contents_df = files_df.mapInArrow(
            read_files, f"{files_df.schema.toDDL()}, content binary"
        )
        return self._with_lineage(
            contents_df.withColumn("content", F.col("content").cast("string"))
        )

    def spread(self, files_df: DataFrame) -> DataFrame:
        """Checkpoint a file list and repartition it to use every core while limiting the files per task."""
        files_df = checkpoint(files_df)
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            files_df.count() // _FILES_PER_TASK,
        )
        return files_df.repartition(num_partitions, "file_path")

    def season_files(self, competition_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the season files for ``competition_ids`` (default: all). See ``texts`` for the output columns."""
        return self.texts(
            self.spread(self._listing(self.season_folders(competition_ids)))
        )

    def text_stream(self, feed: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a feed's JSON files as they arrive, with ``content`` and lineage columns.

        Spark lists each micro-batch's files with one task per file, and reads the limit on those tasks from the
        session while the stream runs. If the limit is unset, it is therefore set to one task per core for the
        rest of the session.
        """
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        apply_default_config(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        )
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        files_df = reader.text(
            f"{self.root}/{feed}", wholetext=True, pathGlobFilter="*.json"
        )
        # Spark percent-encodes file names but leaves "+" as is, so escape it before decoding.
        path_expr = f"'{feed}/' || url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_path"
        return self._with_lineage(files_df.selectExpr(path_expr, "value AS content"))

    def with_sizes(self, files_df: DataFrame) -> DataFrame:
        """Add ``size_bytes`` for each ``file_path``, null if it does not exist. No file is opened."""
        root = self.root

        @F.arrow_udf("bigint")
        def get_file_sizes(paths: pa.Array) -> pa.Array:
            filesystem, base_path = get_task_filesystem(root)
            file_infos = filesystem.get_file_info(
                [f"{base_path}/{path}" for path in paths.to_pylist()]
            )
            return pa.array([info.size for info in file_infos], pa.int64())

        return files_df.withColumn(
            "size_bytes", get_file_sizes.asNondeterministic()("file_path")
        )

    def _listing(self, directories: Collection[str]) -> DataFrame:
        """Return the ``file_path`` of each JSON file in ``directories``. The listing runs on the executors."""
        root, directories = self.root, list(directories)

        def list_json_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = get_task_filesystem(root)
            for directory in (
                directories[index]
                for batch in batches
                for index in batch["id"].to_pylist()
            ):
                file_infos = filesystem.get_file_info(
                    FileSelector(f"{base_path}/{directory}")
                )
                paths = [
                    f"{directory}/{info.base_name}"
                    for info in file_infos
                    if info.extension == "json"
                ]
                yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

        return self.spark.range(len(directories)).mapInArrow(
            list_json_files, "file_path string"
        )

    def _with_lineage(self, files_df: DataFrame) -> DataFrame:
        full_path = F.concat(F.lit(f"{self.root}/"), "file_path")
        return files_df.withColumns(
            {
                "_file_name": F.substring_index("file_path", "/", -1),
                "_file_path": full_path,
            }
        )
