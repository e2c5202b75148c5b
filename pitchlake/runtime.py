"""Spark session configuration, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchlake.limits import estimate_task_count

_STARTUP_CONFIG = {
    "spark.checkpoint.compress": "true",
    # Iterative jobs write a checkpoint on every iteration but only need the latest.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Building ten tables concurrently generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column more than doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Spark's default Parquet timestamp type has no statistics, which prevents data skipping on load time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # HotSpot does not JIT-compile methods above this size, and codegen for nested events can exceed it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Paths written by ``materialize`` within the innermost ``working_tables`` block.
_temp_table_paths: ContextVar[list[str]] = ContextVar("working_tables")

# Number of active ``default_settings`` blocks that use each temporary default, keyed by (session, config key).
_config_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_config_lock = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("pitchlake").config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_config(spark, _SQL_DEFAULTS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not set on the session.

    Keys are reference counted, so one shared by concurrent blocks stays set until the last block exits.
    """
    with _config_lock:
        applied_keys = apply_default_config(spark, defaults)
        tracked_keys = [
            key
            for key in defaults
            if key in applied_keys or _config_ref_counts[spark, key]
        ]
        _config_ref_counts.update((spark, key) for key in tracked_keys)
    try:
        yield
    finally:
        with _config_lock:
            for key in tracked_keys:
                _config_ref_counts[spark, key] -= 1
                if not _config_ref_counts[spark, key]:
                    del _config_ref_counts[spark, key]
                    spark.conf.unset(key)


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily scale the number of tasks with ``row_count`` to keep task size bounded.

    Query plans are unchanged, so Spark still broadcasts small tables and splits skewed keys. Explicit session
    settings take precedence.
    """
    num_partitions = max(
        estimate_task_count(spark, row_count),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    partition_config = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.files.maxPartitionBytes": "16m",
    }
    with default_settings(spark, partition_config):
        yield


def apply_default_config(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` for config keys that are not set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    On a cluster, it must be configured with ``spark.checkpoint.dir``. In local mode the setting is optional
    and defaults to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pitchlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_iteration(rows: DataFrame) -> DataFrame:
    """Checkpoint the state of an iterative job and reset Spark's size estimate for it.

    Every join multiplies size estimates, and after about twenty iterations they have so many digits that planning stalls.
    """
    spark = rows.sparkSession
    checkpointed_jdf = checkpoint(rows)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.rdd(), checkpointed_jdf.schema()
        ),
        spark,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This has more startup overhead than ``checkpoint``, but is compact, supports column pruning and gives Spark
    size statistics. Upstream shuffle files are released as soon as the write completes.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    _temp_table_paths.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Track the temporary tables materialized within the block and delete them on exit."""
    temp_paths: list[str] = []
    token = _temp_table_paths.set(temp_paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        _delete_temp_tables(spark, temp_paths)


def _delete_temp_tables(spark: SparkSession, paths: list[str]) -> None:
    for path in map(getattr(spark._jvm, "org.apache.hadoop.fs.Path"), paths):
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def stores_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``job`` to materialize its result and then delete the intermediate tables it materialized."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        temp_paths: list[str] = []
        token = _temp_table_paths.set(temp_paths)
        try:
            df = job(*args, **kwargs)
        finally:
            _temp_table_paths.reset(token)
        result = materialize(df)
        _delete_temp_tables(df.sparkSession, temp_paths)
        return result

    return wrapper


def run_jobs_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], object]], parallelism: int = 8
) -> list:
    """Run independent Spark jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Results are returned in input order. After a failure, jobs that have not started are cancelled.
    """
    if parallelism == 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
