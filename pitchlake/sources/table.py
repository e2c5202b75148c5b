"""Partitioned Parquet tables with idempotent reloads, upserts and schema evolution.

Every change is a single overwrite of whole partitions, so an interrupted job loses no rows. A table supports
one writer at a time, and a concurrent reader may see a state in which only some partitions have been updated.
"""

from collections.abc import Iterable, Mapping, Sequence, Set
from itertools import islice
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from pitchlake.functions.text import quoted
from pitchlake.limits import MAX_BROADCAST_BYTES, estimate_task_count
from pitchlake.operators.keyed import (
    attach,
    require_unique_keys,
    split_by_bloom_filter,
    estimate_bloom_filter_bytes,
)
from pitchlake.operators.merge import merge_rows
from pitchlake.operators.schema import as_nullable, merge_schemas
from pitchlake.runtime import default_settings, materialize, working_tables
from pitchlake.sources import catalog
from pitchlake.sources.definition import (
    DEFINITIONS_DIR,
    TableDefinition,
    write_definition,
    read_definition,
)
from pitchlake.sources.filesystem import HadoopDirectory
from pitchlake.sources.layout import (
    BY_COMPETITION,
    PartitionLayout,
    Partition,
    build_partition_filter,
    format_partition_path,
    collect_partitions,
)
from pitchlake.sources.overwrite import (
    finish_interrupted_swap,
    overwrite_partitions,
    overlay_staged_partitions,
)

_STREAM_METADATA_DIR = "_spark_metadata"

# A Bloom filter on the source keys costs a second scan, which pays off from this ratio of target to source rows.
_BLOOM_FILTER_MIN_RATIO = 4

# Each Bloom filter upsert adds a small file per partition. Once there are too many, a shuffle compacts them.
_MAX_EXTRA_FILES_PER_PARTITION = 8
_SMALL_FILE_BYTES = 8 * 2**20

# Maximum number of partition directories to look up individually.
_MAX_EXPLICIT_PARTITION_PATHS = 100

_WRITE_CONFIG = {
    # Otherwise a write's shuffle files stay on disk until the JVM garbage-collects its plan.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Keep input splits small: a task that copies rows also sorts them, at many times their Parquet size.
    "spark.sql.files.maxPartitionBytes": "32m",
}


class Table:
    """A table stored as a directory of partitioned Parquet files.

    ``layout`` applies when the first write creates the table. If ``catalog_name`` is set, every write also
    registers the table in Spark's catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout = BY_COMPETITION,
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.layout = layout
        self.catalog_name = catalog_name
        self._folder = HadoopDirectory(spark, path)
        self.path = self._folder.uri
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        self._load_definition()
        return self._schema is not None

    def stored_layout(self) -> PartitionLayout:
        """Return the table's partition layout, or the layout it will be created with."""
        self._load_definition()
        return self.layout

    def stored_fields(self) -> StructType:
        """Return the schema, empty if the table does not exist. Unlike ``read``, this lists no data files."""
        return self._schema if self.exists() else StructType()

    def read(self, only: Iterable | None = None) -> DataFrame:
        """Read all rows, or just those whose top-level partition value is in ``only``.

        Rows written before a field was added to the schema have null in that field.
        """
        self._require_definition()
        df = (
            self._scan()
            if only is None
            else self._scan(self.layout.columns[:1], {(value,) for value in only})
        )
        return df.drop(*self.layout.block_columns)

    def read_groups(self, group_keys_df: DataFrame) -> DataFrame:
        """Read the rows that match any row of ``group_keys_df``, pruning partitions that cannot contain them."""
        self._require_definition()
        pruning_columns = self.layout.fixed_by(group_keys_df.columns)
        partition_keys_df = (
            self.layout.place(group_keys_df)
            if self.layout.block_by in group_keys_df.columns
            else group_keys_df
        )
        df = (
            self._scan(
                pruning_columns, collect_partitions(partition_keys_df, pruning_columns)
            )
            if pruning_columns
            else self._scan()
        )
        return attach(df, group_keys_df, group_keys_df.columns, "left_semi").drop(
            *self.layout.block_columns
        )

    def replace_partitions(
        self,
        source_df: DataFrame,
        partitions: Iterable | None = None,
        *,
        is_arranged: bool = False,
    ) -> None:
        """Overwrite ``partitions`` with ``source_df``, leaving the files of all other partitions untouched.

        A partition is a value, or a tuple if the layout has several columns. A listed partition that receives no
        rows is truncated, and a row outside the listed partitions raises ``ValueError`` before any data is
        modified. If ``partitions`` is omitted, those present in ``source_df`` are overwritten. The shuffle is
        skipped if only one partition is listed, or if ``is_arranged`` says each task already holds few partitions.
        """
        self._begin_change()
        if partitions is not None:
            partitions = {
                value if isinstance(value, tuple) else (value,) for value in partitions
            }
        explicit_partitions = partitions or set()
        partitioned_df = self.layout.place(source_df)
        output_df = (
            partitioned_df
            if is_arranged or len(explicit_partitions) == 1
            else self.layout.balanced(partitioned_df)
        )
        self._overwrite(output_df, partitions, may_empty=explicit_partitions)

    def replace_groups(self, source_df: DataFrame, group_keys_df: DataFrame) -> None:
        """Delete the existing rows that match any row of ``group_keys_df`` and insert ``source_df``.

        The columns of ``group_keys_df`` must determine a row's partition.
        """
        self._begin_change()
        self._require_definition()
        affected_partitions = collect_partitions(
            self.layout.place(group_keys_df), self.layout.columns
        )
        affected_df, source_df = self._aligned(
            self._scan(self.layout.columns, affected_partitions),
            self.layout.place(source_df),
        )
        unchanged_df = attach(
            affected_df, group_keys_df, group_keys_df.columns, "left_anti"
        )
        self._overwrite(
            self.layout.balanced(unchanged_df.unionByName(source_df)),
            affected_partitions,
            may_empty=affected_partitions,
        )

    def upsert(
        self,
        source_df: DataFrame,
        keys: Sequence[str] | Mapping[str, str],
        *,
        keep: Sequence[str] = (),
        version: Sequence[str] = (),
        known_unique: bool = False,
        is_arranged: bool = False,
    ) -> None:
        """Update rows whose key already exists and insert the rest, creating the table if needed.

        ``keys`` lists the key columns, or maps each to its name in ``source_df``. Key matching is null-safe, and a
        row may move to another partition. See ``merge_rows`` for ``keep`` and ``version``. Duplicate source keys
        raise ``ValueError`` before any data is modified; set ``known_unique`` to skip that check for input already
        grouped by the key. See ``replace_partitions`` for ``is_arranged``. ``source_df`` is evaluated only once.
        """
        is_cached = source_df.is_cached
        source_df, keys = _rename_to_table_keys(source_df, keys)
        self._begin_change()
        is_single_pass = self._schema is None and known_unique
        with default_settings(self.spark, _WRITE_CONFIG), working_tables(self.spark):
            source_df = self.layout.place(
                source_df if is_cached or is_single_pass else materialize(source_df)
            )
            if not known_unique:
                require_unique_keys(source_df, keys)
            if self._schema is None:
                self._overwrite(
                    source_df if is_arranged else self.layout.balanced(source_df)
                )
            else:
                self._merge(source_df, keys, keep, version)

    def declare(self, like: DataFrame) -> None:
        """Create the table or evolve its schema to include the columns of ``like``, so it is readable before loading."""
        self._load_definition()
        self._save_definition(self._widened(self.layout.place(like)))
        self._register()

    def stream_appender(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once append writer for ``stream_df``. That stream must be the table's only writer."""
        if not self._folder.has(_STREAM_METADATA_DIR) and set(self._folder.names()) - {
            DEFINITIONS_DIR
        }:
            raise ValueError(f"{self.path} holds data that no stream wrote")
        self.declare(stream_df)
        writer = self.layout.place(stream_df).writeStream
        return (
            writer.format("parquet")
            .partitionBy(*self.layout.columns)
            .option("path", self.path)
        )

    def _begin_change(self) -> None:
        if self._folder.has(_STREAM_METADATA_DIR):
            raise ValueError(f"{self.path} belongs to a stream")
        if self.exists():
            finish_interrupted_swap(
                self.spark, self._folder, TableDefinition(self._schema, self.layout)
            )

    def _load_definition(self) -> None:
        if definition := read_definition(self._folder):
            self._schema, self.layout = definition.schema, definition.layout

    def _require_definition(self) -> None:
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")

    def _save_definition(self, schema: StructType) -> None:
        if schema != self._schema:
            write_definition(self._folder, TableDefinition(schema, self.layout))
            self._schema = schema

    def _register(self) -> None:
        if self.catalog_name:
            catalog.register_table(
                self.spark,
                self.catalog_name,
                self.path,
                TableDefinition(self._schema, self.layout),
            )

    def _scan(
        self,
        partition_columns: Sequence[str] = (),
        partitions: Set[Partition] = frozenset(),
    ) -> DataFrame:
        """Read the rows whose ``partition_columns`` values are in ``partitions``, or all rows if no columns are given.

        Spark lists every file under its input paths, so a small set of partitions is passed as explicit paths.
        """
        paths = [self.path]
        if (
            partition_columns
            and len(partitions) <= _MAX_EXPLICIT_PARTITION_PATHS
            and not self._folder.has(_STREAM_METADATA_DIR)
        ):
            paths = [
                f"{self.path}/{name}"
                for name in self._folder.matching(
                    self.layout.glob(partition_columns, partitions)
                )
            ]
        df = (
            self.spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        df = overlay_staged_partitions(
            df, self._folder, TableDefinition(self._schema, self.layout)
        )
        df = df.selectExpr(*map(quoted, self._schema.names))
        return (
            df.filter(build_partition_filter(partition_columns, partitions))
            if partition_columns
            else df
        )

    def _widened(self, source_df: DataFrame) -> StructType:
        """Return the table schema merged with that of ``source_df``. Type conflicts raise ``ValueError``."""
        schema, conflicts = merge_schemas(
            self._schema or source_df.schema, source_df.schema
        )
        if conflicts:
            raise ValueError(
                f"{self.path} holds another type in: {', '.join(conflicts)}"
            )
        return schema

    def _aligned(self, target_df: DataFrame, source_df: DataFrame) -> list[DataFrame]:
        """Return ``target_df`` and ``source_df``, both conformed to the merged schema."""
        schema = self._widened(source_df)
        return [
            df if as_nullable(df.schema) == schema else df.to(schema)
            for df in (target_df, source_df)
        ]

    def _merge(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        keep: Sequence[str],
        version: Sequence[str],
    ) -> None:
        """Rewrite the partitions that receive source rows, plus any partitions that their keys move out of."""
        partition_columns = self.layout.columns
        pruning_columns = self.layout.fixed_by(keys)
        partition_counts = source_df.groupBy(*partition_columns).count().collect()
        source_partitions = {row[:-1] for row in partition_counts}
        source_count = sum(row[-1] for row in partition_counts)
        candidate_partitions = {
            tuple(row[column] for column in pruning_columns) for row in partition_counts
        }
        target_df, source_df = self._aligned(
            self._scan(pruning_columns, candidate_partitions), source_df
        )

        other_partitions_df = target_df.filter(
            ~build_partition_filter(partition_columns, source_partitions)
        )
        moved_from_partitions = set()
        if pruning_columns != partition_columns and not other_partitions_df.isEmpty():
            moved_from_partitions = collect_partitions(
                attach(other_partitions_df, source_df.select(*keys), keys, "left_semi"),
                partition_columns,
            )
        affected_partitions = source_partitions | moved_from_partitions

        affected_df = target_df.filter(
            build_partition_filter(partition_columns, affected_partitions)
        )
        target_count = affected_df.count()
        if self._is_worth_copying(affected_partitions, target_count, source_count):
            # Rows that the Bloom filter rules out are copied to the new files without a shuffle.
            candidates_df, unchanged_df = split_by_bloom_filter(
                affected_df, source_df, keys, source_count
            )
            merged_df = unchanged_df.unionByName(
                self._merged(
                    candidates_df,
                    source_df,
                    keys,
                    keep,
                    version,
                    2 * source_count + target_count // 50,
                )
            )
        else:
            merged_df = self._merged(
                affected_df, source_df, keys, keep, version, target_count + source_count
            )
        self._overwrite(merged_df, affected_partitions, may_empty=moved_from_partitions)

    def _merged(
        self,
        target_df: DataFrame,
        source_df: DataFrame,
        keys: Sequence[str],
        keep: Sequence[str],
        version: Sequence[str],
        row_count: int,
    ) -> DataFrame:
        """Apply ``merge_rows`` to about ``row_count`` total rows and distribute the result for writing.

        If the key determines a row's block, each key range spans few partitions, so one shuffle does both.
        """
        num_tasks = estimate_task_count(self.spark, row_count)
        if self.layout.block_by not in keys:
            return self.layout.balanced(
                merge_rows(target_df, source_df, keys, keep, version, num_tasks)
            )
        ordered_keys = list(
            dict.fromkeys([*self.layout.fixed_by(keys), self.layout.block_by, *keys])
        )
        return merge_rows(target_df, source_df, ordered_keys, keep, version, num_tasks)

    def _is_worth_copying(
        self, partitions: Set[Partition], target_count: int, source_count: int
    ) -> bool:
        """Return whether to use a Bloom filter so that unchanged rows bypass the shuffle.

        The partitions must be large relative to the source and not already have too many small files, and the
        filter must be small enough to broadcast.
        """
        if source_count > ceil(
            target_count / _BLOOM_FILTER_MIN_RATIO
        ) or estimate_bloom_filter_bytes(source_count) > MAX_BROADCAST_BYTES.get(
            self.spark
        ):
            return False
        partition_paths = [
            format_partition_path(self.layout.columns, values)
            for values in islice(partitions, _MAX_EXPLICIT_PARTITION_PATHS)
        ]
        file_count, size_bytes = self._folder.usage(partition_paths)
        max_file_count = (
            _MAX_EXTRA_FILES_PER_PARTITION * len(partition_paths)
            + size_bytes / _SMALL_FILE_BYTES
        )
        return file_count < max_file_count

    def _overwrite(
        self,
        df: DataFrame,
        partitions: Set[Partition] | None = None,
        may_empty: Set[Partition] = frozenset(),
    ) -> None:
        """Overwrite partitions. A new table's schema is saved before the write, an evolved schema only after it."""
        schema = self._widened(df)
        if self._schema is None:
            self._save_definition(schema)
        with default_settings(self.spark, _WRITE_CONFIG):
            overwrite_partitions(df, self._folder, self.layout, partitions, may_empty)
        self._save_definition(schema)
        self._register()


def _rename_to_table_keys(
    source_df: DataFrame, keys: Sequence[str] | Mapping[str, str]
) -> tuple[DataFrame, list[str]]:
    """Rename the source key columns to match the table, and return the DataFrame and the key names."""
    if not isinstance(keys, (list, tuple, Mapping)) or not keys:
        raise ValueError(
            "keys must be a list of columns or a map from table columns to source columns"
        )
    if isinstance(keys, Mapping):
        source_df = source_df.withColumnsRenamed(
            {source: target for target, source in keys.items()}
        )
    return source_df, list(keys)
