"""Partition layouts and partition path helpers for stored tables."""

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions.text import sql_literal, quoted

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark percent-encodes in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

# The partition column values that identify one partition directory.
Partition = tuple


@dataclass(frozen=True)
class PartitionLayout:
    """Partition by the ``partition_by`` columns, then by ranges (blocks) of the ID column ``block_by``.

    Updating Parquet requires rewriting a whole partition, and one competition may be a large share of a table.
    Matches that are played and corrected together have adjacent IDs, so with ID ranges an update only rewrites
    a few blocks. Block numbers are taken modulo ``blocks``, which bounds the number of directories for any IDs.
    """

    partition_by: Sequence[str] = ()
    block_by: str | None = None
    ids_per_block: int = 1000
    blocks: int = 16_384

    def __post_init__(self):
        if isinstance(self.partition_by, str) or not self.columns:
            raise ValueError(
                "A layout needs a list of partition columns, an id to make blocks of, or both"
            )

    @property
    def block_columns(self) -> list[str]:
        """The derived block column that ``place`` adds, if any."""
        return [f"{self.block_by}_block"] if self.block_by else []

    @property
    def columns(self) -> list[str]:
        """All partition columns, outermost first."""
        return [*self.partition_by, *self.block_columns]

    def fixed_by(self, keys: Sequence[str]) -> list[str]:
        """Return the partition columns whose values are determined by the ``keys`` columns."""
        key_partition_columns = [
            column for column in self.partition_by if column in keys
        ]
        return key_partition_columns + (
            self.block_columns if self.block_by in keys else []
        )

    def glob(self, columns: Sequence[str], partitions: Collection[Partition]) -> str:
        """Build a glob pattern for the directories whose ``columns`` values are in ``partitions``. It may match others too."""
        segments = {column: f"{column}=*" for column in self.columns}
        for index, column in enumerate(columns):
            dir_names = sorted(
                {
                    format_partition_path([column], (values[index],))
                    for values in partitions
                }
            )
            segments[column] = (
                "{" + ",".join(re.sub("[,}]", "?", name) for name in dir_names) + "}"
            )
        return "/".join(segments.values())

    def place(self, df: DataFrame) -> DataFrame:
        """Add the derived block column to ``df`` if the layout has one."""
        if not self.block_by:
            return df
        numeric_id = f"coalesce(try_cast({quoted(self.block_by)} AS BIGINT), xxhash64({quoted(self.block_by)}))"
        block = F.expr(
            f"int(pmod({numeric_id} div {self.ids_per_block}, {self.blocks}))"
        )
        return df.withColumn(self.block_columns[0], block)

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance the output of ``place`` so a small partition becomes one file and a large one is split across tasks."""
        return df.hint("rebalance", *self.columns)

    def in_file_order(self, df: DataFrame) -> DataFrame:
        """Sort the output of ``place`` by ID within partitions to improve compression and data skipping."""
        return (
            df.sortWithinPartitions(*self.columns, self.block_by)
            if self.block_by
            else df
        )


BY_COMPETITION = PartitionLayout(["competition_id"])
BY_COMPETITION_AND_MATCH = PartitionLayout(["competition_id"], block_by="match_id")
BY_MATCH = PartitionLayout(block_by="match_id")


def collect_partitions(df: DataFrame, columns: Sequence[str]) -> set[Partition]:
    """Collect the distinct partition values of ``df``: one tuple per partition, regardless of row count."""
    return set(map(tuple, df.select(*columns).distinct().collect()))


def format_partition_path(columns: Sequence[str], values: Partition) -> str:
    """Return the relative path of a partition. Values use Spark's escaping, which prevents path traversal."""
    escaped = (
        _ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", _format_partition_value(value)
        )
        for value in values
    )
    return "/".join(
        f"{column}={value or NULL_PARTITION_VALUE}"
        for column, value in zip(columns, escaped, strict=True)
    )


def parse_partition_path(path: str) -> Partition:
    """Parse a path produced by ``format_partition_path`` into its partition values, as strings."""
    values = (segment.partition("=")[2] for segment in path.split("/"))
    return tuple(
        None if value == NULL_PARTITION_VALUE else unquote(value) for value in values
    )


def build_partition_filter(
    columns: Sequence[str], partitions: Iterable[Partition]
) -> Column:
    """Build a predicate that selects rows in ``partitions``. Spark evaluates it by partition pruning alone."""
    escaped = (
        [
            _format_partition_value(value).replace("%", "%25").replace("/", "%2F")
            for value in values
        ]
        for values in partitions
    )
    literals = sorted({sql_literal("/".join(values)) for values in escaped})
    if not literals or not columns:
        return F.lit(bool(literals))
    column_exprs = (
        f"replace(replace(coalesce(string({quoted(name)}), ''), '%', '%25'), '/', '%2F')"
        for name in columns
    )
    return F.expr(
        f"concat_ws('/', {', '.join(column_exprs)}) IN ({', '.join(literals)})"
    )


def _format_partition_value(value: object) -> str:
    """Format a partition value the way Spark does. Null and the empty string map to the same directory."""
    if type(value) not in (int, str, date, type(None)):
        raise ValueError(
            f"Partitions must be whole numbers, dates or text, not {value!r}"
        )
    return "" if value is None else str(value)
