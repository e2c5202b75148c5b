"""The warehouse directory that holds every job's output tables."""

import re
from dataclasses import replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pitchlake.functions.text import quoted
from pitchlake.runtime import make_scratch_path
from pitchlake.sources.catalog import create_namespace
from pitchlake.sources.filesystem import HadoopDirectory
from pitchlake.sources.layout import BY_COMPETITION, PartitionLayout
from pitchlake.sources.table import Table


class Warehouse:
    """A collection of tables, each stored in a subdirectory of ``root``.

    If ``namespace`` is set, it is created if needed and the tables can also be queried in SQL as
    ``<namespace>.<table>``. A correction rewrites the whole block of match IDs that contains it;
    ``matches_per_block`` sets the number of IDs per block for all tables created in this warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = None,
        matches_per_block: int | None = None,
    ):
        self.spark = spark
        self.namespace = namespace
        self.matches_per_block = matches_per_block
        self.root = HadoopDirectory(spark, root).uri
        if namespace:
            create_namespace(spark, namespace, self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, namespace: str | None = None) -> Self:
        """Create an empty warehouse in the session's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "warehouse"), namespace)

    def table(self, name: str, layout: PartitionLayout = BY_COMPETITION) -> Table:
        """Return the named table. If it does not exist yet, the first write creates it with ``layout``."""
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"A table name must be a single word, not {name!r}")
        catalog_name = f"{quoted(self.namespace)}.{name}" if self.namespace else None
        layout = replace(
            layout, ids_per_block=self.matches_per_block or layout.ids_per_block
        )
        return Table(self.spark, f"{self.root}/{name}", layout, catalog_name)

    def read(self, name: str) -> DataFrame:
        """Read all rows of the named table."""
        return self.table(name).read()
