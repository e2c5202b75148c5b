"""Metadata files that record a table's schema and partition layout alongside its data.

They let readers skip schema merging across Parquet footers and keep an empty table readable. Each schema change
adds a new versioned file, so the directory also holds the table's schema history.
"""

import json
from dataclasses import asdict, dataclass

from pyspark.sql.types import StructType

from pitchlake.sources.filesystem import HadoopDirectory
from pitchlake.sources.layout import PartitionLayout

DEFINITIONS_DIR = "_schema"


@dataclass(frozen=True)
class TableDefinition:
    """A table's full schema, including partition columns, and its partition layout."""

    schema: StructType
    layout: PartitionLayout


def read_definition(table_dir: HadoopDirectory) -> TableDefinition | None:
    """Return the latest definition of the table in ``table_dir``, or ``None`` if there is none."""
    definition_files = _list_definition_files(table_dir)
    if not definition_files:
        return None
    metadata = json.loads(
        table_dir.read_text(f"{DEFINITIONS_DIR}/{definition_files[-1]}")
    )
    return TableDefinition(
        StructType.fromJson(metadata["schema"]), PartitionLayout(**metadata["layout"])
    )


def write_definition(table_dir: HadoopDirectory, definition: TableDefinition) -> None:
    """Write ``definition`` as the latest version. Raise ``FileExistsError`` if the directory is non-empty and not a table."""
    if table_dir.any_name() and not table_dir.has(DEFINITIONS_DIR):
        raise FileExistsError(
            f"{table_dir.uri} already holds files that are not a table of this library"
        )
    metadata_json = json.dumps(
        {"layout": asdict(definition.layout), "schema": definition.schema.jsonValue()}
    )
    table_dir.create_text(
        f"{DEFINITIONS_DIR}/{len(_list_definition_files(table_dir)) + 1:06d}.json",
        metadata_json,
    )


def _list_definition_files(table_dir: HadoopDirectory) -> list[str]:
    return [name for name in table_dir.names(DEFINITIONS_DIR) if name.endswith(".json")]
