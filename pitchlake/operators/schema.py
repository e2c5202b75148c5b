"""Schema evolution for nested schemas as a feed gains fields."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


class SchemaMergeResult(NamedTuple):
    """A merged ``schema`` and the paths of fields with conflicting types."""

    schema: StructType
    conflicts: list[str]


def as_nullable(data_type: DataType) -> DataType:
    """Return the type made nullable at every level, as it is when read back from Parquet."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, as_nullable(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(as_nullable(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(as_nullable(data_type.keyType), as_nullable(data_type.valueType))
    return data_type


def merge_schemas(existing: StructType, incoming: StructType) -> SchemaMergeResult:
    """Append the new fields of ``incoming`` to ``existing``, recursing into structs and arrays.

    On a type conflict, the type in ``existing`` takes precedence.
    """
    conflicts = []

    def merge_types(
        existing_type: DataType, incoming_type: DataType, path: str
    ) -> DataType:
        if isinstance(existing_type, StructType) and isinstance(
            incoming_type, StructType
        ):
            fields = {}
            for field in [*existing_type, *incoming_type]:
                existing_field = fields.setdefault(field.name.lower(), field)
                merged_type = merge_types(
                    existing_field.dataType,
                    field.dataType,
                    f"{path}.{existing_field.name}",
                )
                fields[field.name.lower()] = StructField(
                    existing_field.name, merged_type
                )
            return StructType(list(fields.values()))
        if isinstance(existing_type, ArrayType) and isinstance(
            incoming_type, ArrayType
        ):
            return ArrayType(
                merge_types(
                    existing_type.elementType, incoming_type.elementType, f"{path}[]"
                )
            )
        if existing_type != incoming_type:
            conflicts.append(path[1:])
        return existing_type

    return SchemaMergeResult(
        merge_types(as_nullable(existing), as_nullable(incoming), ""), conflicts
    )


def add_missing_fields(df: DataFrame, required_schema: StructType) -> DataFrame:
    """Add any fields of ``required_schema`` missing from ``df`` as typed nulls, preserving extra fields."""
    merged_schema, conflicts = merge_schemas(df.schema, required_schema)
    if not conflicts and merged_schema == as_nullable(df.schema):
        return df
    return df.to(merge_schemas(required_schema, df.schema).schema)
