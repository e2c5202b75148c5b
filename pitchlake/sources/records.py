"""Parse JSON records against a schema, tolerating values with mismatched types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StructType,
    VariantType,
)

from pitchlake.functions.binding import let
from pitchlake.functions.text import STRICT_JSON_OPTIONS, quoted
from pitchlake.sources.field_discovery import Path
from pitchlake.sources.schemas import record


@dataclass(frozen=True)
class RecordReader:
    """Parser for the ``content`` column of valid JSON files.

    ``odd`` lists the field paths with type mismatches. A top-level field containing one is parsed as a variant
    and then cast. Values that cast losslessly, such as ``"12"`` or ``12.0`` to an integer, are kept. All others
    become null and are reported by ``misfits``.
    """

    schema: StructType
    odd: Sequence[Path] = ()

    @property
    def mistyped(self) -> list[str]:
        """The mismatched field paths as strings, such as ``shot.freeze_frame[].teammate``."""
        return [
            "".join("[]" if name is None else f".{name}" for name in path)[1:]
            for path in self.odd
        ]

    def records(self, files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return one row per record, with its file's ``passthrough_columns`` appended."""
        cast_columns = {
            field.name: _cast_variant(F.col(quoted(field.name)), field.dataType)
            for field in self._odd_fields
        }
        return files_df.select(
            F.inline(self._parsed(self.schema)), *passthrough_columns
        ).withColumns(cast_columns)

    def misfits(self, files_df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return one row per record and field where casting lost a value.

        The ``record`` column is JSON with the record's position in the file, the field name and the raw value.
        """
        indexed_df = files_df.select(
            *passthrough_columns,
            F.posexplode(self._parsed(self._odd_fields)).alias("position", "fields"),
        )

        def build_cast_error(name: str, data_type: DataType) -> Column:
            value = F.col("fields")[name]
            details = F.struct(
                "position", F.lit(name).alias("field"), value.alias("value")
            )
            return F.when(_is_lossy_cast(value, data_type), F.to_json(details))

        cast_errors = F.array(
            *(
                build_cast_error(field.name, field.dataType)
                for field in self._odd_fields
            )
        )
        return indexed_df.select(
            *passthrough_columns,
            F.explode(F.array_compact(cast_errors)).alias("record"),
        )

    @property
    def _odd_fields(self) -> StructType:
        return StructType(
            [
                field
                for field in self.schema
                if field.name.lower() in {path[0].lower() for path in self.odd}
            ]
        )

    def _parsed(self, schema: StructType) -> Column:
        read_schema = record(
            schema, dict.fromkeys(self._odd_fields.names, VariantType())
        )
        return F.from_json("content", ArrayType(read_schema), STRICT_JSON_OPTIONS)


def _cast_variant(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):

        def build_struct(field_map: Column) -> Column:
            fields = (
                _cast_variant(field_map[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return F.when(field_map.isNotNull(), F.struct(*fields))

        return let(value.try_cast("map<string, variant>"), build_struct)
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast("array<variant>"),
            lambda element: _cast_variant(element, data_type.elementType),
        )

    text = value.try_cast("string")
    if isinstance(data_type, IntegralType):
        text = F.regexp_extract(text, r"^(-?\d+)(\.0+)?\z", 1)
    elif isinstance(data_type, NumericType):
        text = F.regexp_extract(text, r"^-?\d+(\.\d+)?([eE][-+]?\d+)?\z", 0)
    elif isinstance(data_type, BooleanType):
        text = F.regexp_extract(text, r"^(true|false)\z", 0)
    return text.try_cast(data_type)


def _is_lossy_cast(value: Column, data_type: DataType) -> Column:
    """Return whether ``_cast_variant`` would turn any non-null part of ``value`` into null."""
    if isinstance(data_type, StructType):

        def has_lossy_field(field_map: Column) -> Column:
            lossy_flags = F.array(
                *(
                    _is_lossy_cast(field_map[field.name], field.dataType)
                    for field in data_type
                )
            )
            return field_map.isNull() | F.array_contains(lossy_flags, True)

        is_lossy = let(value.try_cast("map<string, variant>"), has_lossy_field)
    elif isinstance(data_type, ArrayType):
        has_lossy_element = F.exists(
            value.try_cast("array<variant>"),
            lambda element: _is_lossy_cast(element, data_type.elementType),
        )
        is_lossy = F.coalesce(has_lossy_element, F.lit(True))
    else:
        is_lossy = _cast_variant(value, data_type).isNull()
    return value.isNotNull() & ~F.is_variant_null(value) & is_lossy
