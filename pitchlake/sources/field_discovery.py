"""Schema inference for JSON fields that are missing from the declared schema."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pitchlake.runtime import checkpoint

# Path to a nested value as a tuple of field names, with None for array elements.
Path = tuple[str | None, ...]


def infer_json_schema_agg(content: Column) -> Column:
    """Return an aggregate expression that infers the merged variant schema of the JSON strings in ``content``."""
    return F.schema_of_variant_agg(F.try_parse_json(content))


class SchemaDiscovery:
    """Infer the record ``schema`` of valid JSON ``files`` and collect the paths of type mismatches in ``mistyped``.

    The schema is ``known_schema`` followed by any new fields. A new field that is always null or empty is omitted
    until its type can be inferred, and one with mixed scalar types becomes a string. Where objects or arrays are
    mixed with other types, the variant schema ``shape`` omits their nested fields, so that path is rescanned.
    """

    def __init__(self, files: DataFrame, shape: str, known_schema: StructType):
        self.mistyped: list[Path] = []
        records = _elements(files.selectExpr("try_parse_json(content) AS value"))
        self.schema: StructType = self._storable(
            _parse_variant_schema(shape).elementType, known_schema, records, ()
        )

    def _storable(
        self, inferred: DataType, known: DataType | None, values: DataFrame, path: Path
    ) -> DataType | None:
        if isinstance(inferred, NullType) or isinstance(known, StringType):
            return known
        if isinstance(inferred, VariantType):
            return self._unmixed(known, values, path)
        if isinstance(inferred, StructType) and isinstance(known, StructType | None):
            return (
                self._with_members(inferred, known or StructType(), values, path)
                or None
            )
        if isinstance(inferred, ArrayType) and isinstance(known, ArrayType | None):
            element_values = (
                values
                if "variant" not in inferred.simpleString()
                else _elements(values)
            )
            element_type = self._storable(
                inferred.elementType,
                known and known.elementType,
                element_values,
                (*path, None),
            )
            return element_type and ArrayType(element_type)
        if isinstance(inferred, NumericType):
            # Whole numbers have no decimal point in JSON, so widen new non-ID fields in case later values are fractional.
            is_id = known is None and re.search(
                r"(^|_)id$", next(filter(None, reversed(path)), "")
            )
            inferred = (
                inferred
                if inferred == LongType() and (is_id or known == inferred)
                else DoubleType()
            )
        if known not in (None, inferred):
            self.mistyped.append(path)
        return known or inferred

    def _with_members(
        self, inferred: StructType, known: StructType, values: DataFrame, path: Path
    ) -> StructType:
        fields = {field.name.lower(): field for field in known}
        for field in inferred:
            existing = fields.get(field.name.lower())
            field_values = (
                values
                if "variant" not in field.simpleString()
                else _select_variant_field(values, field.name)
            )
            if data_type := self._storable(
                field.dataType,
                existing and existing.dataType,
                field_values,
                (*path, field.name),
            ):
                fields[field.name.lower()] = StructField(
                    (existing or field).name, data_type
                )
        return StructType(list(fields.values()))

    def _unmixed(
        self, known: DataType | None, values: DataFrame, path: Path
    ) -> DataType | None:
        """Resolve mixed-type values to a struct, else an array, else a string, unless ``known`` dictates the type."""
        for container_type, type_prefix in (
            (StructType, "OBJECT"),
            (ArrayType, "ARRAY"),
        ):
            if isinstance(known, container_type | None):
                matching_values = checkpoint(
                    values.filter(F.schema_of_variant("value").startswith(type_prefix))
                )
                inferred = _parse_variant_schema(
                    matching_values.agg(F.schema_of_variant_agg("value")).first()[0]
                )
                if isinstance(inferred, container_type) and (
                    resolved := self._storable(inferred, known, matching_values, path)
                ):
                    known = resolved
        if known:
            self.mistyped.append(path)
        return known or StringType()


def _parse_variant_schema(shape: str) -> DataType:
    return DataType.fromDDL(
        re.sub(
            r"`[^`]*`|OBJECT<",
            lambda match: match[0] if match[0][0] == "`" else "STRUCT<",
            shape,
        )
    )


def _elements(values: DataFrame) -> DataFrame:
    return values.selectExpr("explode(try_cast(value AS array<variant>)) AS value")


def _select_variant_field(values: DataFrame, name: str) -> DataFrame:
    return values.select(
        F.col("value").try_cast("map<string, variant>")[name].alias("value")
    )
