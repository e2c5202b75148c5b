"""Cleaning transforms for any nested table. They select columns by name and type, and never drop rows."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructType

from pitchlake.functions.pitch import BOUNDS, Bounds
from pitchlake.functions.text import quoted

INSERTED_AT = "_silver_inserted_at"
UPDATED_AT = "_silver_updated_at"


def _iter_leaf_paths(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten nested structs into top-level columns, so ``a.b.c`` becomes ``a_b_c``. Arrays are left unchanged.

    Raises ``ValueError`` if two fields flatten to the same column name.
    """
    paths = {}
    for path in _iter_leaf_paths(df.schema):
        name = "_".join(path).lower()
        if name in paths:
            raise ValueError(
                f"{'.'.join(paths[name])} and {'.'.join(path)} both flatten to {name}"
            )
        paths[name] = path
    return df.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted('_'.join(path))}"
            for path in paths.values()
        )
    )


def split_end_locations(df: DataFrame) -> DataFrame:
    """Add ``<prefix>end_x``, ``<prefix>end_y`` and ``<prefix>end_z`` after each ``<prefix>end_location`` array.

    A missing height means the ball is on the ground, so z defaults to 0 and is never null.
    """
    axis_templates = {
        "x": "get({}, 0)",
        "y": "get({}, 1)",
        "z": "coalesce(get({}, 2), 0D)",
    }
    columns = []
    for field in df.schema:
        quoted_name = quoted(field.name)
        columns.append(quoted_name)
        if field.name.endswith("end_location") and isinstance(
            field.dataType, ArrayType
        ):
            prefix = field.name.removesuffix("location")
            columns += [
                f"{template.format(quoted_name)} AS {quoted(prefix + axis)}"
                for axis, template in axis_templates.items()
            ]
    return df.selectExpr(*columns) if len(columns) > len(df.schema) else df


def null_out_of_bounds(df: DataFrame, bounds: Bounds = BOUNDS) -> DataFrame:
    """Null out-of-bounds values (sensor errors) in numeric ``*_x`` and ``*_y`` columns, each axis independently."""
    cleaners = {"_x": bounds.clean_x, "_y": bounds.clean_y}
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {
            name: F.expr(cleaners[name[-2:]](quoted(name)))
            for name in numeric_cols
            if name[-2:] in cleaners
        }
    )


def fill_null_booleans(df: DataFrame) -> DataFrame:
    """Fill null booleans with false, since the feed only includes a flag when it is true."""
    return df.fillna(False)


def clean_records(df: DataFrame, bounds: Bounds = BOUNDS) -> DataFrame:
    """Flatten structs, split end locations, null out-of-bounds coordinates and fill null booleans, in that order."""
    return fill_null_booleans(
        null_out_of_bounds(split_end_locations(flatten_structs(df)), bounds)
    )


def add_audit_columns(df: DataFrame, source: str, loaded_at: datetime) -> DataFrame:
    """Add load timestamps and the source pipeline, and move ``_*`` columns to the end, preserving their order."""
    timestamp = F.lit(loaded_at)
    audited_df = df.withColumns(
        {
            INSERTED_AT: timestamp,
            UPDATED_AT: timestamp,
            "_source_pipeline": F.lit(source),
        }
    )
    ordered_cols = sorted(audited_df.columns, key=lambda name: name.startswith("_"))
    return (
        audited_df
        if ordered_cols == audited_df.columns
        else audited_df.selectExpr(*map(quoted, ordered_cols))
    )


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the ``_*`` metadata columns, such as lineage and load timestamps."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))
