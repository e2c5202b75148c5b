"""Count JSON fields at any nesting depth without leaving the JVM."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlake.operators.keyed import union_by_name
from pitchlake.runtime import checkpoint

_JSON_TYPE_SQL = """CASE left(shape, 3)
    WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' WHEN 'STR' THEN 'string'
    WHEN 'BOO' THEN 'boolean' WHEN 'VOI' THEN 'null' ELSE 'number' END"""


def count_fields(
    df: DataFrame, keys: Sequence[str], levels_per_pass: int = 7
) -> DataFrame:
    """Count each ``path`` and ``json_type`` in the variant column ``value``, per ``keys``, as ``found``.

    Paths use ``.name`` for object fields and ``[]`` for array elements. Counts are partial, so a path can have several
    rows. Each pass explodes ``levels_per_pass`` levels in one pipeline, and passes repeat until no nested values remain.
    """
    counts = []
    df = df.selectExpr(*keys, "'' AS path", "value")
    levels = range(1, levels_per_pass + 1)
    while True:
        leaves = _explode_to_leaves(df, keys, levels)
        leaf_counts = checkpoint(leaves.groupBy(leaves.drop("value").columns).count())
        counts.append(_add_ancestor_paths(leaf_counts, keys, levels))
        is_nested = f"is_first_{levels[-1]} IS NOT NULL AND {_JSON_TYPE_SQL} IN ('object', 'array')"
        if leaf_counts.filter(is_nested).isEmpty():
            return union_by_name(*counts)
        df = checkpoint(
            leaves.filter(is_nested).selectExpr(
                *keys, f"{_build_path_sql(levels[-1])} AS path", "value"
            )
        )


def _explode_to_leaves(df: DataFrame, keys: Sequence[str], levels: range) -> DataFrame:
    """Return one row per innermost ``value``, with the field name and a first-entry flag for each level."""
    exploded = df.withColumnRenamed("value", "value_0")
    for level in levels:
        entries = df.sparkSession.tvf.variant_explode_outer(
            F.col(f"value_{level - 1}").outer()
        )
        exploded = exploded.lateralJoin(
            entries.selectExpr(
                *(f"{name} AS {name}_{level}" for name in ("pos", "key", "value"))
            )
        )
    leaf_sql = f"coalesce({', '.join(f'value_{level}' for level in reversed(levels))})"
    path_columns = (
        column
        for level in levels
        for column in (f"key_{level}", f"pos_{level} = 0 AS is_first_{level}")
    )
    return exploded.selectExpr(
        *keys,
        "path",
        *path_columns,
        f"{leaf_sql} AS value",
        f"schema_of_variant({leaf_sql}) AS shape",
    )


def _add_ancestor_paths(
    leaf_counts: DataFrame, keys: Sequence[str], levels: range
) -> DataFrame:
    """Count each object or array once, via its first leaf, and infer its type from whether its child has a key."""

    def build_level_sql(level: int) -> str:
        first_leaf_conditions = [
            f"is_first_{inner} IS NOT FALSE" for inner in levels if inner > level
        ]
        is_counted = " AND ".join(
            [f"is_first_{level} IS NOT NULL", *first_leaf_conditions]
        )
        type_sql = (
            f"nvl2(is_first_{level + 1}, nvl2(key_{level + 1}, 'object', 'array'), leaf)"
            if first_leaf_conditions
            else "leaf"
        )
        return f"{_build_path_sql(level)}, {type_sql}, {is_counted}"

    stack_sql = f"stack({len(levels)}, {', '.join(map(build_level_sql, levels))}) AS (path, json_type, is_counted)"
    path_counts = leaf_counts.selectExpr("*", f"{_JSON_TYPE_SQL} AS leaf").selectExpr(
        *keys, stack_sql, "count AS found"
    )
    return path_counts.filter("is_counted").drop("is_counted")


def _build_path_sql(level: int) -> str:
    return " || ".join(
        [
            "path",
            *(f"coalesce('.' || key_{outer}, '[]')" for outer in range(1, level + 1)),
        ]
    )
