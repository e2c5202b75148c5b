"""Tests for the generic cleaning transformations and nested schema evolution."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType, StructType

from pitchlake.functions.pitch import Bounds
from pitchlake.operators import cleaning
from pitchlake.operators.schema import merge_schemas, add_missing_fields
from pitchlake.sources.schemas import TEXT, WHOLE, record
from tests.builders import KICK_OFF, table, values


def struct_strategy(field_types):
    return st.dictionaries(st.sampled_from("abc"), field_types, min_size=1).map(record)


SCHEMAS = struct_strategy(
    st.recursive(
        st.sampled_from([TEXT, WHOLE]),
        lambda inner: struct_strategy(inner) | inner.map(ArrayType),
        max_leaves=6,
    )
)


def test_flatten_recurses_into_structs_but_not_arrays(spark):
    nested_df = spark.sql(
        """SELECT 1 AS first, named_struct('b c', named_struct('d.e', 2), 'f', 3) AS `50_50`,
                  array(named_struct('g', 4)) AS last"""
    )
    flat_row = cleaning.flatten_structs(nested_df).first().asDict(recursive=True)
    assert list(flat_row.items()) == [
        ("first", 1),
        ("50_50_b c_d.e", 2),
        ("50_50_f", 3),
        ("last", [{"g": 4}]),
    ]


def test_flatten_raises_on_column_name_collision(spark):
    with pytest.raises(ValueError, match="both flatten to a_b"):
        cleaning.flatten_structs(
            spark.sql("SELECT named_struct('b', 1) AS a, 2 AS A_b")
        )


def test_end_locations_split_into_adjacent_columns_with_z_defaulting_to_zero(spark):
    points_df = table(
        spark,
        "n int, shot_end_location array<double>, after int",
        [(1, [1, 2, 3], 0), (2, [1], 0)],
    )
    split_df = cleaning.split_end_locations(
        points_df.union(spark.sql("SELECT 3, NULL, 0"))
    )
    assert split_df.columns == [
        "n",
        "shot_end_location",
        "shot_end_x",
        "shot_end_y",
        "shot_end_z",
        "after",
    ]
    assert values(split_df.drop("shot_end_location", "after")) == [
        (1, 1, 2, 3),
        (2, 1, None, 0),
        (3, None, None, 0),
    ]


def test_bounds_are_inclusive_and_each_axis_is_nulled_independently(spark):
    points = [
        (1, -5, 85, 99),
        (2, 125, 85.1, 99),
        (3, -5.1, -5, 99),
        (4, math.nan, 0, 99),
    ]
    cleaned_df = cleaning.null_out_of_bounds(
        table(spark, "n int, p_x double, p_y double, p_z double", points)
    )
    assert values(cleaned_df) == [
        (1, -5, 85, 99),
        (2, 125, None, 99),
        (3, None, -5, 99),
        (4, None, 0, 99),
    ]


def test_clean_records_cleans_flattened_and_split_columns(spark):
    nested_df = spark.sql(
        "SELECT named_struct('end_location', array(11D, 10D), 'flag', boolean(NULL), 'label_x', 'far') AS kick"
    )
    assert cleaning.clean_records(nested_df, Bounds(0, 10, 0, 10)).first().asDict() == {
        "kick_end_location": [11, 10],
        "kick_end_x": None,
        "kick_end_y": 10,
        "kick_end_z": 0,
        "kick_flag": False,
        "kick_label_x": "far",
    }


def test_lineage_and_audit_columns_are_ordered_last(spark):
    audited_df = cleaning.add_audit_columns(
        spark.sql("SELECT 'f' AS _file, 1 AS a"), "some_table", KICK_OFF
    )
    assert audited_df.columns == [
        "a",
        "_file",
        "_silver_inserted_at",
        "_silver_updated_at",
        "_source_pipeline",
    ]
    assert list(audited_df.toArrow().to_pylist()[0].values()) == [
        1,
        "f",
        KICK_OFF,
        KICK_OFF,
        "some_table",
    ]


def test_missing_fields_are_added_as_nulls_including_inside_arrays(spark):
    df = spark.sql("SELECT array(named_struct('a', 1)) AS items, 'kept' AS other")
    evolved_df = add_missing_fields(
        df, StructType.fromDDL("items array<struct<a int, b string>>, flag boolean")
    )
    assert evolved_df.first().asDict(recursive=True) == {
        "items": [{"a": 1, "b": None}],
        "flag": None,
        "other": "kept",
    }


def test_schema_merge_reports_type_conflicts():
    existing = record(a=ArrayType(record(b=WHOLE)))
    incoming = record(A=ArrayType(record(b=TEXT, c=TEXT)))
    assert merge_schemas(existing, incoming) == (
        record(a=ArrayType(record(b=WHOLE, c=TEXT))),
        ["a[].b"],
    )


@settings(deadline=None, derandomize=True)
@given(SCHEMAS, SCHEMAS)
def test_schema_merge_preserves_existing_fields_and_is_idempotent(existing, incoming):
    merged, conflicts = merge_schemas(existing, incoming)
    assert merge_schemas(merged, existing) == (merged, [])
    assert merge_schemas(merged, incoming) == (merged, conflicts)
    assert merged.names[: len(existing)] == existing.names
