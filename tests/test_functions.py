"""Boundary-value tests for the column expression helpers."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from pitchlake.functions import pitch, text
from tests.builders import table


def evaluate_column(spark, ddl, inputs, column):
    df = table(
        spark,
        ddl,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
    )
    return dict(
        zip(inputs, (row[0] for row in df.select(column).collect()), strict=True)
    )


def test_parse_iso_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2023-1-5",
        "05/01/2023",
        "2023-01-05 ",
        "2023-01-05\n",
        "2023-01-05T10",
        "2023",
        None,
    ]
    expected = {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert (
        evaluate_column(spark, "day string", expected, text.parse_iso_date("day"))
        == expected
    )


def test_parse_clock_seconds_accepts_up_to_three_minute_digits(spark):
    expected = {
        "0:00": 0,
        "07:05": 425,
        "101:30": 6090,
        **dict.fromkeys(["1000:00", "12:60", "1:5", "-1:00", ""]),
    }
    assert (
        evaluate_column(
            spark, "clock string", expected, text.parse_clock_seconds("clock")
        )
        == expected
    )


def test_parse_int_accepts_only_integers_and_digit_strings(spark):
    invalid = ["2.5", '"two"', '" 2"', '""', "true", "[2]", "null", "2147483648"]
    expected = {
        "2": 2,
        '"3"': 3,
        "-1": -1,
        "2147483647": 2147483647,
        **dict.fromkeys(invalid),
    }
    scores_df = table(spark, "json string", [(json,) for json in expected]).selectExpr(
        "*", "parse_json(json) AS score"
    )
    assert dict(scores_df.select("json", text.parse_int("score")).collect()) == expected


def test_json_record_count_requires_exactly_one_array_of_objects(spark):
    # The malformed inputs are synthetic test data.
    malformed = [
        *(
            "",
            " ",
            "null",
            "7",
            "<html></html>",
            '{"a": 1}',
            "[1]",
            "[null]",
            '[""]',
            "[{}, 1]",
            "[[{}]]",
        ),
        *(
            "[",
            '[{"a": 1}',
            '[{"a": 1},]',
            "[{}] x",
            "[{}] [{}]",
            "[{}], [{}]",
            '[{}], "a": 1',
            "[{}]]",
        ),
        *("[{'a': 1}]", '[{"a": NaN}]', '[{"a": 01}]', '[{"a": "\\x"}]', "[{a: 1}]"),
    ]
    expected = {
        "[]": 0,
        ' [\n{"a": [1, {"b": "]"}]},\n{}\n]\n': 2,
        **dict.fromkeys(malformed),
    }
    assert (
        evaluate_column(
            spark, "content string", expected, text.json_record_count("content")
        )
        == expected
    )


def test_sql_quoting_round_trips_special_characters(spark):
    special_chars = "a`b'c\\d.e f"
    row = (
        spark.range(1)
        .selectExpr(
            f"{text.sql_literal(special_chars)} AS {text.quoted(special_chars)}"
        )
        .first()
    )
    assert row.asDict() == {special_chars: special_chars}


def test_enters_final_third_uses_three_valued_logic(spark):
    expected = {
        (79.9, 80): True,
        (80, 90): False,
        (10, 79.9): False,
        (None, 90): None,
        (None, 70): False,
    }
    assert (
        evaluate_column(
            spark, "a double, b double", expected, pitch.enters_final_third("a", "b")
        )
        == expected
    )


def test_penalty_box_bounds_are_inclusive(spark):
    expected = {
        (102, 18): True,
        (125, 62): True,
        (101.9, 40): False,
        (110, None): None,
        (None, 62.1): False,
    }
    assert (
        evaluate_column(
            spark, "x double, y double", expected, pitch.in_penalty_box("x", "y")
        )
        == expected
    )


def test_out_of_bounds_points_are_clamped_to_nearest_cell(spark):
    expected = {
        (-5, -5): 0,
        (19.9, 20): 1,
        (20, 0): 4,
        (120, 80): 23,
        (125, 85): 23,
        (None, 1): None,
    }
    assert (
        evaluate_column(
            spark, "x double, y double", expected, pitch.ZONES.cell("x", "y")
        )
        == expected
    )


def test_goal_angle_on_goal_line_is_zero_outside_posts_and_pi_between_them(spark):
    expected = {
        (116, 40): math.pi / 2,
        (124, 40): math.pi / 2,
        (120, 40): math.pi,
        (120, 10): 0,
        (120, 36): None,
    }
    assert evaluate_column(
        spark, "x double, y double", expected, pitch.goal_angle("x", "y")
    ) == pytest.approx(expected)


def test_planar_distance_accepts_column_names_columns_and_literals(spark):
    expected = {(3, 4): 5, (None, 4): None}
    assert (
        evaluate_column(
            spark,
            "x double, y double",
            expected,
            pitch.planar_distance("x", F.col("y"), 0, 0),
        )
        == expected
    )
