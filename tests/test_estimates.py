"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from pathlib import Path

import pytest

from pitchlake.analytics import queries
from pitchlake.sql_definitions import load_sql_definitions
from tests.comparison import run_sql

EXACT_SQL = load_sql_definitions(Path(queries.__file__).parent / "sql" / "exact")


@pytest.fixture(params=["large_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, *key_columns):
    rows_by_key = {
        tuple(row.pop(name) for name in key_columns): row for row in table.to_pylist()
    }
    assert len(rows_by_key) == len(table)
    return rows_by_key


def test_approx_distinct_player_and_match_counts_are_within_tolerance(spark, data_dir):
    key_columns = ("level", "competition_id", "season_id")
    estimated = index_by_key(
        queries.approx_distinct_players(spark, data_dir).toArrow(), *key_columns
    )
    exact = index_by_key(run_sql(EXACT_SQL["distinct_players"], data_dir), *key_columns)
    assert estimated == {
        group: pytest.approx(row, rel=0.02) for group, row in exact.items()
    }


def test_approx_move_distance_quantiles_are_within_rank_error(spark, data_dir):
    key_columns = ("team_id", "event_type")
    estimated = index_by_key(
        queries.approx_move_distance_quantiles(spark, data_dir).toArrow(), *key_columns
    )
    exact = index_by_key(run_sql(EXACT_SQL["move_distances"], data_dir), *key_columns)
    assert estimated.keys() == exact.keys()
    for group, row in estimated.items():
        distances = exact[group]["distances"]
        assert row["moves"] == len(distances)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(distances)), 1)
            max_rank = min(
                math.ceil((quantile + 0.005) * len(distances)), len(distances)
            )
            assert (
                distances[min_rank - 1] - 1e-9
                <= row[name]
                <= distances[max_rank - 1] + 1e-9
            )
