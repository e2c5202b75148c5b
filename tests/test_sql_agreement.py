"""Compare queries that have a SQL definition against DuckDB, and test the rest on edge-case input."""

import numpy as np
import pyarrow as pa
import pytest

from pitchlake.cli import REPORTS
from pitchlake.limits import MAX_BROADCAST_BYTES, MAX_GRAPH_NODES, MAX_GROUP_ROWS
from pitchlake.sql_definitions import LIBRARY_SQL_DIRS, load_sql_definitions
from tests.comparison import assert_same_rows, run_sql

SQL_STATEMENTS = load_sql_definitions(*LIBRARY_SQL_DIRS)

# Queries that switch plans for large groups, each with a threshold that some but not all groups in odd_data exceed.
SIZE_DEPENDENT_QUERIES = {
    "action_feature_store": (MAX_GROUP_ROWS, 90),
    "event_feed_latency": (MAX_GROUP_ROWS, 90),
    "event_sequence_audit": (MAX_GROUP_ROWS, 90),
    "game_state_splits": (MAX_GROUP_ROWS, 90),
    "gap_vector_index": (MAX_GROUP_ROWS, 4),
    "goal_assists": (MAX_GROUP_ROWS, 4),
    "passing_network_triangles": (MAX_GRAPH_NODES, 3),
    "player_team_history": (MAX_GROUP_ROWS, 2),
    "possession_pass_motifs": (MAX_GROUP_ROWS, 3),
    "possession_sequences": (MAX_GROUP_ROWS, 20),
    "related_event_chains": (MAX_GROUP_ROWS, 90),
    "related_event_links": (MAX_GROUP_ROWS, 90),
    "silver_360_frames": (MAX_GROUP_ROWS, 90),
    "silver_base_events": (MAX_GROUP_ROWS, 90),
    "silver_upsert_corrections": (MAX_BROADCAST_BYTES, 0),
    "team_rolling_form": (MAX_GROUP_ROWS, 2),
    "team_shot_profile": (MAX_GROUP_ROWS, 5),
}

# Unique key columns of the queries that have no SQL equivalent. Their values are tested in other modules.
KEYS_WITHOUT_SQL = {
    "approx_distinct_players": ["level", "competition_id", "season_id"],
    "approx_move_distance_quantiles": ["team_id", "event_type"],
    "expected_goals_calibration": ["is_holdout", "band_start"],
    "expected_goals_model": ["match_id", "event_id"],
    "frame_space_control": ["match_id", "event_id"],
    "frame_team_shape": ["match_id", "event_id", "side"],
    "pass_completion_model": ["match_id", "event_id"],
    "passing_above_expectation": ["player_id"],
    "passing_network_communities": [
        "competition_id",
        "season_id",
        "team_id",
        "player_id",
    ],
    "passing_network_pagerank": ["competition_id", "season_id", "team_id", "player_id"],
    "passing_network_path_centrality": ["match_id", "team_id", "player_id"],
    "player_role_clusters": ["player_id"],
    "scoring_chance_model": ["match_id", "event_id"],
    "similar_players": ["player_id", "similarity_rank"],
}

MULTI_STEP_WRITE_QUERIES = (
    "gold_refresh",
    "gold_player_refresh",
    "silver_corrections_to_gold",
    "match_dimension_upsert",
)


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        REPORTS[name](spark, data_dir).toArrow(),
        run_sql(SQL_STATEMENTS[name], data_dir),
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_group_plan_matches_reference_sql(spark, configure, odd_data, name):
    limit, threshold = SIZE_DEPENDENT_QUERIES[name]
    configure(limit.setting, threshold)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    expected = run_sql(SQL_STATEMENTS[name], odd_data)
    assert len(expected) > 0
    assert_same_rows(REPORTS[name](spark, odd_data).toArrow(), expected)


@pytest.mark.parametrize("name", KEYS_WITHOUT_SQL)
def test_edge_case_input_returns_unique_keys_and_finite_values(spark, odd_data, name):
    result = REPORTS[name](spark, odd_data).toArrow()
    assert 0 < len(result) == len(result.group_by(KEYS_WITHOUT_SQL[name]).aggregate([]))
    assert all(
        np.isfinite(column).all()
        for column in result.columns
        if pa.types.is_floating(column.type)
    )


@pytest.mark.parametrize(
    "name", [*KEYS_WITHOUT_SQL, *MULTI_STEP_WRITE_QUERIES, "expected_threat_actions"]
)
def test_empty_input_returns_no_detail_rows(spark, empty_data, name):
    grand_total_rows = 1 if name == "approx_distinct_players" else 0
    assert len(REPORTS[name](spark, empty_data).collect()) == grand_total_rows
