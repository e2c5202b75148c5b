"""Evaluate models on holdout matches and check nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from pitchlake.analytics.facts import read_facts
from pitchlake.models import chances, evaluation, profiles, queries
from pitchlake.models.logistic import LogisticModel
from pitchlake.operators.neighbour_descent import approximate_neighbours
from pitchlake.operators.neighbours import nearest_neighbours
from pitchlake.runtime import checkpoint
from tests.builders import make_event, facts, make_goal, table, values


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


@pytest.mark.parametrize(
    ("query", "label", "probability", "most_loss"),
    [
        (queries.expected_goals_model, "is_goal", "goal_probability", 0.94),
        (queries.pass_completion_model, "is_complete", "completion_probability", 0.94),
        (queries.scoring_chance_model, "leads_to_goal", "scoring_probability", 0.985),
    ],
)
def test_model_beats_base_rate_on_holdout_matches(
    spark, large_data, query, label, probability, most_loss
):
    scored_pdf = query(spark, large_data).toArrow().to_pandas()
    assert scored_pdf[probability].between(0, 1, inclusive="neither").all()
    assert not scored_pdf.duplicated(["match_id", "event_id"]).any()
    assert scored_pdf.is_holdout.equals(scored_pdf.match_id.astype(int) % 5 == 0)

    labelled_pdf = scored_pdf.dropna(subset=label).astype({label: bool})
    holdout_pdf = labelled_pdf[labelled_pdf.is_holdout]
    base_rate = labelled_pdf[~labelled_pdf.is_holdout][label].mean()
    assert log_loss(
        holdout_pdf[label], holdout_pdf[probability]
    ) <= most_loss * log_loss(holdout_pdf[label], base_rate)


def test_expected_goals_has_no_leakage_from_holdout_or_post_shot_fields(spark):
    def predict_by_event_id(holdout_outcome, xg):
        saved_payload = {
            "outcome": {"name": "Saved"},
            "xg": xg,
            "end_location": [120, 40 * xg],
        }
        shots = [
            *(make_goal(x, xg, location=[x, 40]) for x in (100, 112, 116)),
            *(
                make_event(x, "Shot", saved_payload, location=[x, 40])
                for x in (80, 90, 95, 114)
            ),
            make_event(
                1,
                "Shot",
                {"outcome": {"name": holdout_outcome}},
                match_id=5,
                location=[120, 36],
            ),
            make_event(2, "Shot", location=[118, 40]),
            make_goal(3, location=[300, 40]),
        ]
        return dict(
            values(
                chances.predict_expected_goals(facts(spark, *shots, *shots)),
                "event_id",
                "goal_probability",
            )
        )

    probabilities = predict_by_event_id("Goal", 0.9)
    assert predict_by_event_id("Saved", 0.1) == pytest.approx(probabilities)
    assert probabilities["e80"] < probabilities["e100"] < probabilities["e2"]
    assert "e3" not in probabilities


def test_logistic_regression_recovers_known_odds(spark):
    outcomes = (
        [(0, True)] * 200
        + [(0, False)] * 800
        + [(1, True)] * 800
        + [(1, False)] * 200
        + [(1, None)] * 500
    )
    model = LogisticModel.fit(
        table(spark, "a int, won boolean", outcomes), "won", {"a": "a", "constant": "1"}
    )
    assert model.weights["a"] == pytest.approx(math.log(16), rel=0.03)


def test_single_class_labels_predict_smoothed_base_rate(spark):
    df = table(spark, "a int, won boolean", [(0, False), (1, False)])
    assert df.select(LogisticModel.fit(df, "won", {"a": "a"}).probability()).first()[
        0
    ] == pytest.approx(0.25)


@pytest.fixture
def scored(spark):
    rows = [
        (1, True, True, 0.5),
        (1, True, True, 0.5),
        (None, True, False, 0.5),
        (2, False, False, 0.2),
    ]
    return table(
        spark,
        "player_id int, is_holdout boolean, won boolean, p double",
        [*rows, (2, False, None, 0.9)],
    )


def test_calibration_reports_predicted_and_observed_rates(scored):
    expected = [
        (False, 0, 1, 0.2, 0, -math.log(0.8)),
        (True, 0.5, 3, 0.5, 2 / 3, math.log(2)),
    ]
    assert values(evaluation.compute_calibration(scored, "won", "p", bands=2)) == list(
        map(pytest.approx, expected)
    )


def test_compares_actual_to_expected_successes_per_player(scored):
    expected = [(1, 2, 2, 1, 1, math.sqrt(2)), (2, 1, 0, 0.2, -0.2, -0.5)]
    assert values(evaluation.compare_actual_to_expected(scored, "won", "p")) == list(
        map(pytest.approx, expected)
    )


def compute_pairwise_distances(vectors):
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


@pytest.mark.parametrize(("size", "tile"), [(1, 50), (4, 50), (600, 4096), (600, 40)])
def test_nearest_neighbours_are_exact_with_duplicate_points(spark, size, tile):
    vectors = np.random.default_rng(1).random((size, 4))
    vectors[: size // 3] = 0.5
    points_df = table(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    actual = values(
        nearest_neighbours(points_df, 5, tile=tile),
        "id",
        "rank",
        "neighbour",
        "distance",
    )

    distances = compute_pairwise_distances(vectors)
    k = min(5, size - 1)
    assert [row[:2] for row in actual] == [
        (point, rank) for point in range(size) for rank in range(1, k + 1)
    ]
    assert len({(point, neighbour) for point, _, neighbour, _ in actual}) == len(actual)
    assert [row[3] for row in actual] == pytest.approx(
        [distances[point, neighbour] for point, _, neighbour, _ in actual]
    )
    assert [row[3] for row in actual] == pytest.approx(
        np.sort(distances)[:, :k].ravel().tolist()
    )


@pytest.fixture(scope="module")
def players(spark, large_data):
    profiles_df = checkpoint(
        profiles.build_zone_profiles(read_facts(spark, large_data))
    )
    return profiles_df, np.array(
        [profile for _, profile in values(profiles_df, "player_id", "profile")]
    )


def test_zone_profile_is_share_of_located_events_per_zone(spark):
    locations = [[0, 0], [0, 0], [125, 85], [25, 45], [300, 0], None]
    events = [
        make_event(index, location=location) for index, location in enumerate(locations)
    ]
    profiles_df = profiles.build_zone_profiles(
        facts(spark, *events, *events, make_event(9, player=2)), min_events=4
    )
    assert values(
        profiles_df, "player_id", "event_count", "profile[0]", "profile[6]"
    ) == [(1, 4, 0.5, 0.25)]


@pytest.mark.parametrize("size", [0, 1, 4, 3000])
def test_approximate_neighbours_have_high_recall_with_duplicate_points(spark, size):
    vectors = np.random.default_rng(2).random((size, 8))
    vectors[: size // 3] = 0.5
    points_df = table(
        spark, "id bigint, vector array<double>", enumerate(vectors.tolist())
    )
    actual = values(
        approximate_neighbours(points_df, 5), "id", "rank", "neighbour", "distance"
    )

    distances = compute_pairwise_distances(vectors)
    k = min(5, size - 1)
    assert [row[:2] for row in actual] == [
        (point, rank) for point in range(size) for rank in range(1, k + 1)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [distances[point, neighbour] for point, _, neighbour, _ in actual]
    )
    sorted_distances = np.sort(distances)
    assert sum(
        distance <= sorted_distances[point, k - 1] + 1e-12
        for point, _, _, distance in actual
    ) >= 0.95 * len(actual)


def test_similar_players_have_high_top_five_recall(players):
    profiles_df, vectors = players
    actual_distances = np.array(
        values(profiles.similar_players(profiles_df), "player_id", "distance")
    )[:, 1].reshape(-1, 5)
    fifth_nearest = np.sort(compute_pairwise_distances(vectors))[:, [4]]
    assert np.mean(actual_distances <= fifth_nearest + 1e-12) >= 0.95


def test_role_clusters_explain_profile_variance(players):
    profiles_df, vectors = players
    _, roles, distances = np.array(
        values(
            profiles.cluster_player_roles(profiles_df),
            "player_id",
            "role_id",
            "centre_distance",
        )
    ).T
    assert set(roles) == set(range(6))
    centroids = np.array([vectors[roles == role].mean(axis=0) for role in roles])
    assert distances == pytest.approx(np.linalg.norm(vectors - centroids, axis=1))
    assert np.sum(distances**2) <= 0.6 * np.sum((vectors - vectors.mean(axis=0)) ** 2)


@pytest.mark.parametrize("distinct", [1, 2, 6, 7])
def test_identical_profiles_share_role_with_few_distinct_profiles(spark, distinct):
    one_hot_profiles = [
        (player, 30, np.eye(24)[player % distinct].tolist()) for player in range(42)
    ]
    roles_df = profiles.cluster_player_roles(
        table(
            spark,
            "player_id int, event_count int, profile array<double>",
            one_hot_profiles,
        )
    )
    profile_role_pairs = set(values(roles_df, f"player_id % {distinct}", "role_id"))
    assert len(profile_role_pairs) == distinct
    assert {role for _, role in profile_role_pairs} == set(range(min(distinct, 6)))
