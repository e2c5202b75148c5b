"""Tests for tracking frame geometry, using hand-crafted player positions."""

import math

import pytest

from pitchlake.analytics import defence, shots, space
from tests.builders import (
    make_frame_player,
    make_event,
    facts,
    feed,
    make_frame,
    values,
)


def test_proximity_is_measured_from_first_actor_with_valid_location(spark):
    players = [
        make_frame_player(300, 0, actor=True),
        make_frame_player(60, 40, actor=True),
        make_frame_player(63, 44),
        make_frame_player(60, 46, actor=True),
        None,
    ]
    frames_df = feed(
        spark,
        "raw_frames",
        make_frame(1, *players, make_frame_player(60, 41, teammate=True)),
        make_frame(2, make_frame_player(1, 1)),
        make_frame(3),
    )
    assert values(space.opponent_proximity(frames_df)) == [("1", "e1", 60, 40, 2, 5, 1)]


def test_team_shape_excludes_goalkeeper(spark):
    teammates = [
        make_frame_player(x, y, teammate=True)
        for x, y in [(0, 0), (40, 0), (0, 20), (8, 4)]
    ]
    frame = make_frame(
        1,
        *teammates,
        make_frame_player(5, 70, teammate=True, keeper=True),
        make_frame_player(50, 10),
        make_frame_player(70, 30),
        make_frame_player(60, 20),
        make_frame_player(60, 99),
        None
    )
    assert values(
        space.team_shape(feed(spark, "raw_frames", frame, frame, make_frame(2)))
    ) == [
        ("1", "e1", "opponent", 3, 60, 20, 20, 20, 0),
        ("1", "e1", "own", 4, 12, 6, 40, 20, 400),
    ]


def test_space_control_requires_teammate_to_be_strictly_nearest(spark):
    teammate = make_frame_player(10, 40, teammate=True)
    frames = [
        make_frame(
            1, teammate, teammate, make_frame_player(50, 40), make_frame_player(30, 99)
        ),
        make_frame(2, teammate, make_frame_player(10, 40)),
        make_frame(3, teammate),
    ]
    control_df = space.space_control(feed(spark, "raw_frames", *frames, *frames))
    assert values(control_df) == [
        ("1", "e1", 2, 1, pytest.approx(0.25)),
        ("1", "e2", 1, 1, 0),
    ]


def test_shot_cone_includes_defenders_on_boundary(spark):
    keeper = make_frame_player(116, 40, teammate=False) | {"position": {"id": 1}}
    outfield_players = [
        make_frame_player(110, 42, teammate=False),
        make_frame_player(110, 42.1, teammate=False),
        make_frame_player(110, 40),
        make_frame_player(120, 5, teammate=False),
    ]
    shot_events = [
        make_event(
            1, "Shot", {"freeze_frame": [*outfield_players, keeper]}, location=[100, 40]
        ),
        make_event(
            2,
            "Shot",
            {
                "freeze_frame": [
                    *outfield_players,
                    make_frame_player(120, 30, teammate=False),
                ]
            },
            location=[120, 20],
        ),
        make_event(3, "Shot", {"freeze_frame": []}),
    ]
    geometry_df = shots.shot_geometry(facts(spark, *shot_events))
    expected = [("e1", 1, 16), ("e2", 1, None), ("e3", None, None)]
    assert (
        values(geometry_df, "event_id", "defenders_in_cone", "keeper_distance")
        == expected
    )


def test_gap_vector_index_is_positive_when_gaps_widen_and_negative_when_they_narrow(
    spark,
):
    compact_line, stretched_line = (
        [make_frame_player(90, y) for y in y_coords]
        for y_coords in [(25, 35, 45, 55), (20, 30, 50, 60)]
    )
    frames = [
        make_frame(0, *compact_line),
        make_frame(2, *stretched_line),
        make_frame(3, *compact_line),
        make_frame(4, *compact_line),
        make_frame(5, *stretched_line),
    ]
    defensive_event = make_event(3, "Pressure", team=2, possession_team={"id": 1})
    events_df = facts(
        spark,
        make_event(0),
        make_event(2),
        defensive_event,
        make_event(4),
        make_event(5, possession=2),
    )
    gap_index_df = defence.gap_vector_index(
        events_df, feed(spark, "raw_frames", *frames)
    )
    ten_yards_in_two_seconds = 10 * math.exp(-1) / 2
    assert values(
        gap_index_df,
        "event_id",
        "previous_event_id",
        "opened",
        "closed",
        "weak_gap",
        "gap_vector_index",
    ) == [
        ("e2", "e0", 10, 0, 2, pytest.approx(ten_yards_in_two_seconds)),
        ("e4", "e2", 0, 10, None, pytest.approx(-ten_yards_in_two_seconds)),
    ]
