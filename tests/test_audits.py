"""Tests for the data quality audits, using hand-computed cases with nulls, duplicates and ties. Bad input is synthetic."""

from datetime import timedelta

import pytest

from pitchlake.quality import corrections, feeds, files, latency, links
from pitchlake.sources.versions import get_latest_matches
from tests.builders import (
    KICK_OFF,
    NEXT_DAY,
    make_frame_player,
    make_event,
    feed,
    make_frame,
    make_goal,
    make_lineup,
    match,
    make_squad_member,
    make_spell,
    values,
)

# Maps file content to its record count, or None if it is not exactly one JSON array of objects.
JSON_EDGE_CASES = {
    ' [{"id": 1},\n{}] ': 2,
    '[{"id": 1, "id": 2}]': 1,
    '[{"id": "]],"}]': 1,
    "[]": 0,
    '[{"id": 1}]],"x":[1': None,
    '[{"id": 1}]]': None,
    '[{"id": 1}],[{"id": 2}]': None,
    '[{"id": 1}],[{"end": true}]]': None,
    '[{"id": 1}] x': None,
    '[{"id": 1}, null]': None,
    '[{"id": 1}, [{"id": 2}]]': None,
    '[{"id": 1}, ""]': None,
    '[{"id": 1},]': None,
    '[{"id": NaN}]': None,
    "[{'id': 1}]": None,
    '[{"id": "': None,
    '{"id": 1}': None,
    "null": None,
    " ": None,
}


def create_landed_files(spark, *contents, moments=(KICK_OFF,)):
    records = (
        {
            "file_path": f"events/{n}.json",
            "content": content,
            "modified_at": moments[n % len(moments)],
        }
        for n, content in enumerate(contents)
    )
    return feed(spark, "landed_files", *records)


def test_file_validation_and_schema_drift_agree_on_valid_json(spark, warehouse):
    files_df = create_landed_files(spark, *JSON_EDGE_CASES)
    statuses = values(
        files.validate_files(warehouse, files_df),
        "int(match_id)",
        "record_count",
        "status",
    )
    assert [row[1:] for row in statuses] == [
        (count, {None: "malformed", 0: "no_records"}.get(count, "ok"))
        for count in JSON_EDGE_CASES.values()
    ]
    feed_per_file_df = files_df.selectExpr(
        "replace(file_path, '/', '_') AS file_path", "content", "modified_at"
    )
    assert values(
        files.detect_schema_drift(feed_per_file_df), "feed", "value_count"
    ) == [
        (f"events_{n}.json", 1)
        for n, count in enumerate(JSON_EDGE_CASES.values())
        if count
    ]


def test_schema_drift_counts_values_by_path_and_type(spark):
    contents = (
        '[{"a": [1, 2.5, null]}, {"a": [], "B": {}}]',
        '[{"a": "x"}, {"a": [{"c": true}]}]',
        "[]",
    )
    files_df = create_landed_files(spark, *contents, moments=(KICK_OFF, NEXT_DAY))
    columns = (
        "field_path",
        "json_type",
        "value_count",
        "file_count",
        "last_seen > first_seen",
        "has_collision",
    )
    assert values(files.detect_schema_drift(files_df), *columns) == [
        ("B", "object", 1, 1, False, False),
        ("a", "array", 3, 2, True, True),
        ("a", "string", 1, 1, False, True),
        ("a[]", "null", 1, 1, False, True),
        ("a[]", "number", 2, 1, False, True),
        ("a[]", "object", 1, 1, False, True),
        ("a[].c", "boolean", 1, 1, False, False),
    ]


def test_schema_drift_has_no_nesting_depth_limit(spark):
    drift_df = files.detect_schema_drift(
        create_landed_files(spark, '[{"a":' + "[" * 20 + "1, 2" + "]" * 20 + "}]")
    )
    array_rows = [("a" + "[]" * depth, "array", 1) for depth in range(20)]
    assert values(drift_df, "field_path", "json_type", "value_count") == [
        *array_rows,
        ("a" + "[]" * 20, "number", 2),
    ]


def test_coordinate_check_uses_inclusive_bounds_and_counts_multiple_violations_per_point(
    spark,
):
    locations = [[125, -5], [126, 86], [-6], [None, 40], None]
    events = [
        make_event(index, location=location) for index, location in enumerate(locations)
    ]
    events += [
        events[0],
        make_event(9, "Carry", {"end_location": [1, 1, 999]}, location=None),
    ]
    frames_df = feed(
        spark,
        "raw_frames",
        *[make_frame(1, make_frame_player(0, 90), None, make_frame_player(0, 0))] * 2,
    )
    assert values(
        feeds.check_coordinate_bounds(feed(spark, "raw_events", *events), frames_df)
    ) == [
        ("1", "carry_end", 1, 0, 0, 0, 1),
        ("1", "frame", 2, 0, 0, 1, 1),
        ("1", "start", 4, 2, 2, 1, 1),
    ]


def test_completeness_check_includes_matches_from_any_table(spark):
    versions = [
        match(1, last_updated=KICK_OFF),
        match(1, season=None, last_updated=NEXT_DAY),
    ]
    matches_df = feed(
        spark,
        "raw_matches",
        *versions * 2,
        match(2, last_updated=KICK_OFF, match_status_360="available"),
    )
    events_df = feed(
        spark, "raw_events", make_event(1), make_event(1), make_event(2, match_id=3)
    )
    lineups_df = feed(
        spark, "raw_lineups", make_lineup(), make_lineup(), make_lineup(team=2)
    )
    frames_df = feed(spark, "raw_frames", make_frame(1), make_frame(2), make_frame(2))
    assert values(
        feeds.check_feed_completeness(matches_df, events_df, lineups_df, frames_df)
    ) == [
        ("1", 2, 1, 2, 2, 1, False),
        ("2", 1, 0, 0, 0, 0, True),
        ("3", 0, 1, 0, 0, 0, False),
    ]


def test_sequence_audit_breaks_index_ties_by_id(spark):
    events = [
        make_event(1, None),
        make_event(1, None),
        make_event(2, received_at=NEXT_DAY),
        make_event(2, id="e3", second=0),
        make_event(6),
    ]
    assert values(feeds.audit_event_sequence(feed(spark, "raw_events", *events))) == [
        ("1", 5, 4, 1, 3, 1, 1)
    ]


def test_lineup_audit_counts_invalid_entries_and_spells(spark):
    starter = make_squad_member(
        1,
        make_spell("00:00", "10:00", start_reason="Starting XI"),
        make_spell("10:00", "10:00"),
    )
    lineup = make_lineup(
        starter,
        starter,
        make_squad_member(None),
        make_squad_member(
            2, make_spell("20:00", "10:00"), make_spell("soon"), make_spell("30:00")
        ),
    )
    assert values(
        feeds.lineup_audit(
            feed(spark, "raw_lineups", lineup, lineup, make_lineup(team=2))
        )
    ) == [
        ("1", 1, 4, 1, 1, 1, 7, 1, 1),
        ("1", 2, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_correction_impact_breaks_received_at_ties_by_highest_correction_id(spark):
    events_df = feed(spark, "raw_events", make_event(1), make_event(1), make_event(2))
    updated_events = [
        make_event(1, "Carry"),
        make_event(1, player=None),
        make_event(2),
        make_event(3),
    ]
    correction_records = [
        record | {"correction_id": n, "received_at": NEXT_DAY}
        for n, record in enumerate(updated_events)
    ]
    impact_df = corrections.measure_correction_impact(
        events_df, feed(spark, "event_corrections", *correction_records)
    )
    assert values(impact_df) == [
        ("actor", 1, 1, 24, 24),
        ("new_event", 1, 1, None, None),
    ]


def test_score_reconciles_only_when_no_goals_belong_to_other_teams(spark):
    match_fields = {
        "home_team": {"home_team_id": 1},
        "away_team": {"away_team_id": 2},
        "last_updated": KICK_OFF,
    }
    matches = [
        match(n, home_score=None if n == 3 else 1, away_score=1, **match_fields)
        for n in (1, 2, 3, 4)
    ]
    goals = [
        make_goal(team, team=team, match_id=n) for n in (1, 1, 2) for team in (1, 2)
    ]
    events_df = feed(
        spark,
        "raw_events",
        *goals,
        make_goal(3, team=None, match_id=2),
        make_event(1, match_id=3),
    )
    assert values(
        feeds.reconcile_scores(feed(spark, "raw_matches", *matches), events_df)
    ) == [
        ("1", 1, 1, 1, 1, 0, "agrees"),
        ("2", 1, 1, 1, 1, 1, "differs"),
        ("3", None, 1, 0, 0, 0, "no_score"),
        ("4", 1, 1, 0, 0, 0, "no_events"),
    ]


@pytest.fixture
def related(spark):
    first_event = make_event(1, related_events=["e2", "e2", None, "e1", "gone"])
    other_events = [
        make_event(2, None, related_events=["e1"]),
        make_event(1, id="a", related_events=["e2"]),
        make_event(7),
    ]
    return feed(
        spark,
        "raw_events",
        first_event,
        first_event,
        *other_events,
        make_event(8, match_id=2, related_events=["e7"]),
    )


def test_links_resolve_only_within_their_match(related):
    assert values(links.related_event_links(related)) == [
        ("1", "a", "e2", "one_way", "Pass", None, 1),
        ("1", "e1", "e1", "self", "Pass", "Pass", 0),
        ("1", "e1", "e2", "mutual", "Pass", None, 1),
        ("1", "e1", "gone", "dangling", "Pass", None, None),
        ("1", "e2", "e1", "mutual", None, "Pass", -1),
        ("2", "e8", "e7", "dangling", "Pass", None, None),
    ]


def test_chain_id_is_first_event_ordered_by_index_then_id(related):
    expected = [
        ("1", "a", "a", 3),
        ("1", "e1", "a", 3),
        ("1", "e2", "a", 3),
        ("1", "e7", "e7", 1),
        ("2", "e8", "e8", 1),
    ]
    assert values(links.related_event_chains(related)) == expected


def test_latency_offsets_second_half_by_last_first_half_event_plus_half_time(
    spark, configure
):
    def make_received_event(index, period, timestamp, seconds):
        return make_event(
            index,
            period=period,
            timestamp=timestamp,
            received_at=KICK_OFF + timedelta(seconds=seconds),
        )

    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    measurable = [
        make_received_event(1, 1, "00:00:01.500", 1),
        make_received_event(2, 1, "00:45:00.000", 2702),
    ]
    measurable += [
        make_received_event(3, 2, "00:00:00.000", 3602),
        make_received_event(4, 2, "00:00:10.000", 3700),
    ]
    unmeasurable = [
        make_received_event(5, 1, "24:00:00.000", 0),
        make_received_event(6, 3, "00:00:00.000", 0),
        make_event(1, match_id=2),
    ]
    match_record = match(
        1, match_date="2024-05-01", kick_off="18:00:00.000", last_updated=KICK_OFF
    )
    matches_df = feed(spark, "raw_matches", match_record)
    latency_df = latency.measure_feed_latency(
        feed(spark, "raw_events", *measurable * 2, *unmeasurable),
        get_latest_matches(matches_df),
    )
    assert values(
        latency_df,
        "match_id",
        "unix_seconds(kick_off_at)",
        "* EXCEPT (match_id, kick_off_at)",
    ) == [
        ("1", KICK_OFF.timestamp(), 6, 4, 2, 90, 90),
        ("2", None, 1, 0, None, None, None),
    ]
