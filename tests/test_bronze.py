"""Tests for ingesting raw files into the bronze tables."""

from datetime import date

import pytest

from pitchlake.plans import quarantine
from pitchlake.plans.bronze import load_bronze
from pitchlake.plans.bronze_tables import read_bronze_matches
from pitchlake.sources.warehouse import Warehouse
from tests.builders import KICK_OFF, list_data_files, match, values, write_files

# The malformed and misfiled inputs are synthetic test data.
FILES = {
    "matches/43/1.json": [
        match(1, match_date="2024-02-29", home_score="2", away_score=1),
        match(2, match_date="2023-02-29", home_score=2.5),
        match(3),
        match(4, competition=2),
    ],
    "matches/43/two words+ü.json": [match(1, season=None)],
    "matches/43/cut.json": '[{"match_id": 5, "competition": {"competition_id": 43}}, {"match_',
    "matches/43/empty.json": "",
    "matches/2/1.json": [match(6, competition=2)],
    "matches/7/readme.txt": "Nothing here yet",
    "events/1.json": [
        {"id": "a", "location": [1, 2.5], "50_50": {"outcome": {"name": "Won"}}}
    ]
    * 2,
    "events/2.json": '[{"id": "b"}, {"id": "c',
    "events/3.json": "",
    "events/4.json": [{"id": "of a misfiled match"}],
    "events/6.json": [
        {"id": "d", "minute": "late", "second": 7},
        {"id": "e", "pass": {"spin": 3}, "Tags": [{"n": 1}]},
    ],
    "events/v2_1.json": [{"id": "stray"}],
    "events/1.json.tmp": [{"id": "stray"}],
    "lineups/1.json": '[{"team_id": 9, "team_name": "Λάρισα \\"B\\" \\u00e9"}]',
    "lineups/2.json": '{"team_id": 8}',
    "lineups/3.json": "[]",
}
# Competition, season and match IDs, followed by row counts in the match, event, lineup and frame tables.
EXPECTED_ROWS_BY_MATCH = [
    (2, 1, "6", 1, 2, 0, 0),
    (43, None, "1", 1, 2, 1, 0),
    (43, 1, "1", 1, 2, 1, 0),
    (43, 1, "2", 1, 0, 0, 0),
    (43, 1, "3", 1, 0, 0, 0),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("bronze")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    return warehouse, load_bronze(
        warehouse, write_files(base_dir / "raw files", FILES), loaded_at=KICK_OFF
    )


def test_load_report_lists_loaded_missing_and_quarantined_input(loaded):
    _, report = loaded
    assert (report.loaded, report.skipped, report.without_season_files) == (
        [2, 43],
        [],
        [7],
    )
    assert report.feeds_without_files == ["three_sixty"]
    assert report.set_aside == {
        "empty": 2,
        "malformed": 3,
        "misfiled": 1,
        "mistyped": 1,
    }


def test_invalid_input_is_quarantined_with_reason(loaded):
    warehouse, _ = loaded
    assert values(
        quarantine.read_quarantined_at(warehouse, KICK_OFF),
        "reason",
        "file_path",
        "record LIKE '%\"4\"%'",
    ) == [
        ("empty", "events/3.json", None),
        ("empty", "matches/43/empty.json", None),
        ("malformed", "events/2.json", None),
        ("malformed", "lineups/2.json", None),
        ("malformed", "matches/43/cut.json", None),
        ("misfiled", "matches/43/1.json", True),
        ("mistyped", "events/6.json", False),
    ]


def test_matches_are_flattened_and_typed(loaded):
    warehouse, _ = loaded
    matches_df = warehouse.read("bronze_matches").filter("match_id IN ('1', '2')")
    assert values(
        matches_df, "_file_name", "match_id", "match_date", "home_score", "away_score"
    ) == [
        ("1.json", "1", date(2024, 2, 29), 2, 1),
        ("1.json", "2", None, None, None),
        ("two words+ü.json", "1", None, None, None),
    ]
    assert values(
        read_bronze_matches(warehouse).filter("match_id = '1'"),
        "season_id",
        "home_score",
    ) == [(1, 2)]


def test_rows_include_source_file_and_load_timestamp(loaded):
    warehouse, _ = loaded
    row = warehouse.read("bronze_lineups").toArrow().to_pylist()[0]
    assert (row["team_name"], row["_file_name"]) == ('Λάρισα "B" é', "1.json")
    assert row["_file_path"].endswith("/raw files/lineups/1.json")
    assert (row["_load_dt"], row["_load_dttm"]) == (KICK_OFF.date(), KICK_OFF)


def test_schema_includes_fields_present_in_only_some_files(loaded):
    warehouse, _ = loaded
    events_df = (
        warehouse.read("bronze_events")
        .filter("id IN ('a', 'e')")
        .dropDuplicates(["id"])
    )
    assert values(
        events_df, "id", "location", "`50_50`.outcome.name", "pass.spin", "Tags[0].n"
    ) == [
        ("a", [1, 2.5], "Won", None, None),
        ("e", None, None, 3, 1),
    ]


def test_type_mismatch_nulls_only_the_affected_field(loaded):
    warehouse, report = loaded
    assert values(
        warehouse.read("bronze_events").filter("id = 'd'"), "minute", "second"
    ) == [(None, 7)]
    assert report.mistyped_fields == ["events.minute"]


def test_nested_type_mismatch_does_not_drop_records(warehouse, tmp_path):
    # These records with mismatched nested types are synthetic test data.
    mismatched_fields = [
        {"pass": "short"},
        {"pass": [{"goal_assist": True}]},
        {"location": {"x": 1}},
        {"location": ["left", 1]},
        {"location": [[1, 2], [3, 4]]},
        {"shot": {"freeze_frame": [1, {"teammate": True}, {"teammate": False}]}},
        {"shot": {"freeze_frame": [{"location": [{"x": 1}, {"y": 2}]}]}},
    ]
    files = {
        f"events/{n}.json": [{**fields, "id": "a"}, {"id": "b"}]
        for n, fields in enumerate(mismatched_fields)
    }
    files["matches/43/1.json"] = [match(n) for n in range(len(mismatched_fields))]
    load_bronze(warehouse, write_files(tmp_path / "raw", files))
    expected = [
        (str(n), event_id) for n in range(len(mismatched_fields)) for event_id in "ab"
    ]
    assert values(warehouse.read("bronze_events"), "match_id", "id") == expected


@pytest.mark.parametrize("competitions", [None, [43]])
def test_schema_inference_ignores_files_of_unlisted_matches(
    warehouse, tmp_path, competitions
):
    files = {
        "matches/43/_2.json": [match(1)],
        "events/1.json": [
            {
                "id": "a",
                "pass": {"technique": {"name": "Lob"}},
                "speed": 1.5,
                "tactics": {"shape": 442},
            }
        ],
        "events/999.json": [
            {"id": "b", "pass": "n/a", "speed": "fast", "tactics": 1, "intruder": True}
        ],
    }
    report = load_bronze(warehouse, write_files(tmp_path / "raw", files), competitions)
    events_df = warehouse.read("bronze_events")
    assert values(events_df, "id", "pass.technique.name", "speed", "tactics.shape") == [
        ("a", "Lob", 1.5, 442)
    ]
    assert "intruder" not in events_df.columns
    assert (report.mistyped_fields, report.set_aside) == ([], {})


def test_mistyped_values_are_cast_or_quarantined_without_affecting_other_fields(
    warehouse, tmp_path
):
    files = {
        "matches/43/1.json": [match(1), match(2), match(3)],
        "events/1.json": '[{"id": "x", "id": "a", "minute": "12", "index": 3.0, "off_camera": true}]',
        "events/2.json": [
            {
                "id": "b",
                "pass": {"technique": {"name": "Lob"}},
                "tags": [{"n": 1}, 2],
                "index": 4,
            }
        ],
        "events/3.json": [
            {"id": "c", "location": ["1.5", 2]},
            {"id": "d", "pass": "n/a", "index": 4.5},
        ],
    }
    report = load_bronze(
        warehouse, write_files(tmp_path / "raw", files), loaded_at=KICK_OFF
    )
    columns = (
        "id",
        "minute",
        "index",
        "off_camera",
        "pass.technique.name",
        "tags.n",
        "location",
    )
    assert values(warehouse.read("bronze_events"), *columns) == [
        ("a", 12, 3, True, None, None, None),
        ("b", None, 4, None, "Lob", [1, None], None),
        ("c", None, None, None, None, None, [1.5, 2]),
        ("d", None, None, None, None, None, None),
    ]
    assert report.mistyped_fields == [
        f"events.{name}" for name in ("index", "location[]", "minute", "pass", "tags[]")
    ]
    assert values(
        quarantine.read_quarantined_at(warehouse, KICK_OFF),
        "reason",
        "file_path",
        "record",
    ) == [
        (
            "mistyped",
            "events/2.json",
            '{"position":0,"field":"tags","value":[{"n":1},2]}',
        ),
        ("mistyped", "events/3.json", '{"position":1,"field":"index","value":4.5}'),
        ("mistyped", "events/3.json", '{"position":1,"field":"pass","value":"n/a"}'),
    ]


def test_reload_keeps_existing_matches_unless_forced_and_leaves_other_partitions_unchanged(
    warehouse, tmp_path
):
    match_files = {
        "matches/43/1.json": [match(1)],
        "matches/2/1.json": [match(6, competition=2)],
    }
    raw_dir = write_files(
        tmp_path / "raw",
        {
            **match_files,
            "events/1.json": [{"id": "old"}],
            "events/6.json": [{"id": "other"}],
        },
    )
    load_bronze(warehouse, raw_dir)
    other_partition = tmp_path / "warehouse/bronze_events/competition_id=2"
    other_files = list_data_files(other_partition)

    updated_files = {
        "events/1.json": [{"id": "fixed", "off_camera": True}],
        "events/2.json": [{"id": "new season"}],
    }
    write_files(
        tmp_path / "raw", {"matches/43/2.json": [match(2, season=2)], **updated_files}
    )
    assert load_bronze(warehouse, raw_dir, [43]).skipped == [43]
    assert values(warehouse.read("bronze_events"), "id", "off_camera") == [
        ("fixed", True),
        ("other", None),
    ]

    assert load_bronze(warehouse, raw_dir, [43], force=True).loaded == [43]
    assert values(warehouse.read("bronze_events"), "id") == [
        ("fixed",),
        ("new season",),
        ("other",),
    ]
    assert list_data_files(other_partition) == other_files


def test_unknown_feed_raises(warehouse, tmp_path):
    with pytest.raises(ValueError, match="Unknown feeds"):
        load_bronze(warehouse, str(tmp_path), feeds=["weather"])
