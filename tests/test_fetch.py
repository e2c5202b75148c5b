"""Tests for download planning and the retry backlog."""

import pytest

from pitchlake.plans import fetch
from tests.builders import KICK_OFF, feed, match, values, write_files


@pytest.fixture
def raw(tmp_path):
    # The malformed files are synthetic test data.
    files = {
        "catalog.json": [{"competition_id": 43, "season_id": 1}] * 2
        + [{"competition_id": 2, "season_id": 1}],
        "matches/43/1.json": [match(1), match(1)],
        "matches/43/1_2.json": '[{"match_id": 3}',
        "matches/43/9.json": [match(4)],
        "matches/2/1_1.json": [match(1), match(2)],
        "events/1.json": "<html>Too many requests</html>",
        "lineups/1.json": "",
        "three_sixty/1.json.tmp": "[]",
    }
    return write_files(tmp_path, files)


@pytest.fixture
def catalog(spark, raw):
    return fetch.read_catalog(spark, f"{raw}/catalog.json")


def test_plan_downloads_missing_and_empty_files_for_catalog_seasons(catalog, raw):
    assert values(
        fetch.plan_fetch(catalog, raw, [43]), "file_path", "file_state", "action"
    ) == [
        ("events/1.json", "present", "skip"),
        ("lineups/1.json", "empty", "download"),
        ("three_sixty/1.json", "missing", "download"),
    ]


def test_forced_plan_downloads_each_file_once(catalog, raw):
    plan_df = fetch.plan_fetch(catalog, raw, force=True)
    assert (
        values(plan_df, "match_id", "action")
        == [("1", "download")] * 3 + [("2", "download")] * 3
    )


def test_competition_missing_from_catalog_raises(catalog, raw):
    with pytest.raises(ValueError, match="no competition 5"):
        fetch.plan_fetch(catalog, raw, [43, 5])


def test_retry_backlog_counts_failures_since_last_non_error_outcome(spark):
    statuses_by_match = {1: [500, 200, 503, "skipped", None], 2: [500, 404]}
    attempts = [
        {
            "match_id": match_id,
            "feed": "events",
            "attempt_id": attempt_id,
            "attempted_at": KICK_OFF,
            "force_refresh": False,
        }
        | ({"existing_bytes": 9} if status == "skipped" else {"http_status": status})
        for match_id, history in statuses_by_match.items()
        for attempt_id, status in enumerate(history, 10 * match_id)
    ]
    backlog_df = fetch.build_retry_backlog(feed(spark, "fetch_log", *attempts))
    assert values(
        backlog_df, "match_id", "failures", "last_http_status", "ever_saved"
    ) == [("1", 2, None, True)]
