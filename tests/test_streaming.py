"""Tests for streaming queries with late, out-of-order and duplicate records, restarting after each batch."""

from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pitchlake.plans.bronze import load_bronze
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming import ingest, live
from pitchlake.streaming.runner import await_streams, read_stream
from tests.builders import (
    KICK_OFF,
    NEXT_DAY,
    make_arrow_feed,
    make_frame_player,
    make_event,
    make_frame,
    make_goal,
    match,
    table,
    values,
)


def timestamp_after_kickoff(seconds):
    return KICK_OFF + timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends a Parquet file to each given feed table and runs a stream until it catches up."""
    file_numbers = count()

    def write_and_process(start_stream, **records_by_table):
        for name, records in records_by_table.items():
            (tmp_path / name).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_feed(name, records),
                tmp_path / name / f"{next(file_numbers)}.parquet",
            )
        await_streams(
            start_stream(
                warehouse,
                *(
                    read_stream(spark, str(tmp_path / name), name)
                    for name in records_by_table
                ),
            )
        )

    return write_and_process


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def test_match_kpis_count_each_event_once_after_batch_replay(
    deliver, warehouse, tmp_path
):
    deliver(
        live.start_match_kpis,
        raw_events=[make_goal(9, received_at=NEXT_DAY), make_event(3, team=2)],
    )
    delete_last_commit(tmp_path / "warehouse/_checkpoints" / live.MATCH_KPIS_TABLE)
    deliver(
        live.start_match_kpis,
        raw_events=[
            make_goal(9, received_at=NEXT_DAY),
            make_event(1),
            make_event(1),
            make_event(2, team=None),
        ],
    )
    assert values(warehouse.read(live.MATCH_KPIS_TABLE)) == [
        ("1", 1, 2, 1, 1, 1, 1, 0.5, 9),
        ("1", 2, 1, 1, 1, 0, 0, 0, 3),
    ]


def test_live_table_is_readable_before_any_data_arrives(spark, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    await_streams(
        live.start_match_kpis(
            warehouse, read_stream(spark, str(tmp_path / "inbox"), "raw_events")
        )
    )
    assert values(warehouse.read(live.MATCH_KPIS_TABLE), "goals") == []


@pytest.mark.parametrize("lateness", [None, "7 days"])
def test_late_event_updates_its_possession(deliver, warehouse, lateness):
    start_stream = partial(live.start_possessions, lateness=lateness)
    first_event = make_event(1, team=None, received_at=NEXT_DAY)
    last_event = make_event(3, "Shot", team=2, received_at=NEXT_DAY)
    deliver(
        start_stream,
        raw_events=[first_event, last_event, {**first_event, "id": "same index"}],
    )
    assert values(warehouse.read(live.POSSESSIONS_TABLE)) == [
        ("1", 1, 2, 1, 3, 3, 2, "Shot", True)
    ]
    deliver(
        start_stream,
        raw_events=[make_event(2, team=7), last_event, make_event(3, None, id="e3b")],
    )
    assert values(warehouse.read(live.POSSESSIONS_TABLE)) == [
        ("1", 1, 7, 1, 3, 5, 3, None, False)
    ]


def test_each_event_falls_in_two_sliding_windows_regardless_of_lateness(
    deliver, warehouse
):
    deliver(
        live.start_arrival_windows, raw_events=[make_event(1, received_at=NEXT_DAY)]
    )
    deliver(
        live.start_arrival_windows,
        raw_events=[
            make_goal(2, received_at=timestamp_after_kickoff(299)),
            make_event(3, received_at=timestamp_after_kickoff(300)),
        ],
    )
    start_offset_expr = f"unix_seconds(window_start) - {int(KICK_OFF.timestamp())}"
    windows = values(
        warehouse.read(live.ARRIVAL_WINDOWS_TABLE),
        start_offset_expr,
        "event_count",
        "xg",
    )
    assert windows == [
        (-300, 1, 0.5),
        (0, 2, 0.5),
        (300, 1, 0),
        (86_100, 1, 0),
        (86_400, 1, 0),
    ]


def test_events_and_frames_join_regardless_of_arrival_order(deliver, warehouse):
    early_frame = make_frame(
        2, make_frame_player(1, 1), None, received_at=timestamp_after_kickoff(-0.5)
    )
    deliver(
        live.start_event_frames,
        raw_events=[make_event(1), make_event(3)],
        raw_frames=[early_frame],
    )
    frames = [
        make_frame(1, received_at=timestamp_after_kickoff(600)),
        early_frame,
        make_frame(3, received_at=timestamp_after_kickoff(601)),
    ]
    deliver(
        live.start_event_frames,
        raw_events=[make_event(1), make_event(2)],
        raw_frames=frames,
    )
    joined_rows = values(
        warehouse.read(live.EVENT_FRAMES_TABLE),
        "event_id",
        "visible_players",
        "lag_seconds",
    )
    assert joined_rows == [("e1", 0, 600), ("e2", 2, -0.5)]


def test_latest_correction_is_applied_regardless_of_arrival_order(
    spark, deliver, warehouse
):
    listings_df = table(
        spark, "match_id string, competition_id int, season_id int", [("1", None, 1)]
    )
    start_stream = partial(ingest.start_silver_events, listings=listings_df)
    deliver(
        start_stream,
        raw_events=[make_event(2), make_event(3)],
        event_corrections=[make_event(1, "Shot", correction_id=5)],
    )
    deliver(
        start_stream,
        raw_events=[make_event(1, received_at=NEXT_DAY), make_event(4, match_id=99)],
        event_corrections=[
            make_event(1, "Duel", correction_id=4),
            make_event(2, "Carry", correction_id=1),
        ],
    )
    silver_rows = values(
        warehouse.read(ingest.SILVER_EVENTS_TABLE),
        "event_id",
        "event_type",
        "correction_id",
    )
    assert silver_rows == [("e1", "Shot", 5), ("e2", "Carry", 1), ("e3", "Pass", None)]


def test_deduplication_partition_count_scales_with_batch_size(
    spark, configure, deliver, monkeypatch
):
    configure("spark.pitchlake.maxTaskRows", 1)
    partition_counts = []
    monkeypatch.setattr(
        "pitchlake.sources.table.Table.upsert",
        lambda _self, df, *_args, **_kwargs: partition_counts.append(
            df.rdd.getNumPartitions()
        ),
    )
    listings_df = table(
        spark, "match_id string, competition_id int, season_id int", [("1", None, 1)]
    )
    start_stream = partial(ingest.start_silver_events, listings=listings_df)
    deliver(
        start_stream,
        raw_events=[make_event(n) for n in range(12)],
        event_corrections=[make_event(1, correction_id=1)],
    )
    assert partition_counts and min(partition_counts) >= 12
