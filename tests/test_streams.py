"""Tests that streaming results are independent of arrival order, batch size, restarts and replayed batches."""

from functools import partial
from pathlib import Path
from random import Random

import pytest

from airledger import schemas
from airledger.plans import ingest, streams
from airledger.sinks import tables as stored_tables
from airledger.streaming.matching import MessageMatcher, union_radio_events
from airledger.streaming.messages import StreamingMessageCounter
from airledger.streaming.snapshots import AircraftPresence, LiveView
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    TABLES,
    append_parquet_file,
    at,
    read_documents,
    collect_sorted_rows,
    snapshot,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql
from tests.scenario import hexes

SORT_COLUMNS = {
    "polls": ("polled_at", "tick_id"),
    "snapshots": ("stored_at", "snapshot_id"),
}
NUM_PARTS = 4


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash just before Spark committed the last batch."""
    (commits_dir,) = Path(output_dir).rglob("commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize(
    ("module", "name", "streamed", "in_order"),
    [
        (streams, "live_export", ["polls"], True),
        (streams, "stream_session_rotation", ["polls"], True),
        (streams, "stream_session_finalize", ["polls"], True),
        (streams, "stream_first_sightings", ["snapshots"], True),
        (streams, "stream_live_snapshot", ["snapshots"], False),
        (streams, "stream_session_states", ["snapshots"], False),
        (streams, "stream_aircraft_presence", ["snapshots"], False),
        (streams, "stream_message_total", ["messages"], False),
        (streams, "stream_message_rate", ["messages"], False),
        (streams, "stream_message_match", ["snapshots", "messages"], False),
        (ingest, "message_ingest", ["messages"], False),
    ],
)
def test_incremental_processing_matches_batch_result(
    spark, tmp_path, monkeypatch, module, name, streamed, in_order
):
    monkeypatch.setattr(stored_tables, "MAX_UNMERGED_VERSIONS", 2)
    rows = generate_edge_case_tables(seed=11)
    output_dir = str(tmp_path / "output")
    tables_dir = write_tables(tmp_path / "tables", **rows | dict.fromkeys(streamed))
    for table in streamed:
        Random(1).shuffle(rows[table])
        if in_order:
            rows[table].sort(
                key=lambda row: [row[column] for column in SORT_COLUMNS[table]]
            )
    for part in range(NUM_PARTS):
        for table in streamed:
            row_count = len(rows[table])
            append_parquet_file(
                tables_dir,
                TABLES[table],
                rows[table][
                    row_count * part // NUM_PARTS : row_count * (part + 1) // NUM_PARTS
                ],
            )
        result = getattr(module, name)(spark, tables_dir, output=output_dir)
        if part == 1:
            delete_last_commit(output_dir)
    assert_same_rows(
        result, run_sql(getattr(module, f"{name.upper()}_SQL"), tables_dir)
    )


def test_message_total_starts_at_zero_and_is_published_per_batch(
    spark, source_of, tmp_path
):
    source = source_of(messages=None)
    counter = StreamingMessageCounter(spark, str(tmp_path))
    assert [
        tuple(row)
        for row in counter.catch_up(source.stream(schemas.MESSAGES)).collect()
    ] == [(0, 0, None)]
    for _ in range(3):
        append_parquet_file(
            source.folder, schemas.MESSAGES, [{}, {"received_at": at("03-01 00:00")}]
        )
    result = counter.catch_up(source.stream(schemas.MESSAGES, files_per_batch=1))
    assert collect_sorted_rows(result, "messages", "undated") == [(6, 3)]
    assert len(counter.table.batches()) == 3


def test_late_row_merges_two_presence_intervals(spark, source_of, tmp_path):
    source = source_of(
        snapshots=[
            snapshot(1, "ABC123", at("03-01 00:00")),
            snapshot(2, "ABC123", at("03-01 00:02")),
        ]
    )
    presence = AircraftPresence(spark, str(tmp_path))
    assert presence.catch_up(source.stream(schemas.SNAPSHOTS)).count() == 2
    append_parquet_file(
        source.folder,
        schemas.SNAPSHOTS,
        [snapshot(3, "abc123", at("03-01 00:01"), stored_at=at("09-01 00:00"))],
    )
    intervals_df = presence.catch_up(source.stream(schemas.SNAPSHOTS))
    assert collect_sorted_rows(
        intervals_df, "appeared_at", "expires_at", "snapshots"
    ) == [(at("03-01 00:00"), at("03-01 00:03"), 3)]


def test_late_rows_from_either_stream_match_across_midnight(spark, source_of, tmp_path):
    source = source_of(
        messages=[{"icao": "ABC123", "received_at": at("03-01 23:59:57")}]
    )

    def run_matcher():
        events_df = union_radio_events(
            source.stream(schemas.SNAPSHOTS), source.stream(schemas.MESSAGES)
        )
        return collect_sorted_rows(
            MessageMatcher(spark, str(tmp_path)).catch_up(events_df),
            "snapshot_id",
            "messages",
        )

    assert run_matcher() == []
    append_parquet_file(
        source.folder,
        schemas.SNAPSHOTS,
        [snapshot(n, "ABC123", at(f"03-02 00:00:0{n}")) for n in (2, 3, 9)],
    )
    assert run_matcher() == [(2, 1), (3, 0), (9, 0)]
    append_parquet_file(
        source.folder,
        schemas.MESSAGES,
        [{"icao": "abc123", "received_at": at("03-01 23:59:59")}] * 2,
    )
    assert run_matcher() == [(2, 3), (3, 2), (9, 0)]


def test_later_batch_reads_only_affected_hourly_partitions(spark, source_of, tmp_path):
    source = source_of(
        messages=[
            {"icao": "ABC123", "received_at": at(f"03-01 {hour}:30")}
            for hour in (10, 11, 12)
        ]
    )
    matcher = MessageMatcher(spark, str(tmp_path))
    events_df = union_radio_events(
        source.stream(schemas.SNAPSHOTS), source.stream(schemas.MESSAGES)
    )
    matcher.catch_up(events_df)
    # Corrupt the middle hour's file so that the batch fails if it reads that partition.
    _, middle_hour_file, _ = sorted(tmp_path.glob("events/*/*/*.parquet"))
    middle_hour_file.write_bytes(b"not parquet")
    late_rows = [
        snapshot(hour, "ABC123", at(f"03-01 {hour}:30:05")) for hour in (10, 12)
    ]
    append_parquet_file(source.folder, schemas.SNAPSHOTS, late_rows)
    assert collect_sorted_rows(
        matcher.catch_up(events_df), "snapshot_id", "messages"
    ) == [(10, 1), (12, 1)]


def test_live_view_expires_aircraft_without_new_rows(spark, source_of, export):
    rows = [
        snapshot(1, "AAA000", at("03-01 00:00")),
        snapshot(2, "BBB111", at("03-01 00:00:50")),
    ]
    source = source_of(snapshots=rows)
    for now, expected in [
        ("03-01 00:01", ["bbb111", "aaa000"]),
        ("03-01 00:01:01", ["bbb111"]),
    ]:
        view = LiveView(spark, export, clock=partial(at, now), message_total=lambda: 7)
        view.catch_up(source.stream(schemas.SNAPSHOTS))
        latest_document = read_documents(export.folder)["aircraft.json"]
        assert (hexes(latest_document), latest_document["messages"]) == (expected, 7)


def test_running_live_view_refreshes_while_source_is_idle(spark, source_of, export):
    source = source_of(snapshots=[snapshot(1, "AAA000", at("03-01 00:00"))])
    clock_times = iter([at("03-01 00:00:30")])
    view = LiveView(spark, export, clock=lambda: next(clock_times, at("03-01 00:05")))
    query = view.start(source.stream(schemas.SNAPSHOTS), refresh_seconds=0.5)
    try:
        for _ in range(240):
            if len(view.table.batches()) >= 2 or query.awaitTermination(0.25):
                break
    finally:
        query.stop()
    assert read_documents(export.folder)["aircraft.json"] == {
        "now": 1772323500.0,
        "messages": 0,
        "aircraft": [],
    }
