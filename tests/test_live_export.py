"""Tests for live export polling, including recovery from restarts and failures."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airledger.schemas import MESSAGES, POLLS, SESSIONS
from airledger.sinks.documents import DeliveryQueue
from airledger.sinks.tables import VersionedTable
from airledger.sinks.transports import DocumentSender
from airledger.streaming.live import LiveExport
from airledger.streaming.messages import IncrementalMessageCounter
from airledger.streaming.supervision import catch_up_and_deliver, run_live_export
from tests import scenario
from tests.builders import (
    append_parquet_file,
    at,
    read_documents,
    collect_sorted_rows,
    session,
    snapshot,
    get_write_markers,
)
from tests.scenario import FIRST_SESSION_PATH, RECORDING, SECOND_SESSION_PATH, hexes


def poll(source, settings, *poll_times):
    """Append polls with epoch-second IDs, process them with a new LiveExport, and return the exported documents."""
    append_parquet_file(
        source.folder,
        POLLS,
        [
            {"tick_id": int(at(time).timestamp()), "polled_at": at(time)}
            for time in poll_times
        ],
    )
    LiveExport(source, settings).catch_up(source.stream(POLLS))
    return read_documents(settings.folder)


def get_queued_documents(source, settings):
    documents = read_documents(settings.folder)
    return [
        documents[path]
        for (path,) in collect_sorted_rows(
            DeliveryQueue(source.spark, settings).read(), "path"
        )
    ]


def test_sessions_open_and_close_across_restarts(source_of, export):
    source = source_of(**RECORDING)

    documents = poll(source, export, "05-09 00:59:45")
    assert (
        hexes(documents[FIRST_SESSION_PATH])
        == hexes(documents["aircraft.json"])
        == ["abc123"]
    )
    assert get_queued_documents(source, export) == []
    write_marker = get_write_markers(export.folder)["aircraft.json"]

    assert (
        poll(source, export)
        == poll(source, export, "05-08 12:00", "05-09 00:30")
        == documents
    )
    finalized_document = poll(source, export, "05-09 01:00:45")[FIRST_SESSION_PATH]
    assert hexes(finalized_document) == ["fff999", "abc123", "def456", "aaa000"]
    assert (finalized_document["now"], finalized_document["messages"]) == (
        at("05-09 01:00:45").timestamp(),
        5,
    )
    poll(source, export, "05-09 05:00")
    assert get_write_markers(export.folder)["aircraft.json"] == write_marker

    documents = poll(source, export, "05-09 10:30")
    assert (
        documents[SECOND_SESSION_PATH]
        == documents["aircraft.json"]
        == {"now": 1778322600.0, "messages": 5, "aircraft": []}
    )

    empty_document = poll(source, export, "05-09 11:00:30")[SECOND_SESSION_PATH]
    assert empty_document == {"now": 1778324430.0, "messages": 0, "aircraft": []}
    assert get_queued_documents(source, export) == [finalized_document, empty_document]


def test_resumed_session_does_not_overwrite_its_queued_document(source_of, export):
    late_snapshot = snapshot(
        9, "BBB111", at("05-09 00:05"), stored_at=at("05-09 00:21")
    )
    source = source_of(
        **RECORDING
        | {"snapshots": [*scenario.SNAPSHOTS, late_snapshot], "messages": None}
    )
    settings = replace(export, latest_name=None)
    poll(source, settings, "05-09 00:00")
    append_parquet_file(
        source.folder, SESSIONS, [session(7, at("05-09 00:15"), at("05-09 00:25"))]
    )
    documents = poll(source, settings, "05-09 00:20", "05-09 00:30:30")
    assert "aircraft.json" not in documents
    assert (
        hexes(documents[FIRST_SESSION_PATH]),
        documents[FIRST_SESSION_PATH]["messages"],
    ) == (["def456"], 0)
    # The second document's window extends to the poll that detected the session end, so it includes the 00:30 row.
    assert [hexes(document) for document in get_queued_documents(source, settings)] == [
        ["abc123", "aaa000"],
        ["def456"],
    ]


@pytest.mark.parametrize(
    ("failing_table", "method"),
    [("transitions", "replace"), ("outbox", "append"), ("files", "append")],
)
def test_session_is_finalized_exactly_once_after_write_failure(
    source_of, export, monkeypatch, failing_table, method
):
    source = source_of(**RECORDING)
    original_write = getattr(VersionedTable, method)

    def failing_write(table, *args):
        if table.folder.endswith(failing_table):
            raise InterruptedError
        original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, method, failing_write)
        poll(source, export, "05-09 00:59:45", "05-09 01:00:45")
    documents = poll(source, export, "05-09 02:00")
    assert hexes(documents[FIRST_SESSION_PATH]) == [
        "fff999",
        "abc123",
        "def456",
        "aaa000",
    ]
    assert get_queued_documents(source, export) == [documents[FIRST_SESSION_PATH]]
    assert (
        source.spark.read.parquet(export.table_folder("delivery_queue/outbox")).count()
        == 1
    )


def test_polling_ongoing_session_stays_within_spark_job_limit(spark, source_of, export):
    source = source_of(**RECORDING)
    scheduler = spark._jsc.sc().dagScheduler()
    poll(source, export, "05-09 00:30")
    jobs_before = scheduler.numTotalJobs()
    assert hexes(poll(source, export, "05-09 00:59:45")["aircraft.json"]) == ["abc123"]
    assert scheduler.numTotalJobs() - jobs_before <= 15


def test_each_message_file_is_counted_once_across_restarts(source_of, tmp_path):
    source = source_of(**RECORDING)
    assert IncrementalMessageCounter(source, str(tmp_path)).total() == 5
    # Corrupt the processed file so that any attempt to reread it fails.
    (processed_file,) = Path(source.path(MESSAGES)).iterdir()
    processed_file.write_bytes(b"not parquet")
    append_parquet_file(source.folder, MESSAGES, [{}, {}])
    append_parquet_file(source.folder, MESSAGES, [])
    assert IncrementalMessageCounter(source, str(tmp_path)).total() == 7
    processed_file.unlink()
    assert IncrementalMessageCounter(source, str(tmp_path)).total() == 2


def test_only_consecutive_delivery_errors_stop_live_export(source_of, export):
    source = source_of(**RECORDING)
    errors = iter([OSError, OSError, None, OSError, OSError, TimeoutError])

    def deliver():
        if error := next(errors):
            raise error

    with pytest.raises(TimeoutError):
        run_live_export(
            LiveExport(source, export), 0.1, 3, deliver, source.stream(POLLS)
        )


def test_finalized_documents_are_delivered_once_and_reported_despite_errors(
    source_of, export, monkeypatch
):
    poll_times = ["05-09 00:30", "05-09 01:00", "05-09 10:30", "05-09 11:00"]
    source = source_of(
        **RECORDING,
        polls=[
            {"tick_id": i, "polled_at": at(time)} for i, time in enumerate(poll_times)
        ],
    )
    original_append = VersionedTable.append
    failures = iter([True])
    reports = []

    def flaky_append(table, *args):
        if table.folder.endswith("deliveries") and next(failures, False):
            raise OSError
        original_append(table, *args)

    def failing_monitor(*report):
        reports.append(report)
        raise ConnectionError

    def export_and_deliver(transport):
        sender = DocumentSender(transport, expects_json=True)
        outcomes_df = catch_up_and_deliver(
            source, export, source.stream(POLLS), sender, monitor=failing_monitor
        )
        return collect_sorted_rows(outcomes_df, *outcomes_df.columns)

    monkeypatch.setattr(VersionedTable, "append", flaky_append)
    expected = [(1, 1, "accepted", 200, 3), (3, 2, "error", 200, 0)]
    assert (
        export_and_deliver(lambda name, *_: (200, "{}" if "0508" in name else "<html>"))
        == expected
    )
    assert export_and_deliver(lambda *_: (400, "")) == expected
    assert sorted(reports) == [
        (
            False,
            "aircraft_20260509_100000UTC.json with 0 aircraft: error (200: <html>)",
        ),
        (True, "Finalized aircraft_20260508_230000UTC.json with 3 aircraft"),
        (True, "Finalized aircraft_20260509_100000UTC.json with 0 aircraft"),
        (True, "aircraft_20260508_230000UTC.json with 3 aircraft: accepted"),
    ]
