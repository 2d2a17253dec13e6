"""Test how batch exports write, overwrite and enqueue documents."""

import hashlib
import json
from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest

from airledger.exports import replay
from airledger.exports.audit import audit_exports
from airledger.exports.backfill import backfill
from airledger.exports.repair import ExportedEntries
from airledger.exports.requests import run_requests
from airledger.exports.retention import plan_retention
from airledger.exports.rolling import export_rolling, join_snapshots_to_polls
from airledger.exports.sessions import export_sessions
from airledger.plans import exports as plans
from airledger.plans import sql
from airledger.plans.coverage import gap_export
from airledger.schemas import (
    ARCHIVE,
    ENTRY_FIELDS,
    POLLS,
    REPLAY_REQUESTS,
    SESSIONS,
    SNAPSHOTS,
)
from airledger.sinks.documents import DeliveryQueue
from airledger.sinks.files import replacing
from airledger.sinks.tables import read_published
from airledger.sources.tables import ParquetFolderSource
from airledger.workspace import get_shared_folder
from tests import scenario
from tests.builders import (
    append_parquet_file,
    at,
    read_documents,
    create_df,
    collect_sorted_rows,
    session,
    snapshot,
    get_write_markers,
)
from tests.compare import run_sql
from tests.scenario import (
    FIRST_SESSION_PATH,
    RECORDING,
    REPLAY_PATH,
    REPLAY_TEXT,
    SECOND_SESSION_PATH,
    hexes,
)

LATER = at("06-01 00:00")
MAY_8, MAY_9, MAY_10 = (date(2026, 5, day) for day in (8, 9, 10))


def get_queued_paths(spark, settings):
    return [
        path
        for (path,) in collect_sorted_rows(
            DeliveryQueue(spark, settings).read(), "path"
        )
    ]


def test_replay_writes_exact_bytes_skips_empty_sessions_and_publishes_report(
    spark, source_of, export
):
    replay.replay_day(source_of(**RECORDING), export, MAY_9, LATER)
    assert list(read_documents(export.folder)) == [REPLAY_PATH]
    assert Path(export.folder, REPLAY_PATH).read_text() == REPLAY_TEXT
    digest = hashlib.sha256(REPLAY_TEXT.encode()).hexdigest()
    assert collect_sorted_rows(
        DeliveryQueue(spark, export).read(), "path", "sha256"
    ) == [(REPLAY_PATH, digest)]
    report_df = read_published(spark, export.table_folder("replay_reports/2026-05-09"))
    assert collect_sorted_rows(report_df, "session_id", "aircraft", "path") == [
        (1, 2, REPLAY_PATH),
        (2, 0, None),
    ]


def test_replay_rerun_overwrites_partial_day_and_preserves_other_days(
    spark, source_of, export
):
    source = source_of(**RECORDING)
    replay.replay_day(source, export, MAY_8, LATER)
    other_day_markers = get_write_markers(export.folder)
    replay.replay_day(source, export, MAY_9, at("05-09 00:20:00.25"))
    assert (
        Path(export.folder, REPLAY_PATH)
        .read_text()
        .startswith('{"now":1778286000.25,"messages":1,')
    )
    replay.replay_day(source, export, MAY_9, LATER)
    assert Path(export.folder, REPLAY_PATH).read_text() == REPLAY_TEXT
    assert other_day_markers.items() < get_write_markers(export.folder).items()
    assert get_queued_paths(spark, export) == [*other_day_markers, REPLAY_PATH]


def test_exports_empty_sessions_and_sessions_with_same_file_name(
    spark, source_of, export
):
    same_name_session = session(3, at("05-08 23:00:00.5"), at("05-09 00:00"))
    export_sessions(
        source_of(
            **RECORDING
            | {"sessions": [*scenario.SESSIONS, same_name_session], "messages": None}
        ),
        export,
    )
    documents = read_documents(export.folder)
    assert {path: hexes(document) for path, document in documents.items()} == {
        FIRST_SESSION_PATH: ["abc123", "def456", "aaa000"],
        SECOND_SESSION_PATH: [],
        "sessions/3/aircraft_20260508_230000UTC.json": ["aaa000"],
    }
    assert {document["messages"] for document in documents.values()} == {0}
    assert get_queued_paths(spark, export) == sorted(documents)


def test_incremental_export_writes_only_newly_ended_sessions(source_of, export):
    source = source_of(**RECORDING | {"sessions": scenario.SESSIONS[:1]})
    export_sessions(source, export, only_new=True)
    initial_markers = get_write_markers(export.folder)
    append_parquet_file(source.folder, SESSIONS, scenario.SESSIONS[1:])
    assert collect_sorted_rows(
        export_sessions(source, export, only_new=True).headers, "session_id"
    ) == [(2,)]
    assert export_sessions(source, export, only_new=True).headers.isEmpty()
    assert (
        list(initial_markers) == [FIRST_SESSION_PATH]
        and initial_markers.items() < get_write_markers(export.folder).items()
    )


def test_gap_export_writes_aircraft_seen_between_sessions(spark, source_of, export):
    range_options = {"first": MAY_8, "last": MAY_10, "zone": "UTC", "as_of": LATER}
    gap_export(
        spark, source_of(**RECORDING).folder, output=export.folder, **range_options
    )
    path = "gaps/2026-05-09/1778288400000000/aircraft_gap_20260509_010000UTC.json"
    entry = {"hex": "fff999", "type": "adsb_icao", "seen": 32400.0}
    assert read_documents(export.folder) == {
        path: {"now": 1778320800.0, "messages": 1, "aircraft": [entry]}
    }
    assert get_queued_paths(spark, export) == [path]


def test_retention_keeps_newest_duplicate_latest_file_and_non_documents(spark):
    files = [
        ("a/.aircraft.json.1.tmp", "05-30 00:00", "{", "leftover", None),
        ("a/.aircraft.json.2.tmp", "05-31 00:00", "{", "keep", None),
        ("a/aircraft.json", "01-01 00:00", "{}", "keep", None),
        ("a/aircraft_1.json", "05-24 23:59", "{}", "expired", None),
        ("a/aircraft_2.json", "05-25 00:00", "{}", "copy", "b/aircraft_replay_2.json"),
        ("a/aircraft_3.json", "05-25 00:00", None, "keep", None),
        ("a/aircraft_4.json", "05-26 00:00", "", "keep", None),
        ("a/notes.txt", "05-31 00:00", "{}", "keep", None),
        ("b/aircraft_replay_2.json", "05-26 00:00", "{}", "keep", None),
    ]
    rows = [
        {"path": path, "modified_at": at(modified_at), "body": body}
        for path, modified_at, body, *_ in files
    ]
    plan_df = plan_retention(create_df(spark, ARCHIVE, rows), LATER, keep_days=7)
    assert collect_sorted_rows(plan_df, "path", "verdict", "same_as") == [
        (path, *outcome) for path, _, _, *outcome in files
    ]


@pytest.mark.parametrize("dataset", ["recorded", "awkward"])
def test_files_and_payload_rows_contain_all_entry_fields(
    spark, spark_options, request, export, dataset
):
    spark_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    tables = request.getfixturevalue(dataset)
    export_sessions(ParquetFolderSource(spark, tables), export)
    documents = {
        int(path.split("/")[1]): document
        for path, document in read_documents(export.folder).items()
    }

    query = f"""SELECT *, {sql.seen("window_end")} AS seen, if(lat IS NULL, NULL, seen) AS seen_pos
        FROM {sql.entries(sql.ENDED_WINDOWS, "session_id")} ORDER BY entry_no"""
    expected = {session_id: [] for session_id in documents}
    for row in run_sql(query, tables).to_pylist():
        non_null_fields = [
            (name, row[name]) for name in ENTRY_FIELDS if row[name] is not None
        ]
        expected[row["session_id"]].append(
            [
                (name, value if value == value else "NaN")
                for name, value in non_null_fields
            ]
        )
    actual = {
        session_id: [list(entry.items()) for entry in document["aircraft"]]
        for session_id, document in documents.items()
    }
    assert actual == expected

    rows = plans.serialize_payloads(spark, tables).collect()
    assert {row.session_id: json.loads(row.document) for row in rows} == documents
    assert all(
        [entry.hex for entry in row.aircraft] == hexes(documents[row.session_id])
        for row in rows
    )


def test_concatenated_payload_parts_match_exported_document(spark, source_of, export):
    start = at("05-09 10:00")
    middle = at("05-09 10:30")
    end = at("05-09 11:00")
    rows = [snapshot(i, f"{i:06X}", start if i else middle) for i in range(5001)]
    sessions = [session(1, end, end), session(2, start, middle), session(3, start, end)]
    source = source_of(snapshots=rows, sessions=sessions)
    export_sessions(source, export)
    parts = collect_sorted_rows(
        plans.serialize_payloads(spark, source.folder),
        "session_id",
        "part_no",
        "document",
        "aircraft",
    )
    assert [(*row[:2], len(row[3])) for row in parts] == [
        (1, 1, 0),
        (2, 1, 5000),
        (3, 1, 5000),
        (3, 2, 1),
    ]
    for path in Path(export.folder).glob("sessions/*/*.json"):
        assert (
            "".join(row[2] for row in parts if row[0] == int(path.parent.name)) + "\n"
            == path.read_text()
        )


def test_future_dated_snapshots_are_pruned_before_poll_join(spark):
    minute = timedelta(minutes=1)
    stored_times = [LATER + i * minute / 30 for i in range(3000)]
    rows = [
        snapshot(i, "F0BEAC", stored_at + 40_000 * minute, stored_at=stored_at)
        for i, stored_at in enumerate(stored_times)
    ]
    polls = [{"tick_id": i, "polled_at": LATER + i * minute} for i in range(200)]
    joined_df = join_snapshots_to_polls(
        create_df(spark, SNAPSHOTS, rows), create_df(spark, POLLS, polls), 60_000_000
    )
    assert collect_sorted_rows(joined_df, "tick_id", "snapshot_id") == [
        (tick, min(30 * tick, 2999)) for tick in range(200)
    ]


def test_audit_distinguishes_missing_corrupt_and_modified_documents(
    spark, source_of, tmp_path, export
):
    settings = replace(export, folder=str(tmp_path / "a folder"), zone="Asia/Kathmandu")
    sessions = [
        session(session_id, at("05-08 23:00"), at("05-09 01:00"))
        for session_id in range(6)
    ]
    export_sessions(source_of(**RECORDING | {"sessions": sessions}), settings)
    _, missing_path, truncated_path, modified_path, empty_path, malformed_path = sorted(
        Path(settings.folder).glob("sessions/*/*.json")
    )
    # Simulate file loss, modification and corruption.
    missing_path.unlink()
    truncated_path.write_text(truncated_path.read_text()[:50])
    modified_path.write_text(modified_path.read_text().replace("abc123", "abc124"))
    empty_path.write_text("")
    malformed_path.write_text(malformed_path.read_text().replace('"squawk":', "squawk"))
    findings = [
        finding
        for _, finding in collect_sorted_rows(
            audit_exports(spark, settings), "path", "finding"
        )
    ]
    assert findings == ["intact", "missing", "broken", "altered", "broken", "broken"]


def test_interrupted_write_preserves_existing_document(tmp_path):
    (tmp_path / "aircraft.json").write_text("earlier")
    with pytest.raises(InterruptedError), replacing(
        str(tmp_path), "aircraft.json"
    ) as output:
        output.write(b"half of a")
        raise InterruptedError
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "aircraft.json": "earlier"
    }


def test_poll_writes_session_file_and_latest_file(spark, source_of, tmp_path, export):
    folder = str(tmp_path / "a folder")
    settings = replace(
        export, folder=folder, prefix="sky", zone="America/New_York", max_age_seconds=30
    )
    export_rolling(source_of(**RECORDING), settings, at("05-09 00:59:45"))
    documents = read_documents(settings.folder)
    assert set(documents) == {"sessions/1/sky_20260508_190000EDT.json", "aircraft.json"}
    for document in documents.values():
        assert document["messages"] == 5
        assert [(entry["hex"], entry["seen"]) for entry in document["aircraft"]] == [
            ("fff999", 0.0),
            ("abc123", 15.0),
        ]
    assert get_queued_paths(spark, settings) == []


def test_poll_export_requires_session_but_allows_zero_aircraft(source_of, export):
    source = source_of(**RECORDING)
    assert collect_sorted_rows(
        export_rolling(source, export, at("05-09 01:00:45")), "hex"
    ) == [("fff999",)]
    assert read_documents(export.folder) == {}
    export_rolling(source, replace(export, latest_name=None), at("05-09 10:30"))
    assert read_documents(export.folder) == {
        SECOND_SESSION_PATH: {"now": 1778322600.0, "messages": 5, "aircraft": []}
    }


def test_interrupted_backfill_resumes_and_rerun_overwrites_only_its_range(
    source_of, export, monkeypatch
):
    source = source_of(**RECORDING)
    replay_payloads = replay.replay_payloads
    step_counter = count(1)

    def fail_on_second_step(*args):
        if next(step_counter) == 2:
            raise InterruptedError
        return replay_payloads(*args)

    monkeypatch.setattr(replay, "replay_payloads", fail_on_second_step)
    with pytest.raises(InterruptedError):
        backfill(source, export, MAY_8, MAY_10, LATER, days_per_step=1)
    first_day_markers = get_write_markers(export.folder)
    manifest_df = backfill(source, export, MAY_8, MAY_10, LATER)
    assert collect_sorted_rows(manifest_df, "local_day", "aircraft", "first_hex") == [
        (MAY_8, 1, "aaa000"),
        (MAY_9, 2, "abc123"),
    ]
    assert Path(export.folder, REPLAY_PATH).read_text() == REPLAY_TEXT

    append_parquet_file(
        source.folder, SNAPSHOTS, [snapshot(6, "BBB111", at("05-09 00:59:59"))]
    )
    manifest_df = backfill(source, export, MAY_9, MAY_10, LATER)
    assert collect_sorted_rows(manifest_df, "local_day", "aircraft", "first_hex") == [
        (MAY_9, 3, "bbb111")
    ]
    both_days_markers = get_write_markers(export.folder)
    assert (
        len(first_day_markers) == 1
        and first_day_markers.items() < both_days_markers.items()
    )

    backfill(source, export, MAY_8, MAY_10, LATER)
    assert both_days_markers.items().isdisjoint(
        get_write_markers(export.folder).items()
    )


def test_backfill_cleans_up_intermediate_data(spark, source_of, export):
    shared_folder = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(shared_folder.rglob("*"))
    assert backfill(source_of(**RECORDING), export, MAY_8, MAY_9, LATER).count() == 2
    assert set(shared_folder.rglob("*")) <= paths_before


def test_exports_valid_requests_and_reports_rejection_reasons(spark, source_of, export):
    request_params = [
        ("2026-05-09", None),
        ("2026-05-09", "UTC"),
        ("2026-05-32", None),
        ("20260509", "UTC"),
        ("never", "PST"),
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": LATER,
            "day_text": day,
            "time_zone": zone,
        }
        for request_id, (day, zone) in enumerate(request_params)
    ]
    run_requests(
        source_of(**RECORDING), create_df(spark, REPLAY_REQUESTS, requests), export
    )
    report_df = read_published(spark, export.table_folder("request_report"))
    assert collect_sorted_rows(
        report_df, "request_id", "status", "sessions_found", "documents"
    ) == [
        (0, "done", 2, 1),
        (1, "done", 2, 1),
        (2, "bad_date", None, None),
        (3, "bad_date", None, None),
        (4, "bad_zone", None, None),
    ]
    paths = [
        f"requests/{request_id}/1/{Path(REPLAY_PATH).name}" for request_id in (0, 1)
    ]
    assert read_documents(export.folder) == dict.fromkeys(
        paths, json.loads(REPLAY_TEXT)
    )


def test_repair_rewrites_only_stale_sessions_and_is_idempotent(
    spark, source_of, export
):
    source = source_of(**RECORDING)
    exported_entries = ExportedEntries(spark, export)
    exported_entries.record_first_exports(source)
    superseded = snapshot(6, "ABC123", at("05-09 00:20"), stored_at=LATER)
    append_parquet_file(
        source.folder,
        SNAPSHOTS,
        [superseded, snapshot(7, "BBB111", at("05-09 10:30"), stored_at=LATER)],
    )

    assert [tuple(row) for row in exported_entries.repair(source).collect()] == [
        (2, 1, 0, 1, 1, 0, 0)
    ]
    assert collect_sorted_rows(
        exported_entries.read(), "session_id", "snapshot_id"
    ) == [(1, 1), (1, 3), (1, 4), (2, 7)]
    assert hexes(read_documents(export.folder)[SECOND_SESSION_PATH]) == ["bbb111"]
    assert get_queued_paths(spark, export) == [SECOND_SESSION_PATH]

    paths_before = set(Path(export.folder).rglob("*"))
    markers_before = get_write_markers(export.folder)
    exported_entries.record_first_exports(source)
    assert exported_entries.repair(source).isEmpty()
    assert (set(Path(export.folder).rglob("*")), get_write_markers(export.folder)) == (
        paths_before,
        markers_before,
    )


def test_repair_can_remove_all_session_entries(spark, source_of, export):
    json_icao_snapshot = snapshot(
        1, None, at("05-09 10:10"), snapshot='{"icao": "ABC123"}'
    )
    missing_icao_snapshot = snapshot(2, None, at("05-09 10:20"), stored_at=LATER)
    source = source_of(
        sessions=scenario.SESSIONS,
        snapshots=[json_icao_snapshot, missing_icao_snapshot],
    )
    exported_entries = ExportedEntries(spark, export)
    exported_entries.record_first_exports(source)
    assert collect_sorted_rows(
        exported_entries.repair(source), "aircraft_before", "aircraft_after"
    ) == [(1, 0)]
    assert exported_entries.read().isEmpty()
