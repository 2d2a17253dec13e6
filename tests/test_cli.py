"""Test the CLI, which runs a replay when given a date and defaults to live mode."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airledger import cli
from airledger.plans.__main__ import main as run_query
from airledger.schemas import REPLAY_REQUESTS, SESSIONS
from airledger.sinks.transports import DropFolderTransport
from airledger.streaming.live import LiveExport
from tests.builders import (
    append_parquet_file,
    read_documents,
    collect_sorted_rows,
    session,
    snapshot,
)
from tests.scenario import RECORDING, REPLAY_PATH, REPLAY_TEXT, hexes


def test_date_option_replays_and_delivers_day(source_of, export, tmp_path, monkeypatch):
    # The API key and URL are dummy values; a drop folder replaces the upload service.
    monkeypatch.setenv(cli.API_KEY_VARIABLE, "made-up-key")
    monkeypatch.setattr(
        cli, "HttpUpload", lambda url, key: DropFolderTransport(str(tmp_path / "drop"))
    )
    common_args = ["--tables", source_of(**RECORDING).folder, "--output", export.folder]
    assert (
        cli.main(
            [
                *common_args,
                "--date",
                "2026-05-09",
                "--upload-url",
                "https://service.invalid",
            ]
        )
        == 0
    )
    assert Path(export.folder, REPLAY_PATH).read_text() == REPLAY_TEXT
    assert [path.read_text() for path in tmp_path.glob("drop/*/*")] == [REPLAY_TEXT]

    cli.main(
        [
            *common_args,
            "--date",
            "2026-05-07",
            "--until",
            "2026-05-08",
            "--prefix",
            "sky",
        ]
    )
    assert set(read_documents(export.folder)) == {
        REPLAY_PATH,
        "replays/2026-05-08/1/sky_replay_20260508_230000UTC.json",
    }


def test_audit_fails_on_corrupt_document(source_of, export, caplog):
    cli.main(
        [
            "--tables",
            source_of(**RECORDING).folder,
            "--output",
            export.folder,
            "--date",
            "2026-05-09",
        ]
    )
    assert cli.main(["--audit", "--output", export.folder]) == 0
    # Simulate corruption by truncating the document.
    Path(export.folder, REPLAY_PATH).write_text(REPLAY_TEXT[:-3])
    assert cli.main(["--audit", "--output", export.folder]) == 1
    assert "Audit: 1 broken" in caplog.text


def test_requests_option_replays_request_table(source_of, export):
    request = {
        "request_id": 4,
        "requested_at": datetime(2026, 6, 1, tzinfo=timezone.utc),
        "day_text": "2026-05-09",
    }
    source = source_of(**RECORDING, requests=[request])
    cli.main(
        [
            "--tables",
            source.folder,
            "--output",
            export.folder,
            "--requests",
            source.path(REPLAY_REQUESTS),
        ]
    )
    assert (
        Path(export.folder, "requests/4/1", Path(REPLAY_PATH).name).read_text()
        == REPLAY_TEXT
    )


def test_rejected_delivery_is_logged_and_exits_nonzero(
    source_of, export, monkeypatch, caplog
):
    # The API key and URL are dummy values.
    monkeypatch.setenv(cli.API_KEY_VARIABLE, "made-up-key")
    monkeypatch.setattr(
        cli, "HttpUpload", lambda url, key: lambda *args: (403, "refused")
    )
    common_args = ["--tables", source_of(**RECORDING).folder, "--output", export.folder]
    assert (
        cli.main(
            [
                *common_args,
                "--date",
                "2026-05-09",
                "--upload-url",
                "https://service.invalid",
            ]
        )
        == 1
    )
    assert "Deliveries: 1 failed" in caplog.messages


def test_polls_at_current_time_when_date_is_omitted(source_of, export):
    now = datetime.now(timezone.utc)
    source = source_of(
        sessions=[session(1, now - timedelta(hours=1), None)],
        snapshots=[snapshot(1, "ABC123", now)],
    )
    args = [
        "--tables",
        source.folder,
        "--output",
        export.folder,
        "--max-age",
        "3600",
        "--once",
    ]
    cli.main(args)
    assert hexes(read_documents(export.folder)["aircraft.json"]) == ["abc123"]

    append_parquet_file(source.folder, SESSIONS, [session(2, now, None)])
    cli.main(args)
    assert [
        hexes(document)
        for document in read_documents(f"{export.folder}/outbox").values()
    ] == [["abc123"]]


def test_reads_options_from_file_and_reports_finalizations(
    source_of, export, tmp_path, monkeypatch
):
    reports = []
    monkeypatch.setattr(
        cli, "HealthCheck", lambda url: lambda *report: reports.append(report)
    )
    now = datetime.now(timezone.utc)
    source = source_of(sessions=[session(1, now - timedelta(hours=1), None)])
    args_file = tmp_path / "site.args"
    # The URL is a dummy value.
    args_file.write_text(
        f"--tables={source.folder}\n--output={export.folder}\n--health-url=https://health.invalid\n"
    )
    cli.main([f"@{args_file}", "--once"])
    assert reports == []

    append_parquet_file(source.folder, SESSIONS, [session(2, now, None)])
    cli.main([f"@{args_file}", "--once"])
    file_name = f"aircraft_{now - timedelta(hours=1):%Y%m%d_%H%M%S}UTC.json"
    assert reports == [(True, f"Finalized {file_name} with 0 aircraft")]


def test_live_mode_aborts_after_max_failures_and_recovers_on_restart(
    source_of, export, caplog
):
    source = source_of(sessions=None)
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        cli.run_live_export(LiveExport(source, export), 0.1, 3, deliver=lambda: None)
    assert sum("Poll failed" in message for message in caplog.messages) == 3

    def stop_once_written():
        if "aircraft.json" in read_documents(export.folder):
            raise InterruptedError

    append_parquet_file(
        source.folder,
        SESSIONS,
        [session(1, datetime(2020, 1, 1, tzinfo=timezone.utc), None)],
    )
    with pytest.raises(InterruptedError):
        cli.run_live_export(
            LiveExport(source, export), 0.5, 1, deliver=stop_once_written
        )
    assert not source.spark.streams.active


def test_runs_query_by_name_with_cli_options(
    spark, source_of, export, tmp_path, capsys
):
    tables = source_of(**RECORDING).folder
    save_path = str(tmp_path / "saved")
    options = [
        "--as-of",
        "2026-05-09T00:59:45Z",
        "--max-age-seconds",
        "10",
        "--output",
        export.folder,
    ]
    run_query(["live_snapshot", tables, *options, "--save", save_path])
    assert collect_sorted_rows(spark.read.parquet(save_path), "hex") == [("fff999",)]
    assert hexes(read_documents(export.folder)["aircraft.json"]) == ["fff999"]

    run_query(["document_names", tables, "--zones", "Asia/Dubai", "Europe/Berlin"])
    assert "Europe/Berlin" in capsys.readouterr().out


@pytest.mark.parametrize(
    "wrong",
    [
        ["--date", "2026-02-30"],
        ["--date", "20260509"],
        ["--date", ""],
        ["--zone", "America/New York"],
        ["--until", "2026-05-09"],
        ["--connections", "0"],
        ["--date", "2026-05-09", "--requests", "requests.parquet"],
        ["--upload-url", "https://service.invalid"],
    ],
)
def test_rejects_invalid_arguments(wrong, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit):
        cli.parse_arguments(["--tables", "in", "--output", "out", *wrong])
