"""Test document delivery and outcome tracking without opening network connections.

The URLs, API key and malformed bodies are synthetic test data.
"""

import hashlib
import io
import subprocess
import sys
import time
from contextlib import nullcontext
from email.parser import BytesParser
from email.utils import formatdate
from types import SimpleNamespace
from urllib import request

import pytest
from pyspark import cloudpickle

from airledger import schemas
from airledger.exports.sessions import export_sessions
from airledger.plans.archive import ARCHIVE_VALIDATION_SQL, document_delivery
from airledger.sinks.delivery import DeliveryWorker, Deliveries
from airledger.sinks.transports import (
    DropFolderTransport,
    HealthCheck,
    HttpUpload,
    HttpResponse,
    DocumentSender,
)
from tests.builders import (
    append_parquet_file,
    at,
    read_documents,
    create_df,
    snapshot,
    get_write_markers,
)
from tests.compare import assert_same_rows, run_sql
from tests.scenario import RECORDING, hexes

VALID_DOCUMENT = '{"now":1,"messages":0,"aircraft":[]}\n'


@pytest.fixture
def posts(monkeypatch):
    """Intercept and record outgoing HTTP requests, responding to each with status 200."""
    captured_requests = []

    def fake_open(opener, http_request, timeout):
        body = (
            http_request.data
            if isinstance(http_request.data, bytes)
            else b"".join(http_request.data)
        )
        captured_requests.append(
            SimpleNamespace(
                url=http_request.full_url, headers=http_request.headers, body=body
            )
        )
        return nullcontext(SimpleNamespace(status=200, read=lambda limit: b"thanks"))

    monkeypatch.setattr(request.OpenerDirector, "open", fake_open)
    return captured_requests


def test_records_outcomes_and_retries_only_unaccepted_documents(spark, tmp_path):
    def unreliable_transport(file_name, content, sha256):
        if file_name == "aircraft_down.json":
            raise ConnectionRefusedError
        return int(file_name[-8:-5]), "reply"

    names = [
        "aircraft_200.json",
        "aircraft_replay_201.json",
        "aircraft_429.json",
        "aircraft_400.json",
    ]
    names += [
        "aircraft_503.json",
        "aircraft_down.json",
        "aircraft.json",
        "aircraft_200.json.tmp",
    ]
    bodies = dict.fromkeys(names, VALID_DOCUMENT) | {
        "aircraft_cut.json": VALID_DOCUMENT[:9],
        "aircraft_null.json": None,
    }
    archive_df = create_df(
        spark,
        schemas.ARCHIVE,
        [{"path": f"a/{name}", "body": body} for name, body in bodies.items()],
    )
    reports = []

    def deliver(transport):
        sender = DocumentSender(transport, first_pause_seconds=0)
        deliveries = Deliveries(
            spark,
            str(tmp_path),
            sender,
            health_check=lambda *report: reports.append(report),
        )
        deliveries.deliver_archive(archive_df)
        return {
            row.file_name: (row.outcome, row.status, row.attempts)
            for row in deliveries.read().collect()
        }

    initial_outcomes = deliver(unreliable_transport)
    assert initial_outcomes == {
        "aircraft_200.json": ("accepted", 200, 1),
        "aircraft_replay_201.json": ("accepted", 201, 1),
        "aircraft_429.json": ("rate_limited", 429, 3),
        "aircraft_400.json": ("failed", 400, 1),
        "aircraft_503.json": ("failed", 503, 3),
        "aircraft_down.json": ("error", None, 3),
        "aircraft_cut.json": ("failed", None, 0),
        "aircraft_null.json": ("failed", None, 0),
    }
    retry_outcomes = {
        f"aircraft_{name}.json": ("accepted", 202, 1)
        for name in (429, 400, 503, "down")
    }
    assert deliver(lambda *args: (202, "")) == initial_outcomes | retry_outcomes
    assert reports == [
        (False, "2 accepted, 1 error, 4 failed, 1 rate_limited"),
        (False, "4 accepted, 2 failed"),
    ]


def create_valid_documents_df(spark, count):
    return create_df(
        spark,
        schemas.ARCHIVE,
        [
            {"path": f"a/aircraft_{n}.json", "body": VALID_DOCUMENT}
            for n in range(count)
        ],
    )


def test_failed_run_resumes_after_last_completed_batch(spark, tmp_path):
    def failing_transport(file_name, content, sha256):
        if file_name == "aircraft_5.json":
            raise RuntimeError("crash")
        return 200, ""

    def create_deliveries(transport):
        return Deliveries(
            spark, str(tmp_path), DocumentSender(transport), connections=1, step_size=2
        )

    archive_df = create_valid_documents_df(spark, 7).coalesce(1)
    with pytest.raises(Exception, match="crash"):
        create_deliveries(failing_transport).deliver_archive(archive_df)
    resumed = create_deliveries(lambda *args: (201, ""))
    assert resumed.deliver_archive(archive_df)
    assert [row.status for row in sorted(resumed.read().collect())] == [200] * 4 + [
        201
    ] * 3


def test_short_retry_after_waits_before_retrying(spark, tmp_path):
    request_times = []

    def rate_limited_transport(*args):
        request_times.append(time.time())
        return (
            (200, "")
            if request_times[-1] - request_times[0] >= 0.5
            else HttpResponse(429, "", retry_after=0.5)
        )

    deliveries = Deliveries(
        spark,
        str(tmp_path),
        DocumentSender(rate_limited_transport, first_pause_seconds=0),
    )
    assert deliveries.deliver_archive(create_valid_documents_df(spark, 1))
    assert deliveries.read().first().attempts == 2


def test_long_retry_after_defers_remaining_documents_and_later_runs(spark, tmp_path):
    archive_df = create_valid_documents_df(spark, 3).coalesce(1)
    for response in (HttpResponse(429, "", retry_after=3600), HttpResponse(200, "")):
        sender = DocumentSender(lambda *args, response=response: response)
        deliveries = Deliveries(
            spark, str(tmp_path), sender, connections=1, step_size=2
        )
        assert not deliveries.deliver_archive(archive_df)
        outcomes = [
            (row.outcome, row.attempts) for row in sorted(deliveries.read().collect())
        ]
        assert outcomes == [("rate_limited", 1), ("rate_limited", 0)]


def test_parses_retry_after_as_seconds_or_http_date(monkeypatch):
    for header, seconds in {
        "120": 120,
        formatdate(time.time() + 300, usegmt=True): 300,
        "soon": 0,
    }.items():
        fake_response = SimpleNamespace(
            status=429, read=lambda limit: b"", headers={"Retry-After": header}
        )
        monkeypatch.setattr(
            request.OpenerDirector,
            "open",
            lambda *_, timeout, fake_response=fake_response: nullcontext(fake_response),
        )
        response = HttpUpload("https://service.invalid", "made-up-key")(
            "a.json", io.BytesIO(), "digest"
        )
        assert response.retry_after == pytest.approx(seconds, abs=5)


def test_queued_documents_are_delivered_once_per_content_hash(
    spark, source_of, tmp_path, export
):
    source = source_of(**RECORDING)
    drop_folder = str(tmp_path / "drop")
    reports = []
    deliveries = Deliveries(
        spark,
        str(tmp_path / "ledger"),
        DocumentSender(DropFolderTransport(drop_folder)),
        health_check=lambda *report: reports.append(report),
    )
    export_sessions(source, export)
    deliveries.deliver_queue(export)
    initial_markers = get_write_markers(drop_folder)
    deliveries.deliver_queue(export)
    append_parquet_file(
        source.folder, schemas.SNAPSHOTS, [snapshot(6, "BBB111", at("05-09 10:30"))]
    )
    export_sessions(source, export)
    deliveries.deliver_queue(export)
    assert sorted(map(hexes, read_documents(drop_folder).values())) == [
        [],
        ["abc123", "def456", "aaa000"],
        ["bbb111"],
    ]
    assert initial_markers.items() < get_write_markers(drop_folder).items()
    assert reports == [(True, "2 accepted"), (True, "1 accepted")]


@pytest.mark.parametrize(("retry_seconds", "is_retried"), [(0, True), (3600, False)])
def test_worker_waits_before_retrying_rejected_documents(
    spark, source_of, export, retry_seconds, is_retried
):
    deliveries = Deliveries(
        spark,
        export.table_folder("deliveries"),
        DocumentSender(lambda *args: (403, "")),
    )
    worker = DeliveryWorker(deliveries, export, retry_seconds)
    assert worker.deliver_if_due()
    export_sessions(source_of(**RECORDING), export)
    assert not worker.deliver_if_due()
    deliveries.sender = DocumentSender(lambda *args: (200, ""))
    assert worker.deliver_if_due() == is_retried


@pytest.mark.parametrize("dataset", ["recorded", "awkward", "empty"])
def test_delivers_exactly_the_valid_finalized_archive_documents(
    spark, request, tmp_path, dataset
):
    tables = request.getfixturevalue(dataset)
    ledger_df = document_delivery(spark, tables, output=str(tmp_path))
    query = f"""
        SELECT path, sha256(coalesce(body, '')) AS sha256, if(verdict = 'ok', 'accepted', 'failed') AS outcome
        FROM ({ARCHIVE_VALIDATION_SQL}) NATURAL JOIN export_archive WHERE kind IN ('session', 'replay')"""
    assert_same_rows(
        ledger_df.select("path", "sha256", "outcome"), run_sql(query, tables)
    )
    delivered_hashes = {
        hashlib.sha256(path.read_bytes()).hexdigest()
        for path in tmp_path.glob("drop/*/*")
    }
    assert delivered_hashes == {
        row.sha256 for row in ledger_df.collect() if row.outcome == "accepted"
    }


def test_upload_sends_multipart_file_with_api_key_header(posts):
    upload = HttpUpload("https://service.invalid/upload", "made-up-key")
    assert upload(
        "aircraft_1+0545.json", io.BytesIO(VALID_DOCUMENT.encode()), "digest"
    ) == (200, "thanks")
    (post,) = posts
    form = BytesParser().parsebytes(
        f"Content-Type: {post.headers['Content-type']}\r\n\r\n".encode() + post.body
    )
    (part,) = form.get_payload()
    assert (
        part["Content-Disposition"]
        == 'form-data; name="file"; filename="aircraft_1+0545.json"'
    )
    assert (part.get_content_type(), part.get_payload()) == (
        "application/json",
        VALID_DOCUMENT,
    )
    assert (post.headers["X-api-key"], int(post.headers["Content-length"])) == (
        "made-up-key",
        len(post.body),
    )
    assert "made-up-key" not in repr(upload)


def test_pickled_task_code_runs_without_library_installed(tmp_path):
    senders = [
        DocumentSender(DropFolderTransport(str(tmp_path))),
        DocumentSender(HttpUpload("https://service.invalid", "made-up-key")),
    ]
    script = "import io, pickle, sys; pickle.load(sys.stdin.buffer)[0].transport('a.json', io.BytesIO(b'{}'), 'digest')"
    subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=cloudpickle.dumps(senders),
        cwd=tmp_path,
        check=True,
    )
    assert read_documents(str(tmp_path)) == {"digest/a.json": {}}


def test_health_check_posts_failures_to_fail_endpoint(posts):
    health_check = HealthCheck("https://monitor.invalid/job")
    health_check(True, "fine")
    health_check(False, "broken")
    assert [(post.url, post.body) for post in posts] == [
        ("https://monitor.invalid/job", b"fine"),
        ("https://monitor.invalid/job/fail", b"broken"),
    ]
