"""Ways of handing a document to an outside service, for use inside tasks.

This module travels to the executors by value, so they need nothing installed beyond PyArrow.
"""

import io
import json
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz
from functools import partial
from http import HTTPStatus
from http.client import HTTPException
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib import request
from urllib.parse import quote

import pyarrow as pa
from pyspark import cloudpickle

from airledger.sinks.files import open_file, replacing

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK_BYTES = 1 << 20
_MAX_REPLY_BYTES = 1 << 20
_MAX_DETAIL_CHARACTERS = 500
_RETRY_AFTER_STATUSES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)

# How a document fared. It is not to be sent again before the epoch seconds ``not_before``, where the service said so.
REPORT_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sha256": pa.string(),
        "file_name": pa.string(),
        "outcome": pa.string(),
        "status": pa.int32(),
        "detail": pa.string(),
        "attempts": pa.int32(),
        "aircraft": pa.int64(),
        "not_before": pa.float64(),
    }
)


class HttpResponse(NamedTuple):
    """A service's HTTP status, or ``None`` if it gave no answer, its text, and the seconds it asks to be left alone."""

    status: int | None
    text: str
    retry_after: float = 0.0


# Takes a document's file name, content and SHA-256; answers with a reply, or with just its status and text.
Transport = Callable[[str, BinaryIO, str], HttpResponse | tuple[int, str]]


def _iter_chunks(content: BinaryIO) -> Iterator[bytes]:
    return iter(partial(content.read, _CHUNK_BYTES), b"")


def _http_post(
    url: str, body: Iterable[bytes] | bytes, headers: dict[str, str], timeout: float
) -> HttpResponse | tuple[int, str]:
    """POST without following redirects, which would lose the body and pass the key on to another host."""
    opener = request.OpenerDirector()
    for handler in (
        request.ProxyHandler(),
        request.HTTPHandler(),
        request.HTTPSHandler(),
        request.UnknownHandler(),
    ):
        opener.add_handler(handler)
    with opener.open(
        request.Request(url, body, headers, method="POST"), timeout=timeout
    ) as response:
        status = response.status
        text = response.read(_MAX_REPLY_BYTES).decode(errors="replace")
        if status in _RETRY_AFTER_STATUSES:
            return HttpResponse(
                status,
                text,
                _parse_retry_after(response.headers.get("Retry-After", "")),
            )
        return status, text


def _parse_retry_after(retry_after: str) -> float:
    """The header holds either seconds or a date. Anything else asks for no pause."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    date = parsedate_tz(retry_after)
    return max(mktime_tz(date) - time.time(), 0.0) if date else 0.0


@dataclass(frozen=True)
class HttpUpload:
    """Posts a document as the form field ``file``, with the key in the header ``X-API-Key``."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __call__(
        self, file_name: str, content: BinaryIO, sha256: str
    ) -> HttpResponse | tuple[int, str]:
        boundary = uuid.uuid4().hex
        opening = (
            f"--{boundary}\r\n"
            f'Content-Disposition: form-data; name="file"; filename="{quote(file_name, safe="+")}"\r\n'
            "Content-Type: application/json\r\n\r\n"
        ).encode()
        closing = f"\r\n--{boundary}--\r\n".encode()
        headers = {
            "Content-Type": f"multipart/form-data; boundary={boundary}",
            "Content-Length": str(
                len(opening) + content.seek(0, io.SEEK_END) + len(closing)
            ),
            "Idempotency-Key": sha256,
            "X-API-Key": self.api_key,
        }
        content.seek(0)
        return _http_post(
            self.url,
            chain([opening], _iter_chunks(content), [closing]),
            headers,
            self.timeout_seconds,
        )


@dataclass(frozen=True)
class DropFolderTransport:
    """Leaves a document at ``<folder>/<sha256>/<file name>``, for a service that collects files.

    The executors write there, so on a cluster ``folder`` must be a URI of shared storage, or mounted on all of them.
    """

    folder: str

    def __call__(
        self, file_name: str, content: BinaryIO, sha256: str
    ) -> tuple[int, str]:
        path = f"{sha256}/{file_name}"
        with replacing(self.folder, path) as output:
            for chunk in _iter_chunks(content):
                output.write(chunk)
        return HTTPStatus.CREATED, json.dumps({"path": path})


@dataclass(frozen=True)
class HealthCheck:
    """Tells a monitoring service how a run of deliveries went: at ``url``, or at ``url/fail``."""

    url: str = field(repr=False)
    timeout_seconds: float = 10.0

    def __call__(self, succeeded: bool, message: str) -> None:
        with suppress(OSError, HTTPException):
            _http_post(
                self.url if succeeded else f"{self.url}/fail",
                message.encode(),
                {},
                self.timeout_seconds,
            )


@dataclass(frozen=True)
class DocumentSender:
    """Sends documents one by one, and tries again, after ever longer pauses, while that may help.

    A document is ``accepted``, ``rate_limited``, ``failed`` with any other status, or an ``error`` without a
    usable reply. A pause that the service asks for holds for the following documents too. If it is longer
    than ``max_pause_seconds``, they are not sent, and count as rate limited.

    Attributes:
        expects_json: Whether success has to be confirmed in JSON, unlike the page of a proxy in between.
    """

    transport: Transport
    max_attempts: int = 3
    first_pause_seconds: float = 1.0
    max_pause_seconds: float = 60.0
    expects_json: bool = False

    def send_all(
        self, folder: str | None, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a :data:`REPORT` on each document.

        Documents without a ``body`` are read from their ``path`` in ``folder``. One with a ``flaw`` is not sent.
        """
        not_before = 0.0
        for batch in batches:
            reports = []
            for document in batch.to_pylist():
                reports.append(document | self._send(folder, document, not_before))
                not_before = reports[-1].get("not_before") or not_before
            yield pa.RecordBatch.from_pylist(reports, REPORT_SCHEMA)

    def hand_over(self, document: dict, content: BinaryIO) -> HttpResponse:
        """Make one attempt."""
        return HttpResponse(
            *self.transport(document["file_name"], content, document["sha256"])
        )

    def _send(self, folder: str | None, document: dict, not_before: float) -> dict:
        if document.get("flaw"):
            return {"outcome": "failed", "detail": document["flaw"], "attempts": 0}
        report = {
            "outcome": "rate_limited",
            "detail": "held back",
            "attempts": 0,
            "not_before": not_before,
        }
        pause = not_before - time.time()
        while (
            pause <= self.max_pause_seconds and report["attempts"] < self.max_attempts
        ):
            time.sleep(max(pause, 0))
            reply = self._try_once(folder, document)
            pause = max(
                reply.retry_after, self.first_pause_seconds * 2 ** report["attempts"]
            )
            report = {
                "outcome": self._outcome(reply),
                "status": reply.status,
                "detail": reply.text[:_MAX_DETAIL_CHARACTERS],
                "attempts": report["attempts"] + 1,
                "not_before": (
                    time.time() + reply.retry_after if reply.retry_after else None
                ),
            }
            if (
                reply.status not in (None, HTTPStatus.TOO_MANY_REQUESTS)
                and reply.status < 500
            ):
                break
        return report

    def _try_once(self, folder: str | None, document: dict) -> HttpResponse:
        try:
            with (
                io.BytesIO(document["body"])
                if "body" in document
                else open_file(folder, document["path"])
            ) as content:
                return self.hand_over(document, content)
        except (OSError, HTTPException) as error:
            return HttpResponse(None, repr(error))

    def _outcome(self, reply: HttpResponse) -> str:
        if reply.status is None:
            return "error"
        if reply.status == HTTPStatus.TOO_MANY_REQUESTS:
            return "rate_limited"
        if reply.status not in range(200, 300):
            return "failed"
        return "error" if self.expects_json and not _is_json(reply.text) else "accepted"


def _is_json(text: str) -> bool:
    try:
        json.loads(text)
    except ValueError:
        return False
    return True
