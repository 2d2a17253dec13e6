"""Deliver finalized documents to an external service and record each outcome in a ledger."""

import logging
import math
import time
from collections import Counter
from collections.abc import Callable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.operators.joins import broadcast_if_small
from airledger.settings import ExportSettings
from airledger.sinks.documents import DeliveryQueue
from airledger.sinks.tables import VersionedTable, upsert_by
from airledger.sinks.transports import REPORT_SCHEMA, DocumentSender
from airledger.sources.archive import document_kind, file_name, parse_documents, verdict
from airledger.workspace import list_child_names, qualify_path, scratch_folder

logger = logging.getLogger(__name__)

DEFAULT_CONNECTIONS = 4

_LEDGER_SCHEMA = from_arrow_schema(REPORT_SCHEMA)

# Called with a success flag and a one-line status message.
StatusCallback = Callable[[bool, str], None]


def notify(callback: Callable[..., None] | None, *args: object) -> None:
    """Invoke ``callback`` if set. Exceptions are logged and suppressed so that reporting cannot fail the job."""
    try:
        if callback:
            callback(*args)
    except Exception:
        logger.warning("A report could not be passed on", exc_info=True)


class Deliveries:
    """Sends documents that have not been accepted yet and records the outcomes from :class:`DocumentSender`.

    Documents are keyed by path and content digest, so a modified document is resent and an unchanged
    one is not. Executors send in steps, and each step is committed immediately, so a failed run repeats
    at most one step. A repeated step or a lost executor can cause duplicate deliveries, so transports
    include the digest as an idempotency key for the service.

    Args:
        connections: The number of concurrent sends; set this according to the service's limits.
        health_check: Called after each run that sent documents, with whether all of them were accepted.
        on_outcome: Called for each document with its file name, aircraft count and any failure reason.
        step_size: The maximum number of documents sent per connection in one step.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sender: DocumentSender,
        connections: int = DEFAULT_CONNECTIONS,
        health_check: StatusCallback | None = None,
        on_outcome: StatusCallback | None = None,
        step_size: int = 250,
    ):
        self.spark = spark
        self.sender = sender
        self.connections = connections
        self.health_check = health_check
        self.on_outcome = on_outcome
        self.step_size = step_size
        self._ledger = VersionedTable(
            spark, folder, _LEDGER_SCHEMA, merge=upsert_by("path", "sha256")
        )

    def read(self) -> DataFrame:
        """Return the latest delivery outcome for each document."""
        return self._ledger.read()

    def deliver_queue(self, settings: ExportSettings, *, retry: bool = True) -> bool:
        """Send pending documents from the delivery queue and return whether all of them were accepted.

        If ``retry`` is false, documents with any recorded outcome are skipped.
        """
        pending_df = self._due(DeliveryQueue(self.spark, settings).read(), retry)
        return self._send(
            pending_df.repartition(self.connections),
            qualify_path(self.spark, settings.folder),
        )

    def deliver_archive(self, files: DataFrame) -> bool:
        """Send an archive's pending session and replay documents and return whether all of them were accepted.

        Invalid documents are recorded as failed without being sent.
        """
        documents = files.where(document_kind().isin("session", "replay")).select(
            "path",
            F.sha2(F.coalesce("body", F.lit("")), 256).alias("sha256"),
            file_name().alias("file_name"),
            "body",
        )
        validated_df = parse_documents(self._due(documents, retry=True)).select(
            "path",
            "sha256",
            "file_name",
            F.col("body").cast("binary"),
            F.nullif(verdict(), F.lit("ok")).alias("flaw"),
            F.array_size("aircraft").alias("aircraft"),
        )
        return self._send(validated_df, None)

    def _due(self, documents: DataFrame, retry: bool) -> DataFrame:
        processed_df = (
            self.read().where(F.col("outcome") == "accepted") if retry else self.read()
        )
        keys = processed_df.select("path", "sha256")
        return documents.join(
            broadcast_if_small(keys, keys.count()), keys.columns, "left_anti"
        )

    def _send(self, documents: DataFrame, folder: str | None) -> bool:
        """Spool documents to small files without a shuffle, then send one file per connection in each step."""
        outcome_counts, is_finished = Counter(), True
        not_before = (
            self._ledger.read_last_batch().agg(F.max("not_before")).first()[0] or 0.0
        )
        with scratch_folder(self.spark, "deliveries") as spool:
            documents.write.options(maxRecordsPerFile=self.step_size).parquet(
                spool, mode="append"
            )
            files = [
                f"{spool}/{name}"
                for name in list_child_names(self.spark, spool)
                if name.endswith(".parquet")
            ]
            reader = self.spark.read.schema(documents.schema)
            for step_files in (
                []
                if reader.parquet(spool).isEmpty()
                else batched(files, self.connections)
            ):
                if (
                    wait_seconds := not_before - time.time()
                ) > self.sender.max_pause_seconds:
                    logger.warning(
                        "Deliveries are put off: the service asks for another %d seconds",
                        wait_seconds,
                    )
                    is_finished = False
                    break
                time.sleep(max(wait_seconds, 0))
                for report in self._send_step(reader.parquet(*step_files), folder):
                    outcome_counts[report.outcome] += 1
                    not_before = max(not_before, report.not_before or 0.0)
                    self._report(report)
        all_accepted = is_finished and outcome_counts.keys() <= {"accepted"}
        if outcome_counts:
            summary = ", ".join(
                f"{count} {outcome}"
                for outcome, count in sorted(outcome_counts.items())
            )
            logger.log(
                logging.INFO if all_accepted else logging.WARNING,
                "Deliveries: %s",
                summary,
            )
            notify(self.health_check, all_accepted, summary)
        return all_accepted

    def _send_step(self, documents: DataFrame, folder: str | None) -> list[Row]:
        coalesced_df = documents.coalesce(self.connections)
        self._ledger.append(
            coalesced_df.mapInArrow(
                partial(self.sender.send_all, folder), _LEDGER_SCHEMA
            )
        )
        self._ledger.discard_own_history()
        return self._ledger.read_last_batch().collect()

    def _report(self, report: Row) -> None:
        is_accepted = report.outcome == "accepted"
        message = (
            f"{report.file_name} with {report.aircraft or 0} aircraft: {report.outcome}"
        )
        if not is_accepted:
            message += f" ({report.status or 'no reply'}: {report.detail})"
            logger.warning("%s", message)
        notify(self.on_outcome, is_accepted, message)


class DeliveryWorker:
    """Polls the delivery queue, sending new documents immediately and retrying failed deliveries after a delay.

    Deliveries that failed before the worker started are retried on its first call. If ``retry_seconds`` is
    ``None``, documents with a recorded outcome are never resent.
    """

    def __init__(
        self,
        deliveries: Deliveries,
        settings: ExportSettings,
        retry_seconds: float | None = 600.0,
    ):
        self.deliveries = deliveries
        self.settings = settings
        self.retry_seconds = retry_seconds
        self._queue = DeliveryQueue(deliveries.spark, settings)
        self._seen_batches: set[str] = set()
        self._refused_at: float | None = None

    def deliver_if_due(self) -> bool:
        """Send any due documents and return whether all documents handled by this worker have been accepted.

        Cheap enough to call on every poll.
        """
        latest_batches = self._queue.last_batches()
        no_failures = self._refused_at is None
        elapsed_seconds = (
            math.inf if no_failures else time.monotonic() - self._refused_at
        )
        retry = self.retry_seconds is not None and elapsed_seconds >= self.retry_seconds
        if latest_batches != self._seen_batches or (retry and not no_failures):
            all_accepted = self.deliveries.deliver_queue(self.settings, retry=retry)
            self._seen_batches = latest_batches
            if retry or no_failures:
                self._refused_at = None if all_accepted else time.monotonic()
        return self._refused_at is None
