"""Supervision of live mode, with retries for failed polls and deliveries."""

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from airledger.settings import ExportSettings
from airledger.sinks.delivery import DeliveryWorker, Deliveries, StatusCallback
from airledger.sinks.transports import DocumentSender
from airledger.sources.tables import RecordingSource
from airledger.streaming.live import LiveExport
from airledger.streaming.polls import SessionTransitionJob, read_clock_poll_stream

logger = logging.getLogger(__name__)

DEFAULT_MAX_ERRORS = 10

_CATCH_UP_PAUSE_SECONDS = 0.5


def run_live_export(
    job: SessionTransitionJob,
    refresh_seconds: float | None,
    max_errors: int,
    deliver: Callable[[], object],
    polls: DataFrame | None = None,
) -> None:
    """Run ``job`` on ``polls`` (the clock stream by default), calling ``deliver`` periodically and at the end.

    Runs until interrupted if ``refresh_seconds`` is set, and otherwise until all available polls are processed.
    A failed poll is retried from the checkpoint, and polling continues when ``deliver`` raises. Either
    kind of error aborts the run only after ``max_errors`` consecutive failures of that kind.
    """
    stream = read_clock_poll_stream(job.source.spark) if polls is None else polls
    failed_polls = failed_deliveries = 0
    query = job.start(stream, refresh_seconds)
    try:
        while True:
            time.sleep(refresh_seconds or _CATCH_UP_PAUSE_SECONDS)
            is_terminated = not query.isActive
            try:
                deliver()
                failed_deliveries = 0
            except Exception as error:
                failed_deliveries += 1
                _handle_failure("Delivery", error, failed_deliveries, max_errors)
            try:
                if is_terminated:
                    query.awaitTermination()
            except StreamingQueryException as error:
                failed_polls = 1 if query.lastProgress else failed_polls + 1
                _handle_failure("Poll", error, failed_polls, max_errors)
                query = job.start(stream, refresh_seconds)
            else:
                if is_terminated and not failed_deliveries:
                    return
    finally:
        query.stop()


def catch_up_and_deliver(
    source: RecordingSource,
    settings: ExportSettings,
    polls: DataFrame,
    sender: DocumentSender,
    max_errors: int = DEFAULT_MAX_ERRORS,
    monitor: StatusCallback | None = None,
) -> DataFrame:
    """Run live mode on the available ``polls``, and send each finalized document that has no recorded outcome.

    Returns:
        One row per finalization so far, with its poll and session IDs, ``outcome``, ``http_status`` and ``aircraft``.
    """
    job = LiveExport(source, settings, monitor and partial(monitor, True))
    deliveries = Deliveries(
        source.spark, settings.table_folder("deliveries"), sender, on_outcome=monitor
    )
    run_live_export(
        job,
        None,
        max_errors,
        DeliveryWorker(deliveries, settings, retry_seconds=None).deliver_if_due,
        polls,
    )
    outcomes = (
        deliveries.read()
        .select("path", "outcome", "status")
        .withColumnRenamed("status", "http_status")
    )
    return (
        job.table.read()
        .join(outcomes, "path")
        .select("tick_id", "session_id", "outcome", "http_status", "aircraft")
    )


def _handle_failure(
    step: str, error: Exception, consecutive_failures: int, max_errors: int
) -> None:
    logger.error(
        "%s failed (%d of at most %d in a row)",
        step,
        consecutive_failures,
        max_errors,
        exc_info=error,
    )
    if consecutive_failures >= max_errors:
        raise error
