"""Live mode: export documents in response to a stream of polls."""

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from airledger.exports.polled import DueDocuments
from airledger.exports.rolling import read_recent_observations
from airledger.functions.times import SECOND, timestamp_literal, utc_datetime
from airledger.operators.naming import ExportArea, document_path, session_document_path
from airledger.operators.observations import get_latest_per_aircraft
from airledger.operators.payloads import build_rolling_payload
from airledger.operators.sessions import (
    find_finalizations,
    get_latest_poll,
    poll_sort_key,
)
from airledger.settings import ExportSettings
from airledger.sinks.delivery import notify
from airledger.sinks.documents import DeliveryQueue, write_documents
from airledger.sinks.tables import VersionedTable, upsert_by
from airledger.sources.tables import RecordingSource
from airledger.streaming.messages import IncrementalMessageCounter
from airledger.streaming.polls import (
    SessionTransitionJob,
    deserialize_poll,
    serialize_poll,
)

logger = logging.getLogger(__name__)

_FILES_SCHEMA = (
    "path string, kind string, tick_id long, session_id long, file_name string, "
    "window_start timestamp, polled_at timestamp, messages long, aircraft long"
)


class SessionFinalizer(SessionTransitionJob):
    """Writes and enqueues the full session document each time a session stops being current.

    A session can become current again and have its file overwritten, so the delivery queue references
    an immutable copy under ``outbox``. The job's table records the latest write of each file.

    Args:
        on_finalized: Called for each finalization with a message giving the file name and aircraft count.
            Its errors are ignored.
    """

    name = "session_finalizer"
    writes_rolling = False

    def __init__(
        self,
        source: RecordingSource,
        settings: ExportSettings,
        on_finalized: Callable[[str], None] | None = None,
    ):
        folder = settings.table_folder(self.name)
        files_table = VersionedTable(
            source.spark, f"{folder}/files", _FILES_SCHEMA, merge=upsert_by("path")
        )
        super().__init__(source, settings, folder, files_table)
        self.on_finalized = on_finalized
        self._messages = IncrementalMessageCounter(source, f"{folder}/message_files")

    def act(self, transitions_df: DataFrame, batch_name: str) -> None:
        """Write the documents, enqueue the finalized ones, and record the files. Each step is safe to retry."""
        is_finalization = F.col("transition").isin("rotate", "close")
        candidates_df = transitions_df.filter(
            is_finalization
            | (F.col("session_id").isNotNull() & F.lit(self.writes_rolling))
        )
        top_priority_df = candidates_df.orderBy(
            is_finalization.desc(), poll_sort_key().desc()
        ).limit(1)
        poll = top_priority_df.select(
            is_finalization.alias("finalizes"),
            self.file_name().alias("name"),
            *serialize_poll(),
        ).first()
        if poll is None:
            logger.info("Batch %s: no document is due", batch_name)
        elif poll.finalizes:
            self._finalize(transitions_df, batch_name)
        else:
            self._refresh(poll, batch_name)

    def _refresh(self, poll: Row, batch_name: str) -> None:
        """Write one rolling document, pushing its known time bounds down to the source."""
        as_of = utc_datetime(poll.polled_at)
        header = deserialize_poll(poll.asDict())
        recent_df = read_recent_observations(
            self.source, as_of, self.settings.max_age_seconds
        )
        latest_states_df = get_latest_per_aircraft(
            recent_df.filter(F.col("stored_at") <= header["polled_at"])
        )
        window_start = timestamp_literal(
            poll.polled_at - self.settings.max_age_seconds * SECOND
        )
        header |= {
            "kind": F.lit("rolling"),
            "file_name": F.lit(poll.name),
            "window_start": window_start,
        }
        payload = build_rolling_payload(
            latest_states_df, as_of, self._messages.total(), **header
        )
        paths = (session_document_path(), F.lit(self.settings.latest_name))
        self.table.append(
            write_documents(payload, self.settings.folder, *paths), batch_name
        )
        logger.info("Batch %s: wrote the rolling document", batch_name)

    def _finalize(self, transitions_df: DataFrame, batch_name: str) -> None:
        """Write the finalized documents and any rolling document from a single scan."""
        requests_df = find_finalizations(transitions_df).withColumn(
            "kind", F.lit("final")
        )
        if self.writes_rolling:
            rolling_df = get_latest_poll(
                transitions_df.filter(F.col("session_id").isNotNull())
            )
            requests_df = requests_df.unionByName(
                rolling_df.withColumn("kind", F.lit("rolling"))
            )
        is_last_of_session = poll_sort_key() == F.max(poll_sort_key()).over(
            Window.partitionBy("session_id")
        )
        annotated_df = requests_df.withColumns(
            {"file_name": self.file_name(), "is_last": is_last_of_session}
        )
        due_documents = DueDocuments(annotated_df, self.settings.max_age_seconds)
        written_files_df = write_documents(
            due_documents.payloads(self.source, self._messages.total),
            self.settings.folder,
            F.when(F.col("is_last"), session_document_path()),
            F.when(
                F.col("kind") == "final", document_path(ExportArea.OUTBOX, "tick_id")
            ),
            F.when(F.col("kind") == "rolling", F.lit(self.settings.latest_name)),
        )
        finalized_df = written_files_df.filter(_is_outbox_copy())
        queue = DeliveryQueue(self.source.spark, self.settings)
        queue.add(
            ExportArea.OUTBOX,
            finalized_df,
            f"{self.name}-{batch_name}-{due_documents.last_poll_micros}",
        )
        notifications_df = finalized_df.select(
            F.unix_micros("polled_at"), "file_name", "aircraft"
        )
        for _, file_name, aircraft_count in sorted(notifications_df.collect()):
            message = f"Finalized {file_name} with {aircraft_count} aircraft"
            logger.info("Batch %s: %s", batch_name, message)
            notify(self.on_finalized, message)
        self.table.append(written_files_df, batch_name)

    def read(self) -> DataFrame:
        """Return one row per finalization."""
        window_end = F.col("polled_at").alias("window_end")
        finalized_df = self.table.read().filter(_is_outbox_copy())
        return finalized_df.select(
            "tick_id", "session_id", "window_start", window_end, "messages", "aircraft"
        )


class LiveExport(SessionFinalizer):
    """The full live export job: finalizes sessions and refreshes the current session's file and the latest file.

    While no session is active, nothing is written and the latest file is left unchanged. Only the last
    rolling document in each batch is written, since earlier ones would be overwritten immediately.
    """

    name = "live_export"
    writes_rolling = True

    def read(self) -> DataFrame:
        """Return the most recent write of each document; ``kind`` is ``final``, ``rolling`` or ``latest``."""
        is_latest = F.col("path") == F.lit(self.settings.latest_name)
        return (
            self.table.read()
            .filter(~_is_outbox_copy())
            .select(
                F.when(is_latest, "latest").otherwise(F.col("kind")).alias("kind"),
                "session_id",
                F.when(is_latest, F.col("path"))
                .otherwise(F.col("file_name"))
                .alias("file_name"),
                "polled_at",
                "messages",
                "aircraft",
            )
        )


def _is_outbox_copy() -> Column:
    return F.col("path").startswith(f"{ExportArea.OUTBOX}/")
