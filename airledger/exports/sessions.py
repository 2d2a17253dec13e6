"""Export of the final document for each ended session."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.naming import ExportArea, document_name, session_document_path
from airledger.operators.payloads import Payloads, assemble_payloads, serialize_payloads
from airledger.operators.sessions import build_ended_session_windows
from airledger.operators.windows import TimeWindows
from airledger.settings import ExportSettings
from airledger.sinks.documents import DeliveryQueue, write_session_documents
from airledger.sinks.tables import publish
from airledger.sources.tables import RecordingSource
from airledger.workspace import materialize, short_lived_checkpoints

# Parquet readers load thousands of rows per batch, up to a whole row group, so large rows need small row groups.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def finished_windows(sessions: DataFrame, settings: ExportSettings) -> TimeWindows:
    """Return each ended session's time window, with its document name and ``as_of`` set to the window end."""
    windows = build_ended_session_windows(sessions)
    file_name = document_name("window_start", settings.prefix, settings.zone)
    return TimeWindows(
        windows.rows.withColumns(
            {"as_of": F.col("window_end"), "file_name": file_name}
        ),
        windows.keys,
    )


def build_window_payloads(source: RecordingSource, windows: TimeWindows) -> Payloads:
    """Build a payload per window, reading snapshots and messages once each for the overall time range."""
    return Payloads.of_windows(
        source.observations(*windows.span), source.message_times(*windows.span), windows
    )


def session_payloads(source: RecordingSource, settings: ExportSettings) -> Payloads:
    """Build a payload for every ended session, including sessions with no observations."""
    return build_window_payloads(source, finished_windows(source.sessions(), settings))


def export_sessions(
    source: RecordingSource, settings: ExportSettings, *, only_new: bool = False
) -> Payloads:
    """Write and enqueue the document of every ended session, and return the written payloads.

    With ``only_new``, sessions enqueued by an earlier run are skipped. A regular incremental run
    then scans only the time range of the sessions that have ended since.
    """
    windows = finished_windows(source.sessions(), settings)
    if only_new:
        queued_paths = (
            DeliveryQueue(source.spark, settings)
            .read(ExportArea.SESSIONS)
            .select("path")
        )
        new_windows = windows.rows.withColumn("path", session_document_path()).join(
            queued_paths, "path", "left_anti"
        )
        windows = TimeWindows(materialize(new_windows.drop("path")), windows.keys)
    payloads = build_window_payloads(source, windows).materialized()
    write_session_documents(payloads, settings)
    return payloads


@short_lived_checkpoints()
def publish_payloads(
    source: RecordingSource, settings: ExportSettings, entries_per_part: int
) -> DataFrame:
    """Write the ended sessions' payloads to a table, as nested columns and as JSON, in rows of bounded size."""
    parts = session_payloads(source, settings).in_parts(entries_per_part)
    serialized = serialize_payloads(assemble_payloads(parts)).select(
        "session_id",
        "part_no",
        "parts",
        "file_name",
        "now",
        "messages",
        "aircraft",
        "document",
    )
    return publish(
        serialized, settings.table_folder("session_payloads"), options=_SMALL_ROW_GROUPS
    )
