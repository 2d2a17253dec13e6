"""Exports for the gaps between sessions, which live mode and replays do not cover."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.exports.sessions import build_window_payloads
from airledger.operators.calendar import find_gaps_by_period
from airledger.operators.naming import ExportArea, document_name
from airledger.operators.windows import TimeWindows
from airledger.settings import ExportSettings
from airledger.sinks.documents import write_session_documents
from airledger.sources.tables import RecordingSource
from airledger.workspace import materialize


def export_session_gaps(
    source: RecordingSource, settings: ExportSettings, days: DataFrame
) -> DataFrame:
    """Write and enqueue a document for each session gap in ``days`` that has aircraft, and return the receipts.

    Combined with the replays of the same days, these documents cover each day in full.
    """
    gaps = find_gaps_by_period(source.sessions(), days).select(
        "local_day",
        F.unix_micros("window_start").alias("start_micros"),
        "window_start",
        "window_end",
        F.col("window_end").alias("as_of"),
        document_name("window_start", f"{settings.prefix}_gap", settings.zone).alias(
            "file_name"
        ),
    )
    windows = TimeWindows(materialize(gaps), ["local_day", "start_micros"])
    return write_session_documents(
        build_window_payloads(source, windows), settings, ExportArea.GAPS
    )
