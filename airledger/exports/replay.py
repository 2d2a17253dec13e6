"""Historical replay: export one document per session and local day that has aircraft."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.exports.sessions import build_window_payloads
from airledger.operators.calendar import clip_sessions, explode_sessions_by_day
from airledger.operators.naming import ExportArea, document_name
from airledger.operators.payloads import Payloads
from airledger.operators.windows import TimeWindows
from airledger.settings import ExportSettings
from airledger.sinks.documents import write_session_documents
from airledger.sinks.tables import publish
from airledger.sources.tables import RecordingSource
from airledger.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replay:
    """The result of a replay: one payload per session found and one receipt per document written."""

    payloads: Payloads
    receipts: DataFrame


def build_replay_windows(
    session_days: DataFrame, day_key: str, prefix: str
) -> TimeWindows:
    """Clip each session to the day identified by ``day_key``. File names use the unclipped session start."""
    file_name = document_name("started_at", prefix, F.col("time_zone"), replay=True)
    windows = clip_sessions(session_days).select(
        day_key,
        "session_id",
        "window_start",
        "window_end",
        F.col("window_end").alias("as_of"),
        file_name.alias("file_name"),
    )
    return TimeWindows(materialize(windows), [day_key, "session_id"])


def replay_payloads(
    source: RecordingSource, session_days: DataFrame, prefix: str
) -> Payloads:
    """Build one payload per session and ``local_day``, scanning snapshots and messages once each."""
    return build_window_payloads(
        source, build_replay_windows(session_days, "local_day", prefix)
    )


def summarize_exports(payloads: Payloads, day_key: str) -> DataFrame:
    """Return daily counts of sessions found, documents produced, and the aircraft and messages in those documents."""
    entry_counts = payloads.entries.groupBy(*payloads.keys).agg(
        F.count("*").alias("entries")
    )
    has_entries = F.col("entries").isNotNull()
    return (
        payloads.headers.join(entry_counts, payloads.keys, "left")
        .groupBy(day_key)
        .agg(
            F.count("*").alias("sessions_found"),
            F.count_if(has_entries).alias("documents"),
            F.sum(F.when(has_entries, F.col("entries")).otherwise(0)).alias("aircraft"),
            F.sum(F.when(has_entries, F.col("messages")).otherwise(0)).alias(
                "messages"
            ),
        )
    )


def replay_days(
    source: RecordingSource,
    settings: ExportSettings,
    days: Sequence[date],
    as_of: datetime,
) -> Replay:
    """Write and enqueue documents for the given local days, up to the ``as_of`` cutoff."""
    session_days = explode_sessions_by_day(
        source.sessions(), days, settings.zone, as_of
    )
    payloads = replay_payloads(source, session_days, settings.prefix).materialized()
    return Replay(
        payloads, write_session_documents(payloads, settings, ExportArea.REPLAYS)
    )


def replay_day(
    source: RecordingSource, settings: ExportSettings, day: date, as_of: datetime
) -> Replay:
    """Replay one day in the configured time zone and write a report with one row per session found."""
    replay = replay_days(source, settings, [day], as_of)
    documents = replay.receipts.select("session_id", "aircraft", "path")
    report = (
        replay.payloads.headers.join(documents, "session_id", "left")
        .fillna(0, ["aircraft"])
        .drop("as_of")
    )
    report = publish(report, settings.table_folder(f"replay_reports/{day}"))
    num_sessions, num_documents = report.agg(F.count("*"), F.count("path")).first()
    logger.info(
        "Replay of %s in %s: %d sessions found, %d documents written",
        day,
        settings.zone,
        num_sessions,
        num_documents,
    )
    return replay
