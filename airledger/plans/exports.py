"""Queries that build export payloads and write them as JSON documents."""

from datetime import datetime
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.exports import rolling
from airledger.exports.repair import ExportedEntries
from airledger.exports.sessions import (
    export_sessions,
    publish_payloads,
    session_payloads,
)
from airledger.operators import payloads
from airledger.operators.calendar import build_hour_windows
from airledger.operators.observations import get_latest_per_aircraft
from airledger.operators.records import position_records
from airledger.operators.windows import TimeWindows
from airledger.plans import sql
from airledger.plans.defaults import (
    AS_OF,
    RECORDING_START,
    ExportOptions,
    build_export_settings,
)
from airledger.schemas import POLLS
from airledger.settings import DEFAULT_MAX_AGE_SECONDS
from airledger.sinks import documents
from airledger.sources.tables import ParquetFolderSource

ENTRY_COLUMNS = (
    "session_id",
    "entry_no",
    "file_name",
    "now",
    "messages",
    "snapshot_id",
    "hex",
    "seen",
    "lat",
    "lon",
)


def live_snapshot(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
    **options: Unpack[ExportOptions],
) -> DataFrame:
    """Write the rolling document for one live-mode poll and return its entries, newest first."""
    entries_df = rolling.export_rolling(
        ParquetFolderSource(spark, tables),
        build_export_settings(spark, output, **options),
        as_of,
    )
    fields = (
        "hex",
        "flight",
        "r",
        "t",
        "alt_baro",
        "gs",
        "track",
        "baro_rate",
        "squawk",
        "seen",
        "lat",
        "lon",
    )
    return entries_df.select("entry_no", *fields, "now", "messages")


LIVE_SNAPSHOT_SQL = f"""
SELECT entry_no, hex, flight, r, t, alt_baro, gs, track, baro_rate, squawk, {sql.seen(sql.NOW)} AS seen, lat, lon,
    {sql.epoch_seconds(sql.NOW)} AS now, (SELECT count(*) FROM adsb_messages) AS messages
FROM {sql.ROLLING_ENTRIES}
"""


def order_by_recency(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime = AS_OF,
    max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS,
) -> DataFrame:
    """Rank the aircraft in the rolling document by recency."""
    entries_df = rolling.get_rolling_entries(
        ParquetFolderSource(spark, tables).snapshots(), as_of, max_age_seconds
    )
    return payloads.order_by_recency(
        entries_df.select("snapshot_id", "hex", "captured_at")
    )


ORDER_BY_RECENCY_SQL = (
    f"SELECT snapshot_id, hex, captured_at, entry_no FROM {sql.ROLLING_ENTRIES}"
)


def write_latest_document(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
    **options: Unpack[ExportOptions],
) -> DataFrame:
    """Write the rolling document to its fixed file name, regardless of sessions, and return the write result."""
    source = ParquetFolderSource(spark, tables)
    settings = build_export_settings(spark, output, **options)
    latest_df = get_latest_per_aircraft(
        rolling.read_recent_observations(source, as_of, settings.max_age_seconds)
    )
    write_result_df = documents.write_latest_document(
        latest_df, settings, as_of, source.message_total()
    )
    return write_result_df.select("path", "as_of", "messages", "aircraft")


WRITE_LATEST_DOCUMENT_SQL = f"""
SELECT 'aircraft.json' AS path, {sql.NOW} AS as_of, (SELECT count(*) FROM adsb_messages) AS messages,
    count(*) AS aircraft
FROM {sql.ROLLING_ENTRIES}
"""


def rolling_snapshot_history(
    spark: SparkSession, tables: str, *, max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS
) -> DataFrame:
    """Reconstruct the live-mode aircraft list as of each historical poll, for playback."""
    source = ParquetFolderSource(spark, tables)
    history_df = rolling.build_rolling_history(
        source.snapshots(), source.read(POLLS), max_age_seconds
    )
    return history_df.select("tick_id", "entry_no", "snapshot_id", "hex", "seen")


_POLL_WINDOWS = """(SELECT *, polled_at - INTERVAL 60 SECOND AS window_start, 'infinity'::TIMESTAMPTZ AS window_end
    FROM poll_ticks)"""
ROLLING_SNAPSHOT_HISTORY_SQL = f"""
SELECT tick_id, entry_no, snapshot_id, hex, {sql.seen("polled_at")} AS seen
FROM {sql.entries(_POLL_WINDOWS, "tick_id", "stored_at <= polled_at")}
"""


def session_export(
    spark: SparkSession,
    tables: str,
    *,
    only_new: bool = False,
    output: str | None = None,
    **options: Unpack[ExportOptions],
) -> DataFrame:
    """Write the final document for each ended session and return the entries.

    An empty document yields one row with ``entry_no`` 0. With ``only_new``, sessions already
    exported to ``output`` are skipped.
    """
    exported_payloads = export_sessions(
        ParquetFolderSource(spark, tables),
        build_export_settings(spark, output, **options),
        only_new=only_new,
    )
    return exported_payloads.flattened(keep_empty=True).select(*ENTRY_COLUMNS)


SESSION_EXPORT_SQL = f"""
SELECT session_id, coalesce(entry_no, 0) AS entry_no, {sql.file_name()} AS file_name, {sql.epoch_seconds("window_end")} AS now,
    messages, snapshot_id, hex, {sql.seen("window_end")} AS seen, lat, lon
FROM (SELECT *, {sql.MESSAGES_IN_WINDOW} AS messages FROM {sql.ENDED_WINDOWS})
NATURAL LEFT JOIN {sql.entries(sql.ENDED_WINDOWS, "session_id")}
"""


def write_session_documents(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    **options: Unpack[ExportOptions],
) -> DataFrame:
    """Write each ended session's document directly from the scan and return one write result per session."""
    settings = build_export_settings(spark, output, **options)
    final_payloads = session_payloads(ParquetFolderSource(spark, tables), settings)
    write_results_df = documents.write_session_documents(final_payloads, settings)
    return write_results_df.select("session_id", "path", "messages", "aircraft")


WRITE_SESSION_DOCUMENTS_SQL = f"""
SELECT session_id, concat_ws('/', 'sessions', session_id, file_name) AS path, messages, count(hex) AS aircraft
FROM ({SESSION_EXPORT_SQL}) GROUP BY ALL
"""


def serialize_payloads(
    spark: SparkSession,
    tables: str,
    *,
    entries_per_part: int = 5_000,
    output: str | None = None,
    **options: Unpack[ExportOptions],
) -> DataFrame:
    """Store each ended session's payload as nested rows and compact JSON for table consumers.

    Payloads are split into rows of at most ``entries_per_part`` aircraft, numbered ``part_no`` out of ``parts``.
    Concatenating a session's parts in order reproduces its full aircraft list and its exact JSON document.
    """
    return publish_payloads(
        ParquetFolderSource(spark, tables),
        build_export_settings(spark, output, **options),
        entries_per_part,
    )


def assemble_payloads(
    spark: SparkSession,
    tables: str,
    *,
    start: datetime = RECORDING_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Build one nested payload of aircraft positions per UTC hour, for map playback."""
    source = ParquetFolderSource(spark, tables)
    hour_windows = build_hour_windows(spark, start, end)
    windows = TimeWindows(
        hour_windows.rows.withColumn("as_of", F.col("window_end")), hour_windows.keys
    )
    hourly_payloads = payloads.Payloads(
        payloads.attach_message_counts(windows, source.messages()),
        payloads.build_window_entries(source.snapshots(), windows, position_records),
        windows.keys,
    )
    nested_df = payloads.assemble_payloads(
        hourly_payloads, ["hex", "seen", "lat", "lon"]
    )
    return nested_df.select("hour_start", "now", "messages", "aircraft")


_HOURS = f"""(SELECT range AS window_start, range + INTERVAL 1 HOUR AS window_end
    FROM range(TIMESTAMPTZ '2026-03-01 05:00:00+00', {sql.NOW}, INTERVAL 1 HOUR))"""
ASSEMBLE_PAYLOADS_SQL = f"""
SELECT window_start AS hour_start, {sql.epoch_seconds("window_end")} AS now, {sql.MESSAGES_IN_WINDOW} AS messages,
    coalesce(aircraft, []) AS aircraft
FROM {_HOURS} NATURAL LEFT JOIN (
    SELECT window_start,
        list({{hex: hex, seen: {sql.seen("window_end")}, lat: lat, lon: lon}} ORDER BY entry_no) AS aircraft
    FROM {sql.entries(_HOURS, "window_start")} GROUP BY ALL)
"""


def late_row_reexport(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    **options: Unpack[ExportOptions],
) -> DataFrame:
    """Re-export ended sessions made stale by late-arriving snapshots and report the changes."""
    source = ParquetFolderSource(spark, tables)
    exported_entries = ExportedEntries(
        spark, build_export_settings(spark, output, **options)
    )
    exported_entries.record_first_exports(source)
    return exported_entries.repair(source)


LATE_ROW_REEXPORT_SQL = f"""
WITH changes AS (
    SELECT session_id, count(a.hex) AS aircraft_before, count(b.hex) AS aircraft_after,
        count(*) - count(a.hex) AS entries_added, count(*) - count(b.hex) AS entries_removed
    FROM {sql.entries(sql.ENDED_WINDOWS, "session_id", "stored_at <= window_end")} a
    FULL JOIN {sql.entries(sql.ENDED_WINDOWS, "session_id")} b USING (session_id, snapshot_id)
    GROUP BY ALL)
SELECT session_id,
    (SELECT count(*) FROM adsb_snapshots WHERE {sql.in_window("captured_at")} AND stored_at > window_end)
        AS late_snapshots,
    aircraft_before, aircraft_after, entries_added, entries_removed, {sql.MESSAGES_IN_WINDOW} AS messages
FROM changes JOIN {sql.ENDED_WINDOWS} USING (session_id)
WHERE entries_added + entries_removed > 0
"""
