"""Queries that run a streaming job over the available input and return its persisted result.

When rerun with the same ``output``, each query resumes from its checkpoint and processes only new files.
"""

from datetime import datetime
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from airledger.plans import sql
from airledger.plans.defaults import (
    AS_OF,
    HOME_ZONE,
    ExportOptions,
    build_export_settings,
    resolve_output_folder,
)
from airledger.schemas import MESSAGES, POLLS, SNAPSHOTS
from airledger.sources.tables import ParquetFolderSource
from airledger.streaming.live import LiveExport, SessionFinalizer
from airledger.streaming.matching import MessageMatcher, union_radio_events
from airledger.streaming.messages import (
    MessageRate,
    IncrementalMessageCounter,
    StreamingMessageCounter,
)
from airledger.streaming.polls import SessionRotation
from airledger.streaming.snapshots import (
    AircraftPresence,
    FirstSightings,
    LiveView,
    SessionStates,
)


def live_export(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    **choices: Unpack[ExportOptions],
) -> DataFrame:
    """Run the full live export over the poll stream and return the latest write of each document."""
    source = ParquetFolderSource(spark, tables)
    return LiveExport(source, build_export_settings(spark, output, **choices)).catch_up(
        source.stream(POLLS)
    )


LIVE_EXPORT_SQL = f"""
WITH writes AS (
    SELECT 'final' AS kind, tick_id, session_id, window_start AS started_at, window_end AS polled_at
    FROM {sql.FINALIZATIONS}
    UNION ALL
    SELECT unnest(['rolling', 'latest']), tick_id, session_id, started_at, polled_at
    FROM {sql.POLLS} WHERE session_id IS NOT NULL),
last_writes AS MATERIALIZED (
    SELECT *, if(kind = 'final', started_at, polled_at - INTERVAL 60 SECOND) AS window_start,
        if(kind = 'final', polled_at, 'infinity') AS window_end
    FROM writes
    QUALIFY row_number() OVER (
        PARTITION BY if(kind = 'latest', NULL, session_id) ORDER BY polled_at DESC, tick_id DESC) = 1)
SELECT kind, session_id, if(kind = 'latest', 'aircraft.json', {sql.file_name()}) AS file_name, polled_at,
    if(kind = 'final', {sql.MESSAGES_IN_WINDOW}, (SELECT count(*) FROM adsb_messages)) AS messages,
    coalesce(aircraft, 0) AS aircraft
FROM last_writes NATURAL LEFT JOIN (
    SELECT kind, session_id, count(*) AS aircraft
    FROM {sql.entries("last_writes", "kind, session_id", "stored_at <= polled_at")} GROUP BY ALL)
"""


def stream_session_rotation(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    **choices: Unpack[ExportOptions],
) -> DataFrame:
    """Return each interval in which the rolling output targeted one session's file, and why it ended."""
    source = ParquetFolderSource(spark, tables)
    return SessionRotation(
        source, build_export_settings(spark, output, **choices)
    ).catch_up(source.stream(POLLS))


STREAM_SESSION_ROTATION_SQL = f"""
SELECT first(tick_id ORDER BY polled_at, tick_id) AS first_tick_id, session_id, {sql.file_name()} AS file_name,
    min(polled_at) AS opened_at, max(polled_at) AS last_polled_at, count(*) AS polls, max(ended_by) AS ended_by
FROM (SELECT *, count(*) FILTER (WHERE session_id IS DISTINCT FROM previous_session_id) OVER in_order AS stint_no,
        CASE WHEN lead(session_id) OVER in_order <> session_id THEN 'rotate'
            WHEN lead(session_id) OVER in_order IS NULL AND lead(tick_id) OVER in_order IS NOT NULL THEN 'close'
        END AS ended_by
    FROM {sql.POLLS} WINDOW in_order AS (ORDER BY polled_at, tick_id))
WHERE session_id IS NOT NULL GROUP BY stint_no, session_id, started_at
"""


def stream_session_finalize(
    spark: SparkSession,
    tables: str,
    *,
    output: str | None = None,
    **choices: Unpack[ExportOptions],
) -> DataFrame:
    """Write and enqueue a full-session document whenever a session stops being current; return one row per write."""
    source = ParquetFolderSource(spark, tables)
    return SessionFinalizer(
        source, build_export_settings(spark, output, **choices)
    ).catch_up(source.stream(POLLS))


STREAM_SESSION_FINALIZE_SQL = f"""
WITH due AS MATERIALIZED {sql.FINALIZATIONS}
SELECT due.*, {sql.MESSAGES_IN_WINDOW} AS messages, coalesce(aircraft, 0) AS aircraft
FROM due NATURAL LEFT JOIN (
    SELECT tick_id, count(*) AS aircraft FROM {sql.entries("due", "tick_id", "stored_at <= window_end")} GROUP BY ALL)
"""


def stream_live_snapshot(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime = AS_OF,
    output: str | None = None,
    **choices: Unpack[ExportOptions],
) -> DataFrame:
    """Publish the latest document from the snapshot stream with the clock fixed at ``as_of``; return its entries."""
    source = ParquetFolderSource(spark, tables)
    settings = build_export_settings(spark, output, **choices)
    view = LiveView(
        spark,
        settings,
        lambda: as_of,
        IncrementalMessageCounter(source, settings.table_folder("message_files")).total,
    )
    entries = view.catch_up(source.stream(SNAPSHOTS))
    return entries.select(
        "entry_no",
        "snapshot_id",
        "hex",
        "captured_at",
        "seen",
        "lat",
        "lon",
        "messages",
    )


STREAM_LIVE_SNAPSHOT_SQL = f"""
SELECT entry_no, snapshot_id, hex, captured_at, {sql.seen(sql.NOW)} AS seen, lat, lon,
    (SELECT count(*) FROM adsb_messages) AS messages
FROM {sql.ROLLING_ENTRIES}
"""


def stream_session_states(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the latest state per session and aircraft as snapshots arrive."""
    source = ParquetFolderSource(spark, tables)
    return SessionStates(
        source.sessions(), resolve_output_folder(spark, output)
    ).catch_up(source.stream(SNAPSHOTS))


STREAM_SESSION_STATES_SQL = f"""
SELECT id AS session_id, hex, count(*) OVER (PARTITION BY id, hex) AS snapshots,
    snapshot_id, captured_at, altitude, lat, lon
FROM adsb_sessions JOIN {sql.SIGHTINGS} ON {sql.session_covers("captured_at")}
QUALIFY row_number() OVER (PARTITION BY id, hex ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def stream_aircraft_presence(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Return the times at which each aircraft entered and left the rolling view."""
    return AircraftPresence(spark, resolve_output_folder(spark, output)).catch_up(
        ParquetFolderSource(spark, tables).stream(SNAPSHOTS)
    )


STREAM_AIRCRAFT_PRESENCE_SQL = f"""
SELECT hex, min(captured_at) AS appeared_at, max(captured_at) + INTERVAL 60 SECOND AS expires_at, count(*) AS snapshots
FROM (SELECT *, count(*) FILTER (WHERE is_return) OVER (PARTITION BY hex ORDER BY captured_at) AS spell_no
    FROM (SELECT *, captured_at > lag(captured_at) OVER (PARTITION BY hex ORDER BY captured_at) + INTERVAL 60 SECOND
        AS is_return FROM {sql.SIGHTINGS}))
GROUP BY hex, spell_no
"""


def stream_first_sightings(
    spark: SparkSession,
    tables: str,
    *,
    zone: str = HOME_ZONE,
    output: str | None = None,
) -> DataFrame:
    """Deduplicate snapshots by aircraft and local day, keeping the first to arrive."""
    first_sightings = FirstSightings(spark, resolve_output_folder(spark, output), zone)
    return first_sightings.catch_up(
        ParquetFolderSource(spark, tables).stream(SNAPSHOTS)
    )


STREAM_FIRST_SIGHTINGS_SQL = f"""
SELECT timezone('America/New_York', captured_at)::DATE AS local_day, hex, snapshot_id, captured_at, stored_at
FROM {sql.SIGHTINGS} QUALIFY row_number() OVER (PARTITION BY local_day, hex ORDER BY stored_at, snapshot_id) = 1
"""


def stream_message_total(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Maintain the all-time message count incrementally, without rescanning the log."""
    return StreamingMessageCounter(
        spark, resolve_output_folder(spark, output)
    ).catch_up(ParquetFolderSource(spark, tables).stream(MESSAGES))


STREAM_MESSAGE_TOTAL_SQL = """
SELECT count(*) AS messages, count(*) - count(received_at) AS undated, max(received_at) AS last_received_at
FROM adsb_messages
"""


def stream_message_rate(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Compute message counts and rates over five-minute windows with a one-minute slide."""
    return MessageRate(spark, resolve_output_folder(spark, output)).catch_up(
        ParquetFolderSource(spark, tables).stream(MESSAGES)
    )


STREAM_MESSAGE_RATE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, received_at) - to_minutes(back) AS window_start,
    window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS messages,
    count(*) - count(nullif(icao, '')) AS unaddressed, count(*) / 300 AS per_second
FROM (SELECT *, unnest(range(5)) AS back FROM adsb_messages WHERE received_at IS NOT NULL)
GROUP BY window_start
"""


def stream_message_match(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """For each snapshot, count the messages received from that aircraft in the preceding five seconds."""
    source = ParquetFolderSource(spark, tables)
    events = union_radio_events(source.stream(SNAPSHOTS), source.stream(MESSAGES))
    return MessageMatcher(spark, resolve_output_folder(spark, output)).catch_up(events)


STREAM_MESSAGE_MATCH_SQL = f"""
SELECT snapshot_id, states.hex, count(received_at) AS messages, max(received_at) AS last_received_at
FROM {sql.SIGHTINGS} states LEFT JOIN {sql.MESSAGE_SIGHTINGS} heard
    ON states.hex = heard.hex AND received_at BETWEEN captured_at - INTERVAL 5 SECOND AND captured_at
GROUP BY ALL
"""
