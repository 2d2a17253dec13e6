"""Queries on coverage and gaps in recording sessions and live mode."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import coverage
from airledger.exports.gaps import export_session_gaps
from airledger.functions.times import timestamp_literal
from airledger.operators.calendar import add_day_bounds, build_local_days
from airledger.plans import sql
from airledger.plans.defaults import (
    AS_OF,
    FIRST_DAY,
    HOME_ZONE,
    LAST_DAY,
    build_export_settings,
)
from airledger.schemas import POLLS
from airledger.settings import DEFAULT_PREFIX
from airledger.sources.tables import ParquetFolderSource

_VALID_SESSIONS = (
    "(SELECT * FROM adsb_sessions WHERE started_at < coalesce(ended_at, 'infinity'))"
)


def _outside_sessions(time_col: str) -> str:
    return (
        f"NOT EXISTS (SELECT 1 FROM adsb_sessions WHERE {sql.session_covers(time_col)})"
    )


def unexported_snapshots(spark: SparkSession, tables: str) -> DataFrame:
    """Return snapshots outside all sessions, which no replay exports, with their previous and next session IDs."""
    source = ParquetFolderSource(spark, tables)
    return coverage.unexported_snapshots(source.snapshots(), source.sessions())


UNEXPORTED_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, icao, captured_at,
    (SELECT arg_max(id, (ended_at, id)) FROM {_VALID_SESSIONS} WHERE ended_at <= captured_at) AS previous_session_id,
    (SELECT arg_min(id, (started_at, -id)) FROM {_VALID_SESSIONS} WHERE started_at > captured_at) AS next_session_id
FROM adsb_snapshots WHERE captured_at IS NOT NULL AND {_outside_sessions("captured_at")}
"""


def session_overlaps(
    spark: SparkSession, tables: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find overlapping session pairs and count the snapshots and messages in each overlap."""
    source = ParquetFolderSource(spark, tables)
    return coverage.session_overlaps(
        source.sessions(), source.snapshots(), source.messages(), as_of
    )


SESSION_OVERLAPS_SQL = f"""
SELECT session_a, session_b, window_start AS overlap_start, window_end AS overlap_end,
    (SELECT count(*) FROM adsb_snapshots WHERE {sql.in_window("captured_at")}) AS snapshots,
    {sql.MESSAGES_IN_WINDOW} AS messages
FROM (SELECT a.session_id AS session_a, b.session_id AS session_b,
        greatest(a.window_start, b.window_start) AS window_start, least(a.window_end, b.window_end) AS window_end
    FROM {sql.WINDOWS_UNTIL_NOW} a JOIN {sql.WINDOWS_UNTIL_NOW} b ON a.session_id < b.session_id)
WHERE window_start < window_end
"""


def recording_coverage(
    spark: SparkSession,
    tables: str,
    *,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    zone: str = HOME_ZONE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Compute the recorded duration and the number of messages outside all sessions for each local day."""
    source = ParquetFolderSource(spark, tables)
    days_df = add_day_bounds(
        build_local_days(spark, first, last, [zone]), timestamp_literal(as_of)
    )
    return coverage.recording_coverage(source.sessions(), source.messages(), days_df)


_DAYS = f"(SELECT time_zone, local_day, day_start AS window_start, day_end AS window_end FROM {sql.PERIOD_DAYS})"
_GAPS = f"""(
    SELECT time_zone, local_day, opens AS window_start, closes AS window_end
    FROM (SELECT *, least(window_end, (SELECT min(started_at) FROM {_VALID_SESSIONS} WHERE started_at > opens)) AS closes
        FROM (SELECT *, window_start AS opens FROM {_DAYS}
            UNION SELECT days.*, ended_at FROM {_DAYS} days JOIN {_VALID_SESSIONS} ON {sql.in_window("ended_at")})
        WHERE {_outside_sessions("opens")}))"""
RECORDING_COVERAGE_SQL = f"""
WITH days AS {_DAYS},
gaps AS (SELECT local_day, {sql.micros("window_start", "window_end")} AS length FROM {_GAPS})
SELECT local_day, {sql.micros("window_start", "window_end")} AS day_micros,
    (day_micros - coalesce(uncovered, 0))::BIGINT AS covered_micros, coalesce(gaps, 0) AS gaps,
    coalesce(longest, 0) AS longest_gap_micros, {sql.MESSAGES_IN_WINDOW} AS messages,
    (SELECT count(*) FROM adsb_messages WHERE {sql.in_window("received_at")} AND {_outside_sessions("received_at")})
        AS uncovered_messages
FROM days NATURAL LEFT JOIN (
    SELECT local_day, sum(length) AS uncovered, count(*) AS gaps, max(length) AS longest FROM gaps GROUP BY ALL)
"""


def gap_export(
    spark: SparkSession,
    tables: str,
    *,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    zone: str = HOME_ZONE,
    as_of: datetime = AS_OF,
    prefix: str = DEFAULT_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Export a document for each session gap with aircraft in each local day, and return one row per document."""
    days_df = add_day_bounds(
        build_local_days(spark, first, last, [zone]), timestamp_literal(as_of)
    )
    receipts_df = export_session_gaps(
        ParquetFolderSource(spark, tables),
        build_export_settings(spark, output, zone=zone, prefix=prefix),
        days_df,
    )
    return receipts_df.select(
        "local_day", "file_name", "window_start", "window_end", "messages", "aircraft"
    )


GAP_EXPORT_SQL = f"""
WITH gaps AS MATERIALIZED (SELECT *, window_start AS started_at, {sql.MESSAGES_IN_WINDOW} AS messages FROM {_GAPS})
SELECT local_day, {sql.file_name("aircraft_gap", "time_zone")} AS file_name, window_start, window_end, messages,
    count(*) AS aircraft
FROM {sql.entries("gaps", "window_start")} GROUP BY ALL
"""


def missed_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Find sessions that live mode never exported, and count the snapshots and aircraft a replay would recover."""
    source = ParquetFolderSource(spark, tables)
    return coverage.missed_sessions(
        source.read(POLLS), source.sessions(), source.snapshots()
    )


MISSED_SESSIONS_SQL = f"""
SELECT id AS session_id, reason, count(snapshot_id) AS snapshots, count(DISTINCT lower(nullif(icao, ''))) AS aircraft
FROM (SELECT *, CASE WHEN ended_at <= started_at THEN 'empty'
        WHEN EXISTS (SELECT 1 FROM poll_ticks WHERE {sql.session_covers("polled_at")}) THEN 'shadowed'
        ELSE 'unpolled' END AS reason
    FROM adsb_sessions ANTI JOIN (SELECT session_id FROM {sql.POLLS}) ON id = session_id WHERE started_at IS NOT NULL)
LEFT JOIN adsb_snapshots ON {sql.session_covers("captured_at")}
GROUP BY ALL
"""


def finalization_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the aircraft that live mode finalized for each session with those in the actual session window."""
    source = ParquetFolderSource(spark, tables)
    return coverage.finalization_drift(
        source.read(POLLS), source.sessions(), source.snapshots()
    )


FINALIZATION_DRIFT_SQL = f"""
WITH finalized AS (
    SELECT session_id, started_at, ended_at, max(window_end) AS finalized_at
    FROM {sql.FINALIZATIONS} JOIN adsb_sessions ON id = session_id WHERE ended_at IS NOT NULL GROUP BY ALL),
live AS (
    SELECT session_id, hex, max(captured_at) AS live_at
    FROM finalized JOIN {sql.SIGHTINGS} ON {sql.session_covers("captured_at", "finalized_at")} GROUP BY ALL),
actual AS (
    SELECT session_id, hex, max(captured_at) AS true_at
    FROM finalized JOIN {sql.SIGHTINGS} ON {sql.session_covers("captured_at")} GROUP BY ALL)
SELECT session_id, finalized_at,
    count(hex) - count(true_at) AS extra_aircraft, count(hex) - count(live_at) AS missing_aircraft,
    count(*) FILTER (WHERE live_at <> true_at) AS changed_aircraft,
    count(*) FILTER (WHERE live_at = true_at) AS same_aircraft
FROM finalized LEFT JOIN (SELECT * FROM live FULL JOIN actual USING (session_id, hex)) USING (session_id)
GROUP BY ALL
"""


def reception_outages(
    spark: SparkSession, tables: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find message gaps longer than five minutes within each session."""
    source = ParquetFolderSource(spark, tables)
    return coverage.reception_outages(source.messages(), source.sessions(), as_of)


RECEPTION_OUTAGES_SQL = f"""
SELECT session_id, lag(mark) OVER (PARTITION BY session_id ORDER BY mark) AS silent_from, mark AS silent_until,
    {sql.micros("silent_from", "mark")} AS silent_micros
FROM (SELECT session_id, unnest([window_start, window_end]) AS mark FROM {sql.WINDOWS_UNTIL_NOW}
        WHERE window_start < window_end
    UNION SELECT session_id, received_at
    FROM {sql.WINDOWS_UNTIL_NOW} JOIN adsb_messages ON {sql.in_window("received_at")})
QUALIFY silent_micros > 300000000
"""


def undecoded_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Find ICAO addresses that appear in a session's messages but not in its snapshots."""
    source = ParquetFolderSource(spark, tables)
    return coverage.undecoded_addresses(
        source.messages(), source.snapshots(), source.sessions()
    )


UNDECODED_ADDRESSES_SQL = f"""
SELECT *, hex IN (SELECT hex FROM {sql.SIGHTINGS}) AS known_elsewhere
FROM (SELECT id AS session_id, hex, count(*) AS messages, min(received_at) AS first_at, max(received_at) AS last_at
    FROM adsb_sessions JOIN {sql.MESSAGE_SIGHTINGS} ON {sql.session_covers("received_at")} GROUP BY ALL)
ANTI JOIN (SELECT id AS session_id, hex FROM adsb_sessions JOIN {sql.SIGHTINGS} ON {sql.session_covers("captured_at")})
    USING (session_id, hex)
"""
