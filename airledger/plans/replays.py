"""Queries that replay historical local days or preview a replay's output."""

from datetime import date, datetime
from typing import TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.exports import replay
from airledger.exports.backfill import backfill
from airledger.exports.requests import run_requests
from airledger.exports.rolling import export_rolling
from airledger.functions.times import timestamp_literal
from airledger.operators import payloads
from airledger.operators.calendar import (
    add_day_bounds,
    build_local_days,
    join_overlapping_sessions,
)
from airledger.plans import sql
from airledger.plans.defaults import (
    AS_OF,
    FIRST_DAY,
    HOME_ZONE,
    LAST_DAY,
    REPLAY_DAY,
    build_export_settings,
)
from airledger.plans.exports import ENTRY_COLUMNS
from airledger.schemas import REPLAY_REQUESTS
from airledger.settings import DEFAULT_MAX_AGE_SECONDS, DEFAULT_PREFIX
from airledger.sources.database import Database
from airledger.sources.tables import RecorderView, ParquetFolderSource


def historical_replay(
    spark: SparkSession,
    tables: str,
    *,
    day: date = REPLAY_DAY,
    zone: str = HOME_ZONE,
    as_of: datetime = AS_OF,
    prefix: str = DEFAULT_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Write a document for each session with aircraft on the given local day and return the entries."""
    settings = build_export_settings(spark, output, zone=zone, prefix=prefix)
    return (
        replay.replay_day(ParquetFolderSource(spark, tables), settings, day, as_of)
        .payloads.flattened()
        .select(*ENTRY_COLUMNS)
    )


_REPLAY_WINDOWS = sql.session_days(sql.days("2026-03-08", "2026-03-08"))
_REPLAY_NAME = sql.file_name("aircraft_replay", "time_zone")
HISTORICAL_REPLAY_SQL = f"""
SELECT session_id, entry_no, {_REPLAY_NAME} AS file_name, {sql.epoch_seconds("window_end")} AS now,
    {sql.MESSAGES_IN_WINDOW} AS messages, snapshot_id, hex, {sql.seen("window_end")} AS seen, lat, lon
FROM {sql.entries(_REPLAY_WINDOWS, "session_id")}
"""


def recorder_export(
    spark: SparkSession,
    tables: str,
    *,
    day: date = REPLAY_DAY,
    zone: str = HOME_ZONE,
    as_of: datetime = AS_OF,
    max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS,
    output: str | None = None,
) -> DataFrame:
    """Replay a day and run one poll against a recorder's native tables, which lack row IDs and storage timestamps.

    ``tables`` may also be a JDBC URL. Returns the entries of all documents, with ``kind`` set to replay or rolling.
    """
    source = RecorderView(
        Database(spark, tables)
        if str(tables).startswith("jdbc:")
        else ParquetFolderSource(spark, tables)
    )
    settings = build_export_settings(
        spark, output, zone=zone, max_age_seconds=max_age_seconds
    )
    columns = ("session_id", "entry_no", "hex", "captured_at", "now", "messages")
    replay_df = replay.replay_day(source, settings, day, as_of).payloads.flattened()
    rolling_df = export_rolling(source, settings, as_of).filter(
        F.col("session_id").isNotNull()
    )
    return replay_df.select(F.lit("replay").alias("kind"), *columns).union(
        rolling_df.select(F.lit("rolling"), *columns)
    )


RECORDER_EXPORT_SQL = f"""
WITH windows AS MATERIALIZED (
    SELECT 'replay' AS kind, session_id, window_start, window_end, {sql.epoch_seconds("window_end")} AS now,
        {sql.MESSAGES_IN_WINDOW} AS messages
    FROM {_REPLAY_WINDOWS}
    UNION ALL (
        SELECT 'rolling', id, {sql.NOW} - INTERVAL 60 SECOND, 'infinity'::TIMESTAMPTZ, {sql.epoch_seconds(sql.NOW)},
            (SELECT count(*) FROM adsb_messages)
        FROM adsb_sessions WHERE {sql.session_covers(sql.NOW)} ORDER BY started_at DESC, id DESC LIMIT 1))
SELECT kind, session_id,
    row_number() OVER (PARTITION BY kind, session_id ORDER BY captured_at DESC, hex DESC) AS entry_no,
    hex, captured_at, now, messages
FROM (SELECT * FROM windows JOIN {sql.RECORDS} ON {sql.in_window("captured_at")}
    QUALIFY row_number() OVER (PARTITION BY kind, session_id, raw_icao ORDER BY captured_at DESC, hex DESC) = 1)
WHERE hex <> ''
"""


def replay_backfill(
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
    """Run a resumable backfill over a range of local days and return the manifest."""
    settings = build_export_settings(spark, output, zone=zone, prefix=prefix)
    manifest_df = backfill(
        ParquetFolderSource(spark, tables), settings, first, last, as_of
    )
    return manifest_df.drop("path", "sha256", "run")


_PERIOD_ENTRIES = sql.entries(sql.PERIOD_WINDOWS, "local_day, session_id")
REPLAY_BACKFILL_SQL = f"""
SELECT local_day, session_id, file_name, window_start, window_end, {sql.MESSAGES_IN_WINDOW} AS messages,
    aircraft, distinct_hexes, first_hex
FROM (SELECT local_day, session_id, {_REPLAY_NAME} AS file_name, window_start, window_end,
        count(*) AS aircraft, count(DISTINCT hex) AS distinct_hexes, arg_min(hex, entry_no) AS first_hex
    FROM {_PERIOD_ENTRIES} GROUP BY ALL)
"""


def replay_request_run(
    spark: SparkSession,
    tables: str,
    *,
    prefix: str = DEFAULT_PREFIX,
    output: str | None = None,
) -> DataFrame:
    """Validate replay requests, write documents for the valid ones and return each request's result."""
    source = ParquetFolderSource(spark, tables)
    return run_requests(
        source,
        source.read(REPLAY_REQUESTS),
        build_export_settings(spark, output, prefix=prefix),
    )


REPLAY_REQUEST_RUN_SQL = f"""
WITH requests AS MATERIALIZED {sql.VALIDATED_REQUESTS},
windows AS MATERIALIZED (SELECT *, {sql.MESSAGES_IN_WINDOW} AS messages FROM {sql.session_days("requests")}),
written AS (
    SELECT request_id, session_id, count(*) AS aircraft
    FROM {sql.entries("windows", "request_id, session_id")} GROUP BY ALL),
figures AS (
    SELECT request_id, count(session_id) AS sessions_found, count(aircraft) AS documents,
        coalesce(sum(aircraft), 0)::BIGINT AS aircraft,
        coalesce(sum(messages) FILTER (WHERE aircraft > 0), 0)::BIGINT AS messages
    FROM requests LEFT JOIN windows USING (request_id) LEFT JOIN written USING (request_id, session_id)
    WHERE requests.status = 'done' GROUP BY ALL)
SELECT * EXCLUDE (time_zone) FROM requests LEFT JOIN figures USING (request_id)
"""


class Period(TypedDict, total=False):
    """An inclusive range of local days, capped at the ``as_of`` timestamp."""

    first: date
    last: date
    zone: str
    as_of: datetime


def _build_period_payloads(
    spark: SparkSession,
    tables: str,
    *,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    zone: str = HOME_ZONE,
    as_of: datetime = AS_OF,
) -> payloads.Payloads:
    source = ParquetFolderSource(spark, tables)
    days_df = add_day_bounds(
        build_local_days(spark, first, last, [zone]), timestamp_literal(as_of)
    )
    return replay.replay_payloads(
        source, join_overlapping_sessions(source.sessions(), days_df), DEFAULT_PREFIX
    )


def attach_message_counts(
    spark: SparkSession, tables: str, **period: Unpack[Period]
) -> DataFrame:
    """Return each replay window in the period with its message count."""
    headers_df = _build_period_payloads(spark, tables, **period).headers
    return headers_df.select(
        "local_day", "session_id", "window_start", "window_end", "messages"
    )


ATTACH_MESSAGE_COUNTS_SQL = f"""
SELECT local_day, session_id, window_start, window_end, {sql.MESSAGES_IN_WINDOW} AS messages FROM {sql.PERIOD_WINDOWS}
"""


def nonempty_windows(
    spark: SparkSession, tables: str, **period: Unpack[Period]
) -> DataFrame:
    """Return the replay windows in the period that contain aircraft and would therefore produce a document."""
    headers_df = _build_period_payloads(spark, tables, **period).without_empty().headers
    return headers_df.select("local_day", "session_id", "window_start", "window_end")


NONEMPTY_WINDOWS_SQL = f"SELECT DISTINCT local_day, session_id, window_start, window_end FROM {_PERIOD_ENTRIES}"


def export_summary(
    spark: SparkSession, tables: str, **period: Unpack[Period]
) -> DataFrame:
    """Dry-run a replay of the period and return daily session, document, aircraft and message counts."""
    return replay.summarize_exports(
        _build_period_payloads(spark, tables, **period), "local_day"
    )


EXPORT_SUMMARY_SQL = f"""
SELECT local_day, count(*) AS sessions_found, count(aircraft) AS documents,
    coalesce(sum(aircraft), 0)::BIGINT AS aircraft, coalesce(sum(messages), 0)::BIGINT AS messages
FROM {sql.PERIOD_WINDOWS} LEFT JOIN ({REPLAY_BACKFILL_SQL}) USING (local_day, session_id) GROUP BY ALL
"""
