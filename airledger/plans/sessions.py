"""Queries on recording sessions: time windows, local days, file names and per-poll state."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.analytics.coverage import session_message_rates
from airledger.exports.requests import validate_requests
from airledger.functions.times import timestamp_literal, micros_between
from airledger.operators import calendar, naming, payloads, sessions
from airledger.plans import sql
from airledger.plans.defaults import AS_OF, FIRST_DAY, HOME_ZONE, LAST_DAY
from airledger.schemas import POLLS, REPLAY_REQUESTS
from airledger.settings import DEFAULT_PREFIX
from airledger.sources.tables import ParquetFolderSource

PLANNING_ZONES = ("UTC", HOME_ZONE, "Asia/Kathmandu")
NAMING_ZONES = ("UTC", HOME_ZONE, "America/Sao_Paulo", "Asia/Kathmandu")


def assign_to_windows(
    spark: SparkSession, tables: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each snapshot to every session window that contains it; open sessions end at ``as_of``."""
    source = ParquetFolderSource(spark, tables)
    assigned_df = sessions.build_session_windows(source.sessions(), as_of).assign(
        source.snapshots(), "captured_at"
    )
    micros_to_end = micros_between("captured_at", "window_end").alias("micros_to_end")
    return assigned_df.select(
        "session_id", "snapshot_id", "icao", "captured_at", micros_to_end
    )


ASSIGN_TO_WINDOWS_SQL = f"""
SELECT session_id, snapshot_id, icao, captured_at, {sql.micros("captured_at", "window_end")} AS micros_to_end
FROM {sql.WINDOWS_UNTIL_NOW} JOIN adsb_snapshots ON {sql.in_window("captured_at")}
"""


def total_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Return the total row count of the message log, as reported in rolling documents."""
    return payloads.total_messages(ParquetFolderSource(spark, tables).messages())


TOTAL_MESSAGES_SQL = "SELECT count(*) AS total_messages FROM adsb_messages"


def messages_per_window(
    spark: SparkSession, tables: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return message counts and rates per started session, including open and empty ones, plus the overall total."""
    source = ParquetFolderSource(spark, tables)
    return session_message_rates(source.messages(), source.sessions(), as_of)


MESSAGES_PER_WINDOW_SQL = f"""
SELECT *,
    CASE WHEN window_end > window_start THEN messages / ({sql.micros("window_start", "window_end")} / 1e6) END
        AS per_second,
    ({TOTAL_MESSAGES_SQL}) AS total_messages
FROM (SELECT *, {sql.MESSAGES_IN_WINDOW} AS messages FROM {sql.WINDOWS_UNTIL_NOW})
"""


def current_session(
    spark: SparkSession, tables: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the session that live mode writes to at ``as_of``, or no rows if none is active."""
    return sessions.get_current_session(
        ParquetFolderSource(spark, tables).sessions(), as_of
    )


CURRENT_SESSION_SQL = f"""
SELECT * FROM adsb_sessions WHERE {sql.session_covers(sql.NOW)} ORDER BY started_at DESC, id DESC LIMIT 1
"""


def active_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Rank the sessions active at each poll by precedence; rank 1 is the current session."""
    source = ParquetFolderSource(spark, tables)
    return sessions.rank_sessions_per_poll(source.read(POLLS), source.sessions())


ACTIVE_SESSIONS_SQL = f"""
SELECT tick_id, id AS session_id, polled_at,
    row_number() OVER (PARTITION BY tick_id ORDER BY started_at DESC, id DESC)::INTEGER AS precedence,
    precedence = 1 AS is_current
FROM poll_ticks JOIN adsb_sessions ON {sql.session_covers("polled_at")}
"""


def session_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Classify the session transition at each live-mode poll as open, continue, rotate, close or idle."""
    source = ParquetFolderSource(spark, tables)
    transitions_df = sessions.detect_session_transitions(
        sessions.attach_current_session(source.read(POLLS), source.sessions())
    )
    return transitions_df.drop("started_at", "previous_started_at")


SESSION_TRANSITIONS_SQL = f"""
SELECT tick_id, polled_at, session_id, previous_session_id,
    CASE WHEN session_id IS NULL AND previous_session_id IS NULL THEN 'idle'
        WHEN previous_session_id IS NULL THEN 'open'
        WHEN session_id IS NULL THEN 'close'
        WHEN session_id = previous_session_id THEN 'continue'
        ELSE 'rotate' END AS transition
FROM {sql.POLLS}
"""


def day_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the day's start and end timestamps for each valid replay request."""
    validated_df = validate_requests(
        ParquetFolderSource(spark, tables).read(REPLAY_REQUESTS)
    )
    return validated_df.filter(F.col("status") == "done").drop("status")


DAY_WINDOWS_SQL = (
    f"SELECT * EXCLUDE (status) FROM {sql.VALIDATED_REQUESTS} WHERE status = 'done'"
)


def overlapping_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Return the sessions that overlap the day of each valid replay request."""
    overlapping_df = calendar.join_overlapping_sessions(
        ParquetFolderSource(spark, tables).sessions(), day_windows(spark, tables)
    )
    return overlapping_df.select("request_id", "session_id", "started_at", "ended_at")


OVERLAPPING_SESSIONS_SQL = f"""
SELECT request_id, session_id, started_at, ended_at FROM {sql.session_days(sql.VALIDATED_REQUESTS)}
"""


def sessions_in_order(spark: SparkSession, tables: str) -> DataFrame:
    """Number the sessions of each valid replay request in start time order."""
    return sessions.add_session_numbers(
        overlapping_sessions(spark, tables), ["request_id"]
    )


SESSIONS_IN_ORDER_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY started_at, session_id)::INTEGER AS session_no
FROM ({OVERLAPPING_SESSIONS_SQL})
"""


def clip_sessions(
    spark: SparkSession,
    tables: str,
    *,
    first: date = FIRST_DAY,
    last: date = LAST_DAY + timedelta(days=1),
    zones: Sequence[str] = PLANNING_ZONES,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build replay windows by clipping each session to the local days it overlaps in each time zone."""
    days_df = calendar.add_day_bounds(
        calendar.build_local_days(spark, first, last, zones), timestamp_literal(as_of)
    )
    clipped_df = calendar.clip_sessions(
        calendar.join_overlapping_sessions(
            ParquetFolderSource(spark, tables).sessions(), days_df
        )
    )
    return sessions.add_session_numbers(clipped_df, ["time_zone", "local_day"]).select(
        "time_zone",
        "local_day",
        "session_id",
        "session_no",
        "day_start",
        "day_end",
        "window_start",
        "window_end",
    )


CLIP_SESSIONS_SQL = f"""
SELECT time_zone, local_day, session_id,
    row_number() OVER (PARTITION BY time_zone, local_day ORDER BY started_at, session_id)::INTEGER AS session_no,
    day_start, day_end, window_start, window_end
FROM {sql.session_days(sql.days("2026-03-01", "2026-03-15", "'UTC', 'America/New_York', 'Asia/Kathmandu'"))}
"""


def document_names(
    spark: SparkSession,
    tables: str,
    *,
    prefix: str = DEFAULT_PREFIX,
    zones: Sequence[str] = NAMING_ZONES,
) -> DataFrame:
    """Return each started session's file names per time zone and the number of sessions sharing those names."""
    return naming.document_names(
        ParquetFolderSource(spark, tables).sessions(), prefix, zones
    )


DOCUMENT_NAMES_SQL = f"""
SELECT id AS session_id, time_zone, {sql.file_name("aircraft", "time_zone")} AS live_name,
    {sql.file_name("aircraft_replay", "time_zone")} AS replay_name,
    count(*) OVER (PARTITION BY time_zone, live_name) AS sessions_sharing
FROM (SELECT *, unnest(['UTC', 'America/New_York', 'America/Sao_Paulo', 'Asia/Kathmandu']) AS time_zone
    FROM adsb_sessions WHERE started_at IS NOT NULL)
"""
