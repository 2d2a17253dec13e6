"""Build hourly and local-day calendar tables, and clip sessions and recording gaps to their bounds."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import (
    HOUR,
    day_start,
    epoch_micros,
    timestamp_literal,
    utc_day,
)
from airledger.functions.zones import jvm_zone
from airledger.operators.sessions import find_recording_gaps
from airledger.operators.windows import TimeWindows
from airledger.workspace import materialize


def build_hour_windows(
    spark: SparkSession, start: datetime, end: datetime
) -> TimeWindows:
    """Build consecutive one-hour windows from ``start`` up to ``end``, keyed by ``hour_start``."""
    hours = spark.range(
        epoch_micros(start), epoch_micros(end), HOUR, numPartitions=1
    ).select(
        F.timestamp_micros("id").alias("hour_start"),
        F.timestamp_micros("id").alias("window_start"),
        F.timestamp_micros(F.col("id") + HOUR).alias("window_end"),
    )
    return TimeWindows(hours, ["hour_start"])


def build_local_days(
    spark: SparkSession, first_day: date, last_day: date, zones: Sequence[str]
) -> DataFrame:
    """Return one row per ``time_zone`` and ``local_day`` from ``first_day`` to ``last_day``, inclusive."""
    return spark.range((last_day - first_day).days + 1, numPartitions=1).select(
        F.explode(F.lit(list(zones))).alias("time_zone"),
        F.date_add(
            F.lit(first_day.isoformat()).cast("date"), F.col("id").cast("int")
        ).alias("local_day"),
    )


def add_day_bounds(days: DataFrame, as_of: Column) -> DataFrame:
    """Add ``day_start`` and ``day_end`` at local midnight, 23 or 25 hours apart on DST transitions.

    ``day_end`` is capped at ``as_of``, so it precedes ``day_start`` for future days.
    """
    zone = jvm_zone(F.col("time_zone"))
    next_midnight = day_start(F.date_add("local_day", 1), zone)
    day_end = F.when(next_midnight > as_of, as_of).otherwise(next_midnight)
    return days.withColumns(
        {"day_start": day_start("local_day", zone), "day_end": day_end}
    )


def join_overlapping_sessions(sessions: DataFrame, days: DataFrame) -> DataFrame:
    """Join each day to the sessions that start before ``day_end`` and are open or end after ``day_start``.

    An overlapping session either starts during the day or is already running when the day begins. Each
    case is a point-in-interval lookup, which avoids a cross join of days and sessions.
    """
    keyed_sessions = sessions.withColumnRenamed("id", "session_id")
    started_before_day = (
        TimeWindows(
            _add_window_bounds(keyed_sessions, "started_at", "ended_at"), ["session_id"]
        )
        .assign(days, "day_start")
        .filter(F.col("started_at") < F.least("day_start", "day_end"))
    )
    started_during_day = (
        TimeWindows(_add_window_bounds(days, "day_start", "day_end"), days.columns)
        .assign(keyed_sessions, "started_at")
        .filter(F.col("ended_at").isNull() | (F.col("ended_at") > F.col("day_start")))
    )
    return started_before_day.unionByName(started_during_day).drop(
        "window_start", "window_end"
    )


def explode_sessions_by_day(
    sessions: DataFrame, days: Sequence[date], zone: str, as_of: datetime
) -> DataFrame:
    """Explode sessions over the given days in one zone, like :func:`join_overlapping_sessions` but without a join."""
    # A local date is at most one day away from the UTC date.
    first_day = F.greatest(F.date_sub(utc_day("started_at"), 1), F.lit(min(days)))
    last_day = F.least(F.date_add(utc_day("ended_at"), 1), F.lit(max(days)))
    exploded_df = sessions.filter(first_day <= last_day).withColumn(
        "local_day", F.explode(F.sequence(first_day, last_day))
    )
    requested_df = exploded_df.filter(F.col("local_day").isin(*days)).withColumn(
        "time_zone", F.lit(zone)
    )
    session_days = add_day_bounds(requested_df, timestamp_literal(as_of))
    is_running = F.col("ended_at").isNull() | (F.col("ended_at") > F.col("day_start"))
    return session_days.filter(
        (F.col("started_at") < F.col("day_end")) & is_running
    ).withColumnRenamed("id", "session_id")


def _add_window_bounds(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return df.withColumns(
        {"window_start": F.col(start_col), "window_end": F.col(end_col)}
    )


def clip_sessions(session_days: DataFrame) -> DataFrame:
    """Add window bounds for the intersection of each session and its day. Open sessions extend to ``day_end``."""
    return session_days.withColumns(
        {
            "window_start": F.greatest("started_at", "day_start"),
            "window_end": F.least("ended_at", "day_end"),
        }
    )


def find_gaps_by_period(sessions: DataFrame, periods: DataFrame) -> DataFrame:
    """Return intervals not covered by any session, clipped to each period's ``day_start`` and ``day_end``."""
    gaps = find_recording_gaps(sessions).select(
        F.unix_micros("window_start").alias("id"),
        F.col("window_start").alias("started_at"),
        F.col("window_end").alias("ended_at"),
    )
    clipped_gaps = clip_sessions(join_overlapping_sessions(materialize(gaps), periods))
    has_duration = F.col("window_start") < F.col("window_end")
    return clipped_gaps.filter(has_duration).select(
        *periods.columns, "window_start", "window_end"
    )
