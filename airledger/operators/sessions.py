"""Recording sessions: time windows, current-session lookup and transitions between polls."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import DAY, timestamp_literal, time_slot
from airledger.operators.sequences import add_running_total, with_previous_row
from airledger.operators.windows import TimeWindows


def build_session_windows(
    sessions: DataFrame, default_end: datetime | None = None
) -> TimeWindows:
    """Build a window for each session with a start time. Open sessions end at ``default_end``, if given."""
    window_end = (
        F.coalesce("ended_at", timestamp_literal(default_end))
        if default_end
        else F.col("ended_at")
    )
    windows = sessions.filter(F.col("started_at").isNotNull()).select(
        F.col("id").alias("session_id"),
        F.col("started_at").alias("window_start"),
        window_end.alias("window_end"),
    )
    return TimeWindows(windows, ["session_id"])


def build_ended_session_windows(sessions: DataFrame) -> TimeWindows:
    """Build a window for each session with both a start and an end time."""
    return build_session_windows(sessions.filter(F.col("ended_at").isNotNull()))


def filter_active_sessions(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Keep sessions that have started and not yet ended at ``as_of``."""
    as_of_ts = timestamp_literal(as_of)
    return sessions.filter(
        (F.col("started_at") <= as_of_ts)
        & (F.col("ended_at").isNull() | (F.col("ended_at") > as_of_ts))
    )


def get_current_session(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the most recently started active session, breaking ties by highest id. Empty if none is active."""
    return (
        filter_active_sessions(sessions, as_of)
        .orderBy(F.desc("started_at"), F.desc("id"))
        .limit(1)
    )


def add_session_numbers(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``session_no``, the 1-based row number within ``keys``, oldest session first."""
    start_time_window = Window.partitionBy(*keys).orderBy("started_at", "session_id")
    return sessions.withColumn("session_no", F.row_number().over(start_time_window))


def rank_sessions_per_poll(polls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rank the sessions active at each poll, latest start first. The current session has ``precedence`` 1."""
    recency_window = Window.partitionBy("tick_id").orderBy(
        F.desc("window_start"), F.desc("session_id")
    )
    return (
        build_session_windows(sessions)
        .assign(polls, "polled_at")
        .select(
            "tick_id",
            "session_id",
            "polled_at",
            F.row_number().over(recency_window).alias("precedence"),
        )
        .withColumn("is_current", F.col("precedence") == 1)
    )


def attach_current_session(polls: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each poll with its current session's ``session_id`` and ``started_at``, or nulls if there is none."""
    active_sessions = build_session_windows(sessions).assign(polls, "polled_at", "left")
    return active_sessions.groupBy("tick_id", "polled_at").agg(
        F.max_by("session_id", F.struct("window_start", "session_id")).alias(
            "session_id"
        ),
        F.max("window_start").alias("started_at"),
    )


def detect_session_transitions(polls_with_sessions: DataFrame) -> DataFrame:
    """Compare each row from :func:`attach_current_session` with the previous poll.

    ``transition`` is ``idle`` (neither poll has a session), ``open``, ``continue``, ``rotate`` (a different
    session became current) or ``close``.
    """
    polls_with_previous = with_previous_row(
        polls_with_sessions, keys=[], order=["polled_at", "tick_id"], slice_width=DAY
    )
    return label_transitions(polls_with_previous)


def label_transitions(polls: DataFrame) -> DataFrame:
    """Label polls that already have a ``previous`` struct. See :func:`detect_session_transitions` for the labels."""
    previous_id = F.col("previous.session_id")
    current_id = F.col("session_id")
    transition = (
        F.when(
            previous_id.isNull(), F.when(current_id.isNull(), "idle").otherwise("open")
        )
        .when(current_id.isNull(), "close")
        .when(current_id == previous_id, "continue")
        .otherwise("rotate")
    )
    return polls.select(
        "tick_id",
        "polled_at",
        "session_id",
        "started_at",
        previous_id.alias("previous_session_id"),
        F.col("previous.started_at").alias("previous_started_at"),
        transition.alias("transition"),
    )


def poll_sort_key() -> Column:
    """Return the sort key that orders polls by time, then by id."""
    return F.struct("polled_at", "tick_id")


def get_latest_poll(transitions: DataFrame) -> DataFrame:
    """Return the latest poll with its session, or no rows if the input is empty."""
    polls = transitions.select("tick_id", "polled_at", "session_id", "started_at")
    return polls.orderBy(poll_sort_key().desc()).limit(1)


def find_finalizations(transitions: DataFrame) -> DataFrame:
    """Return the polls at which a session stopped being current, with that session's id and start time."""
    return transitions.filter(F.col("transition").isin("rotate", "close")).select(
        "tick_id",
        "polled_at",
        F.col("previous_session_id").alias("session_id"),
        F.col("previous_started_at").alias("started_at"),
    )


def find_recording_gaps(sessions: DataFrame) -> DataFrame:
    """Return the maximal intervals not covered by any session, with the adjacent sessions' ids.

    A gap begins wherever the running total of session starts (+1) and ends (-1) returns to zero.
    The first gap starts at ``datetime.min``; the last has a null ``window_end``.
    """
    boundary_events = F.expr(
        """inline(array(
            named_struct('at', window_start, 'change', 1, 'starting', session_id, 'ending', null),
            named_struct('at', window_end, 'change', -1, 'starting', null, 'ending', session_id)))"""
    )
    sentinel_events = sessions.sparkSession.range(0, 2, 1, 1).select(
        F.when(F.col("id") == 0, timestamp_literal(datetime.min))
        .otherwise(timestamp_literal(datetime.max))
        .alias("at"),
        F.lit(0).alias("change"),
    )
    net_changes = (
        build_session_windows(sessions)
        .with_length.select(boundary_events)
        .filter(F.col("at").isNotNull())
        .unionByName(sentinel_events, allowMissingColumns=True)
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            F.max("starting").alias("starting"),
            F.max("ending").alias("ending"),
        )
    )
    day_slice = time_slot("at", DAY)
    active_counts = add_running_total(
        net_changes,
        "recording",
        F.col("change"),
        keys=[],
        order=["at"],
        slice_no=day_slice,
    )
    return (
        with_previous_row(active_counts, keys=[], order=["at"], slice_width=DAY)
        .filter(F.col("previous.recording") == 0)
        .select(
            F.col("previous.at").alias("window_start"),
            F.nullif("at", timestamp_literal(datetime.max)).alias("window_end"),
            F.col("previous.ending").alias("previous_session_id"),
            F.col("starting").alias("next_session_id"),
        )
    )
