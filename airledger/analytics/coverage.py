"""Coverage and gap reports for recording sessions and the polls that track them."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.text import null_if_empty
from airledger.functions.times import DAY, SECOND, micros_between, time_slot
from airledger.operators.calendar import find_gaps_by_period
from airledger.operators.observations import filter_sightings
from airledger.operators.payloads import attach_message_counts, total_messages
from airledger.operators.sequences import with_previous_row
from airledger.operators.sessions import (
    build_ended_session_windows,
    find_finalizations,
    attach_current_session,
    find_recording_gaps,
    detect_session_transitions,
    build_session_windows,
    rank_sessions_per_poll,
)
from airledger.operators.windows import TimeWindows
from airledger.workspace import materialize


def session_message_rates(
    messages: DataFrame, sessions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each started session's message count and rate per second, plus the log's total message count."""
    seconds = micros_between("window_start", "window_end") / float(SECOND)
    return attach_message_counts(
        build_session_windows(sessions, as_of), messages
    ).withColumns(
        {
            "per_second": F.when(seconds > 0, F.col("messages") / seconds),
            "total_messages": total_messages(messages).scalar(),
        }
    )


def unexported_snapshots(snapshots: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the snapshots outside every session, with the previous and next session IDs."""
    gaps = TimeWindows(materialize(find_recording_gaps(sessions)), ["window_start"])
    return gaps.assign(snapshots, "captured_at").select(
        "snapshot_id", "icao", "captured_at", "previous_session_id", "next_session_id"
    )


def session_overlaps(
    sessions: DataFrame, snapshots: DataFrame, messages: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each pair of overlapping sessions with the snapshot and message counts in the overlap.

    Two sessions overlap if one starts inside the other, so no cross join is needed. Rows are counted
    once per interval between consecutive overlap bounds, regardless of how many pairs share it.
    """
    windows = build_session_windows(sessions, as_of)
    later_sessions = windows.with_length.toDF("later_id", "later_start", "later_end")
    pairs = materialize(
        windows.assign(later_sessions, "later_start")
        .filter(
            F.struct("window_start", "session_id") < F.struct("later_start", "later_id")
        )
        .select(
            F.least("session_id", "later_id").alias("session_a"),
            F.greatest("session_id", "later_id").alias("session_b"),
            F.col("later_start").alias("window_start"),
            F.least("window_end", "later_end").alias("window_end"),
        )
    )
    bounds = pairs.select(
        F.explode(F.array("window_start", "window_end")).alias("window_end")
    ).distinct()
    consecutive_bounds = with_previous_row(
        bounds, keys=[], order=["window_end"], slice_width=DAY
    )
    intervals = TimeWindows(
        materialize(
            consecutive_bounds.select(
                F.col("previous.window_end").alias("window_start"), "window_end"
            )
        ),
        ["window_start"],
    )
    counts = intervals.count(snapshots, "captured_at", "snapshots").unionByName(
        intervals.count(messages, "received_at", "messages"), allowMissingColumns=True
    )
    overlaps = TimeWindows(pairs, ["session_a", "session_b"])
    totals = (
        overlaps.assign(
            counts.withColumnRenamed("window_start", "stretch_start"), "stretch_start"
        )
        .groupBy(*overlaps.keys)
        .agg(F.sum("snapshots").alias("snapshots"), F.sum("messages").alias("messages"))
    )
    column_renames = {"window_start": "overlap_start", "window_end": "overlap_end"}
    return overlaps.with_counts(totals).withColumnsRenamed(column_renames)


def recording_coverage(
    sessions: DataFrame, messages: DataFrame, days: DataFrame
) -> DataFrame:
    """Report recorded time, gaps and uncovered messages for each of ``days``, which share one time zone."""
    gaps = materialize(find_gaps_by_period(sessions, days))
    duration = micros_between("window_start", "window_end")
    day_windows = TimeWindows(
        days.select(
            "local_day",
            F.col("day_start").alias("window_start"),
            F.col("day_end").alias("window_end"),
        ),
        ["local_day"],
    )
    messages_with_day = day_windows.assign(messages, "received_at").select(
        "local_day", "received_at"
    )
    message_counts = (
        TimeWindows(gaps.select("window_start", "window_end"), ["window_start"])
        .assign(messages_with_day, "received_at", "left")
        .groupBy("local_day")
        .agg(
            F.count("*").alias("messages"),
            F.count("window_start").alias("uncovered_messages"),
        )
    )
    gap_stats = gaps.groupBy("local_day").agg(
        F.sum(duration).alias("gap_micros"),
        F.count("*").alias("gaps"),
        F.max(duration).alias("longest_gap_micros"),
    )
    day_micros = F.greatest(duration, F.lit(0))
    return day_windows.with_counts(gap_stats, message_counts).select(
        "local_day",
        day_micros.alias("day_micros"),
        (day_micros - F.col("gap_micros")).alias("covered_micros"),
        "gaps",
        "longest_gap_micros",
        "messages",
        "uncovered_messages",
    )


def missed_sessions(
    polls: DataFrame, sessions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the sessions that were never current at a poll, with the reason and the counts a replay would recover."""
    polled = (
        rank_sessions_per_poll(polls, sessions)
        .groupBy("session_id")
        .agg(F.bool_or("is_current").alias("was_current"))
    )
    reason = (
        F.when(F.col("window_end") <= F.col("window_start"), "empty")
        .when(F.col("was_current").isNull(), "unpolled")
        .when(~F.col("was_current"), "shadowed")
    )
    with_reason = (
        build_session_windows(sessions)
        .rows.join(polled, "session_id", "left")
        .withColumn("reason", reason)
    )
    missed_windows = TimeWindows(
        materialize(with_reason.filter(F.col("reason").isNotNull())), ["session_id"]
    )
    counts = (
        missed_windows.assign(snapshots, "captured_at")
        .groupBy("session_id")
        .agg(
            F.count("*").alias("snapshots"),
            F.count_distinct(F.lower(null_if_empty("icao"))).alias("aircraft"),
        )
    )
    return missed_windows.with_counts(counts).select(
        "session_id", "reason", "snapshots", "aircraft"
    )


def finalization_drift(
    polls: DataFrame, sessions: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Compare each session's last live finalization, which ends at a poll, with its actual window."""
    finalized = (
        find_finalizations(
            detect_session_transitions(attach_current_session(polls, sessions))
        )
        .groupBy("session_id")
        .agg(F.max("polled_at").alias("finalized_at"))
    )
    extended_windows = (
        build_ended_session_windows(sessions)
        .rows.join(finalized, "session_id")
        .withColumns(
            {
                "ended_at": F.col("window_end"),
                "window_end": F.greatest("window_end", "finalized_at"),
            }
        )
    )
    windows = TimeWindows(materialize(extended_windows), ["session_id"])
    captured_at = F.col("captured_at")
    last_live = F.col("last_live")
    last_true = F.col("last_true")
    differences = (
        windows.assign(filter_sightings(snapshots), "captured_at")
        .groupBy("session_id", "hex")
        .agg(
            F.max(F.when(captured_at < F.col("finalized_at"), captured_at)).alias(
                "last_live"
            ),
            F.max(F.when(captured_at < F.col("ended_at"), captured_at)).alias(
                "last_true"
            ),
        )
        .groupBy("session_id")
        .agg(
            F.count_if(last_true.isNull()).alias("extra_aircraft"),
            F.count_if(last_live.isNull()).alias("missing_aircraft"),
            F.count_if(last_live != last_true).alias("changed_aircraft"),
            F.count_if(last_live == last_true).alias("same_aircraft"),
        )
    )
    return windows.with_counts(differences).drop(
        "window_start", "window_end", "ended_at"
    )


def reception_outages(
    messages: DataFrame, sessions: DataFrame, as_of: datetime, min_seconds: int = 300
) -> DataFrame:
    """Find intervals longer than ``min_seconds`` in which a session was recording but received no messages.

    An outage cannot fit inside a slot of that length, so only each slot's first and last message
    are needed. The number of rows sorted per session depends on its duration, not its message volume.
    """
    threshold_micros = min_seconds * SECOND
    windows = build_session_windows(sessions, as_of)
    slot_bounds = (
        windows.assign(messages, "received_at")
        .groupBy("session_id", time_slot("received_at", threshold_micros).alias("slot"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
        .drop("slot")
    )
    endpoints = F.explode(F.array("window_start", "window_end"))
    session_bounds = windows.with_length.select(
        "session_id", endpoints.alias("first_at")
    )
    return (
        slot_bounds.unionByName(session_bounds.withColumn("last_at", F.col("first_at")))
        .select(
            "session_id",
            F.lag("last_at")
            .over(Window.partitionBy("session_id").orderBy("first_at", "last_at"))
            .alias("silent_from"),
            F.col("first_at").alias("silent_until"),
        )
        .withColumn("silent_micros", micros_between("silent_from", "silent_until"))
        .filter(F.col("silent_micros") > threshold_micros)
    )


def undecoded_addresses(
    messages: DataFrame, snapshots: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return the addresses that sent messages in a session but have no snapshot in it."""
    windows = build_session_windows(sessions)
    received = windows.assign(
        filter_sightings(messages, "received_at"), "received_at"
    ).select("session_id", "hex", "received_at")
    decoded = windows.assign(filter_sightings(snapshots), "captured_at", "left").select(
        "session_id", "hex"
    )
    return (
        received.unionByName(decoded, allowMissingColumns=True)
        .groupBy("session_id", "hex")
        .agg(
            F.count("received_at").alias("messages"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.bool_or(F.col("received_at").isNull()).alias("is_decoded"),
        )
        .withColumn(
            "known_elsewhere", F.bool_or("is_decoded").over(Window.partitionBy("hex"))
        )
        .filter(~F.col("is_decoded"))
        .drop("is_decoded")
    )
