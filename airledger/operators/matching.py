"""Match each aircraft's messages and snapshots by time without a range join.

A range join would produce a quadratic number of pairs for a high-volume transmitter. Instead, both
inputs are unioned into one timeline, partitioned into time slices and matched using running aggregates.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import micros_between, time_slot
from airledger.operators.joins import HotKeys
from airledger.operators.observations import filter_sightings
from airledger.operators.sequences import (
    SLICE_COLUMN,
    Bursts,
    get_slice_width,
    accumulate_within_slices,
    explode_to_slices,
)


def join_messages_to_states(
    messages: DataFrame, snapshots: DataFrame, max_age: int
) -> DataFrame:
    """As-of join messages, grouped by aircraft and timestamp, to the latest snapshot at most ``max_age`` microseconds old."""
    slice_width = get_slice_width(messages)
    snapshot_events = filter_sightings(snapshots).select(
        "hex",
        F.col("captured_at").alias("at"),
        explode_to_slices("captured_at", max_age, slice_width).alias(SLICE_COLUMN),
        "snapshot_id",
        "altitude",
    )
    message_events = filter_sightings(messages, "received_at").select(
        "hex",
        F.col("received_at").alias("at"),
        time_slot("received_at", slice_width).alias(SLICE_COLUMN),
    )
    events = snapshot_events.unionByName(message_events, allowMissingColumns=True)
    # A snapshot replicated into a later slice also counts towards that slice's skew.
    bursts = _detect_bursts(
        events.withColumn("at", F.timestamp_micros(F.col(SLICE_COLUMN) * slice_width))
    )
    state_age = micros_between("state.at", "at")
    return (
        _forward_fill_states(events, bursts)
        .filter(F.col("messages") > 0)
        .withColumn("state", F.when(state_age <= max_age, F.col("state")))
        .select(
            "hex",
            F.col("at").alias("received_at"),
            "messages",
            "state.snapshot_id",
            "state.altitude",
            state_age.alias("age_micros"),
        )
    )


def _forward_fill_states(events: DataFrame, bursts: Bursts) -> DataFrame:
    """Return one row per aircraft, slice and timestamp, with its ``messages`` count and forward-filled ``state``.

    Regular slices share a single shuffle and sort between the aggregation and the forward fill. Only bursts,
    which may contain many duplicates, are pre-aggregated before the shuffle and split into smaller slices.
    """
    group_keys = ["hex", SLICE_COLUMN, "at"]
    message_count = F.count_if(F.col("snapshot_id").isNull()).alias("messages")
    state = F.when(
        F.col("snapshot_id").isNotNull(), F.struct("at", "snapshot_id", "altitude")
    )
    in_burst = bursts.crowded.may_contain("hex", SLICE_COLUMN)

    regular_df = (
        events.filter(~in_burst)
        .repartition("hex", SLICE_COLUMN)
        .groupBy(group_keys)
        .agg(message_count, F.max(state).alias("state"))
    )
    states = accumulate_within_slices(
        regular_df, ["hex"], "at", replace(bursts, crowded=HotKeys({})), state=F.max
    )
    if not bursts.crowded:
        return states
    latest_snapshot_aggs = [
        F.max("snapshot_id").alias("snapshot_id"),
        F.max_by("altitude", "snapshot_id").alias("altitude"),
    ]
    burst_df = (
        events.filter(in_burst)
        .groupBy(group_keys)
        .agg(message_count, *latest_snapshot_aggs)
    )
    burst_df = burst_df.select(*group_keys, "messages", state.alias("state"))
    return states.unionByName(
        accumulate_within_slices(burst_df, ["hex"], "at", bursts, state=F.max)
    )


def count_supporting_messages(
    reports: DataFrame, message_counts: DataFrame, lookback: int
) -> DataFrame:
    """Count the aircraft's messages in the ``lookback`` microseconds up to each report, inclusive of both bounds.

    Args:
        reports: Rows with ``snapshot_id``, ``hex`` and ``at``.
        message_counts: Rows with ``hex``, ``at`` and a ``messages`` count.
    """
    slice_width = get_slice_width(reports)
    reports = reports.select(
        "snapshot_id", "hex", "at", time_slot("at", slice_width).alias(SLICE_COLUMN)
    )
    message_events = message_counts.select(
        "hex",
        "at",
        "messages",
        explode_to_slices("at", lookback, slice_width).alias(SLICE_COLUMN),
    )
    events = message_events.unionByName(reports, allowMissingColumns=True)
    timeline = events.groupBy("hex", SLICE_COLUMN, "at").agg(
        F.zeroifnull(F.sum("messages")).alias("messages"),
        F.count("snapshot_id").alias("reports"),
    )
    # Add each message on arrival and subtract it on expiry, so the running sum is a sliding window count.
    expiry = F.timestamp_micros(F.unix_micros("at") + lookback + 1)
    expires_in_slice = (F.col("messages") > 0) & (
        time_slot(expiry, slice_width) == F.col(SLICE_COLUMN)
    )
    sign = F.col("sign")
    signed_events = timeline.withColumn(
        "sign",
        F.explode(F.when(expires_in_slice, F.lit([1, -1])).otherwise(F.lit([1]))),
    )
    deltas = signed_events.withColumns(
        {
            "at": F.when(sign > 0, F.col("at")).otherwise(expiry),
            "messages": sign * F.col("messages"),
            "last_heard": F.when(F.col("messages") > 0, F.col("at")),
        }
    )
    running_totals = accumulate_within_slices(
        deltas, ["hex"], "at", _detect_bursts(events), messages=F.sum, last_heard=F.max
    )
    totals_at_reports = running_totals.filter((sign > 0) & (F.col("reports") > 0))
    join_keys = ["hex", "at"]
    joined_df = HotKeys.of(reports, join_keys).join(
        reports, totals_at_reports, join_keys, spread_by="snapshot_id"
    )
    return joined_df.select(
        "snapshot_id",
        "hex",
        "messages",
        F.when(F.col("messages") > 0, F.col("last_heard")).alias("last_received_at"),
    )


def _detect_bursts(events: DataFrame) -> Bursts:
    return Bursts.of(events, ["hex"], "at")
