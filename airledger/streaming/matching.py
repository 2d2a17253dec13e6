"""Match the snapshot stream against the message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import HOUR, SECOND, floor_div, time_slot
from airledger.operators.joins import HotKeys
from airledger.operators.matching import count_supporting_messages
from airledger.operators.observations import filter_window, filter_sightings
from airledger.operators.sequences import (
    SLICE_COLUMN,
    get_slice_width,
    explode_to_slices,
)
from airledger.sinks.tables import VersionedTable, upsert_by
from airledger.streaming.base import StreamJob
from airledger.workspace import materialize


def union_radio_events(snapshots_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    """Union both streams into events with ``hex``, ``at`` and ``snapshot_id`` (null for messages)."""
    snapshot_events_df = filter_sightings(snapshots_df).select(
        "hex", F.col("captured_at").alias("at"), "snapshot_id"
    )
    message_events_df = filter_sightings(messages_df, "received_at").select(
        "hex", F.col("received_at").alias("at")
    )
    return snapshot_events_df.unionByName(message_events_df, allowMissingColumns=True)


class MessageMatcher(StreamJob):
    """Counts the recent messages supporting each snapshot in a :func:`union_radio_events` stream.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, events are stored partitioned by hour and sorted by time. Each batch reads only the affected
    partitions and recomputes counts for the affected time slices of each aircraft.
    """

    def __init__(self, spark: SparkSession, folder: str, lookback_seconds: int = 5):
        schema = (
            "snapshot_id long, hex string, messages long, last_received_at timestamp"
        )
        super().__init__(
            folder,
            VersionedTable(
                spark, f"{folder}/matches", schema, merge=upsert_by("snapshot_id")
            ),
        )
        self.reach = lookback_seconds * SECOND
        self._events = VersionedTable(
            spark,
            f"{folder}/events",
            "hex string, at timestamp, snapshot_id long, hour_no long",
            partition_by=["hour_no"],
            merge=_cluster_by_hour,
        )

    def commit(self, batch_df: DataFrame, batch_name: str) -> None:
        self._events.append(
            _cluster_by_hour(batch_df.withColumn("hour_no", time_slot("at", HOUR))),
            batch_name,
        )
        self._events.discard_own_history()
        new_events_df = self._events.read_last_batch()
        snapshots_df, messages_df = (
            _split_snapshots_and_messages(new_events_df)
            if self.table.is_new()
            else self._around(new_events_df)
        )
        self.table.append(
            count_supporting_messages(snapshots_df, messages_df, self.reach), batch_name
        )

    def _around(self, new_events_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return stored snapshots in the slices affected by new events, and messages covering their lookback windows."""
        width = get_slice_width(new_events_df)
        affected_slices_df = new_events_df.select(
            "hex", explode_to_slices("at", self.reach, width).alias(SLICE_COLUMN)
        ).distinct()
        start = F.col(SLICE_COLUMN) * width - self.reach
        end = (F.col(SLICE_COLUMN) + 1) * width
        hours_df = affected_slices_df.withColumn(
            "hour_no",
            F.explode(F.sequence(floor_div(start, HOUR), floor_div(end - 1, HOUR))),
        )
        hour_partitions, min_start, max_end = hours_df.agg(
            F.collect_set("hour_no"), F.min(start), F.max(end)
        ).first()
        candidates_df = filter_window(
            self._events.read().filter(F.col("hour_no").isin(hour_partitions)),
            "at",
            min_start,
            max_end,
        )
        sliced_df = candidates_df.withColumn(SLICE_COLUMN, time_slot("at", width))
        join_keys = ["hex", SLICE_COLUMN]
        lookback_slices_df = affected_slices_df.select(
            "hex",
            F.explode(F.sequence(floor_div(start, width), SLICE_COLUMN)).alias(
                SLICE_COLUMN
            ),
        ).distinct()
        hot_keys, (snapshots_df, messages_df) = HotKeys.of(
            sliced_df, join_keys
        ), _split_snapshots_and_messages(sliced_df)
        message_counts_df = messages_df.groupBy(*join_keys, "at").agg(
            F.sum("messages").alias("messages")
        )
        affected_snapshots_df = hot_keys.join(
            snapshots_df, affected_slices_df, join_keys, spread_by="snapshot_id"
        )
        return materialize(affected_snapshots_df), materialize(
            hot_keys.join(
                message_counts_df, lookback_slices_df, join_keys, spread_by="at"
            )
        )


def _cluster_by_hour(events: DataFrame) -> DataFrame:
    """Cluster events by hour and sort by time. Unlike a repartition, rebalancing splits skewed hours."""
    return events.hint("rebalance", "hour_no").sortWithinPartitions("hour_no", "at")


def _split_snapshots_and_messages(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_message = F.col("snapshot_id").isNull()
    return events.filter(~is_message), events.filter(is_message).withColumn(
        "messages", F.lit(1)
    )
