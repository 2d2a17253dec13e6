"""Streaming jobs that incrementally update tables and documents from the snapshot stream."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.times import SECOND, timestamp_literal, local_day
from airledger.operators.observations import (
    filter_recent,
    get_latest_per_aircraft,
    get_latest_rows,
    filter_sightings,
)
from airledger.operators.payloads import order_by_recency, to_entries
from airledger.operators.sessions import build_session_windows
from airledger.operators.spells import (
    merge_spell_segments,
    assign_spell_numbers,
    build_spell_segments,
)
from airledger.schemas import SNAPSHOTS
from airledger.settings import DEFAULT_MAX_AGE_SECONDS, ExportSettings
from airledger.sinks.documents import write_latest_document
from airledger.sinks.tables import VersionedTable, keep_all, upsert_by
from airledger.sources.tables import empty_table
from airledger.streaming.base import StreamJob
from airledger.streaming.polls import read_clock_poll_stream
from airledger.workspace import materialize


class LiveView(StreamJob):
    """Publish the current state of every recently seen aircraft as the latest document.

    The stored view is the job's only state. The clock only moves forward, so an expired snapshot
    can never reappear, and the state stays as small as the document.

    Args:
        clock: Returns the timestamp of each refresh.
        message_total: Returns the document's message count, e.g. from a ``StreamingMessageCounter`` job.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: ExportSettings,
        clock: Callable[[], datetime] = lambda: datetime.now(timezone.utc),
        message_total: Callable[[], int] = lambda: 0,
    ):
        folder = settings.table_folder("live_view")
        schema = f"{SNAPSHOTS.schema.toDDL()}, as_of timestamp, messages long"
        super().__init__(folder, VersionedTable(spark, f"{folder}/state", schema))
        self.spark = spark
        self.settings = settings
        self.clock = clock
        self.message_total = message_total

    def start(
        self, stream: DataFrame, refresh_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query. With a refresh interval, a heartbeat row per trigger expires aircraft even without input."""
        if refresh_seconds is not None:
            heartbeat = read_clock_poll_stream(self.spark).select(
                F.col("polled_at").alias("stored_at")
            )
            stream = stream.unionByName(heartbeat, allowMissingColumns=True)
        return super().start(stream, refresh_seconds)

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input, refreshing the view even if there is none."""
        previous_batch_id = self.table.last_batch()
        self.start(stream).awaitTermination()
        if self.table.last_batch() == previous_batch_id:
            self.commit(empty_table(self.spark, SNAPSHOTS.schema), None)
        return self.read()

    def commit(self, batch_df: DataFrame, batch_id: str | None) -> None:
        as_of = self.clock()
        message_count = self.message_total()
        combined_df = self.table.read().drop("as_of", "messages").unionByName(batch_df)
        recent_df = filter_recent(combined_df, as_of, self.settings.max_age_seconds)
        state_df = materialize(
            get_latest_per_aircraft(recent_df).withColumn(
                "as_of", timestamp_literal(as_of)
            )
        )
        write_latest_document(state_df, self.settings, as_of, message_count)
        self.table.replace(
            state_df.withColumn("messages", F.lit(message_count).cast("long")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the last published entries, ranked newest first, with the document's message count."""
        return order_by_recency(to_entries(self.table.read()))


class SessionStates(StreamJob):
    """Track the latest state and snapshot count per session and aircraft, to avoid a rescan when a session ends."""

    output_mode = "update"

    def __init__(self, sessions: DataFrame, folder: str):
        schema = (
            "session_id long, hex string, snapshots long, snapshot_id long, captured_at timestamp, "
            "altitude int, lat double, lon double"
        )
        states_table = VersionedTable(
            sessions.sparkSession,
            f"{folder}/states",
            schema,
            merge=upsert_by("session_id", "hex"),
        )
        super().__init__(folder, states_table)
        self.sessions = sessions

    def transform(self, snapshots: DataFrame) -> DataFrame:
        in_session_df = build_session_windows(self.sessions).assign(
            filter_sightings(snapshots), "captured_at"
        )
        states_df = in_session_df.select(
            "session_id", "hex", "snapshot_id", "captured_at", "altitude", "lat", "lon"
        )
        return get_latest_rows(states_df, ["hex", "session_id"], snapshots=F.count("*"))


class AircraftPresence(StreamJob):
    """Track the intervals (spells) during which each aircraft is in the rolling view.

    Each batch appends its own intervals, and those within the maximum gap are merged on read. Late data can
    therefore extend or bridge intervals of any age without reprocessing earlier batches. A session window would
    need to keep every interval in the state store for this, and process each aircraft's rows in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS,
    ):
        schema = "hex string, first_seen timestamp, last_seen timestamp, snapshots long"
        super().__init__(
            folder,
            VersionedTable(
                spark, f"{folder}/spells", schema, merge=self._join_touching
            ),
        )
        self.max_gap = max_age_seconds * SECOND

    def commit(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.append(
            merge_spell_segments(
                build_spell_segments(filter_sightings(batch_df), self.max_gap)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per presence interval, including those still open."""
        expires_at = F.timestamp_micros(
            F.unix_micros("last_seen") + self.max_gap
        ).alias("expires_at")
        return self.table.read().select(
            "hex", F.col("first_seen").alias("appeared_at"), expires_at, "snapshots"
        )

    def _join_touching(self, intervals: DataFrame) -> DataFrame:
        return merge_spell_segments(assign_spell_numbers(intervals, self.max_gap))


class FirstSightings(StreamJob):
    """Emit the first snapshot to arrive for each aircraft and local day.

    ``dropDuplicates`` would keep an arbitrary row of a batch and shuffle every row. An aggregation
    selects the earliest row within each task before the shuffle. It also tracks the minimum and maximum
    batch timestamps: if they are equal, the aircraft is new that day.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, zone: str):
        schema = "local_day date, hex string, snapshot_id long, captured_at timestamp, stored_at timestamp"
        super().__init__(
            folder, VersionedTable(spark, f"{folder}/announced", schema, merge=keep_all)
        )
        self.zone = zone

    def transform(self, snapshots: DataFrame) -> DataFrame:
        return (
            filter_sightings(snapshots)
            .withColumn("batch_time", F.current_timestamp())
            .groupBy("hex", local_day("captured_at", self.zone).alias("local_day"))
            .agg(
                F.min(F.struct("stored_at", "snapshot_id", "captured_at")).alias(
                    "first"
                ),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
            .select("local_day", "hex", "first.*")
        )
