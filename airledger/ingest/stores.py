"""Long-term storage for the recorded tables, partitioned by day so that exports scan only the days they need."""

from datetime import date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import day_label, utc_day
from airledger.operators.observations import filter_window
from airledger.schemas import MESSAGES, SESSIONS, SNAPSHOTS, Table
from airledger.sinks.tables import VersionedTable
from airledger.sources.tables import RecordingSource, conform_to_schema
from airledger.streaming.base import StreamJob


class SnapshotStore:
    """Raw snapshots, partitioned by ``capture_day`` and then by ingestion batch.

    A batch contains the snapshots of one UTC day of ``stored_at`` and is identified by ``arrival_day``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SNAPSHOTS.schema.toDDL()}, capture_day string, arrival_day date"
        self._table = VersionedTable(
            spark, folder, schema, partition_by=["capture_day", "arrival_day"]
        )

    def read(self) -> DataFrame:
        """Return all stored snapshots."""
        return self._table.read()

    def add(self, snapshots: DataFrame, batches_per_commit: int = 7) -> None:
        """Append the batches in ``snapshots``, oldest first, in atomic commits of up to ``batches_per_commit``.

        Batches that are already stored are detected by a checksum of their IDs and skipped, so an interrupted
        run can resume and redelivery is idempotent. If a batch has grown, only its new rows are appended.
        """
        incoming = conform_to_schema(snapshots, SNAPSHOTS).withColumns(
            {
                "capture_day": day_label("captured_at"),
                "arrival_day": utc_day("stored_at"),
            }
        )
        stored_checksums = _batch_checksums(self.read())
        pending_days = sorted(
            day
            for day, checksum in _batch_checksums(incoming).items()
            if stored_checksums.get(day) != checksum
        )
        for days in batched(pending_days, batches_per_commit):
            start, end = (
                datetime.combine(day, time.min)
                for day in (days[0], days[-1] + timedelta(days=1))
            )
            day_filter = F.col("arrival_day").isin(*days)
            new_rows = filter_window(incoming, "stored_at", start, end).filter(
                day_filter
            )
            if stored_checksums.keys() & days:
                new_rows = new_rows.join(
                    self.read().filter(day_filter), "snapshot_id", "left_anti"
                )
            self._table.append(
                _rebalance_for_write(
                    new_rows, ["capture_day", "arrival_day"], "captured_at"
                )
            )

    def summary(self) -> DataFrame:
        """Return summary statistics per capture day."""
        per_address = (
            self.read()
            .groupBy("capture_day", "arrival_day", "icao")
            .agg(
                F.count("*").alias("snapshots"),
                F.min("captured_at").alias("first_at"),
                F.max("captured_at").alias("last_at"),
                F.sum(F.coalesce(F.length("snapshot"), F.lit(0))).alias("json_chars"),
            )
        )
        return per_address.groupBy("capture_day").agg(
            F.sum("snapshots").alias("snapshots"),
            F.count_distinct("arrival_day").alias("batches"),
            F.count_distinct("icao").alias("raw_icaos"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("json_chars").alias("json_chars"),
        )


class MessageStore(StreamJob):
    """The message log, ingested from a file stream and partitioned by ``receive_day``.

    Messages have no key and identical rows are separate messages, so they cannot be deduplicated by
    content. Instead, the streaming checkpoint tracks which files have been loaded.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{MESSAGES.schema.toDDL()}, receive_day string"
        super().__init__(
            folder,
            VersionedTable(
                spark, f"{folder}/log", schema, partition_by=["receive_day"]
            ),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("receive_day", day_label("received_at"))

    def commit(self, df: DataFrame, batch_id: str) -> None:
        self.table.append(
            _rebalance_for_write(df, ["receive_day"], "received_at"), batch_id
        )

    def summary(self) -> DataFrame:
        """Return summary statistics per receive day."""
        row_counts = (
            self.read()
            .groupBy("receive_day", *MESSAGES.schema.names)
            .agg(F.count("*").alias("copies"))
        )
        return row_counts.groupBy("receive_day").agg(
            F.sum("copies").alias("messages"),
            F.count("*").alias("distinct_rows"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )


class SessionStore:
    """A replica of the session table, upserted from dated extracts. Rows are never deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(
            spark,
            folder,
            f"{SESSIONS.schema.toDDL()}, inserted_on date, changed_on date",
        )

    def read(self) -> DataFrame:
        """Return the sessions, with the dates of the extracts that inserted and last updated them."""
        return self._table.read()

    def merge(self, extract: DataFrame, extract_date: date) -> None:
        """Upsert an extract: insert new sessions and update changed ones.

        An extract no newer than the last merged one is skipped, so an interrupted run can be restarted safely.
        """
        batch_id = extract_date.isoformat()
        if batch_id <= (self._table.last_batch() or ""):
            return
        batch_date = F.lit(batch_id).cast("date")
        incoming = conform_to_schema(extract, SESSIONS).select(
            "id", F.struct("started_at", "ended_at").alias("incoming")
        )
        stored_times = F.struct("started_at", "ended_at")
        needs_upsert = F.col("inserted_on").isNull() | (
            F.col("incoming") != stored_times
        )
        merged = (
            self.read()
            .join(incoming, "id", "full")
            .select(
                "id",
                F.when(needs_upsert, F.col("incoming"))
                .otherwise(stored_times)
                .alias("times"),
                F.coalesce("inserted_on", batch_date).alias("inserted_on"),
                F.when(needs_upsert, batch_date)
                .otherwise(F.col("changed_on"))
                .alias("changed_on"),
            )
        )
        self._table.replace(merged.select("*", "times.*"), batch_id)


class Warehouse(RecordingSource):
    """The snapshot, message and session stores under one folder, usable as the source of any export."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.snapshot_store = SnapshotStore(spark, f"{folder}/snapshots")
        self.message_store = MessageStore(spark, f"{folder}/messages")
        self.session_store = SessionStore(spark, f"{folder}/sessions")

    def read(self, table: Table) -> DataFrame:
        """Read a stored table. Snapshots and messages keep their day column so time filters can prune partitions."""
        if table is SESSIONS:
            return conform_to_schema(self.session_store.read(), SESSIONS)
        return {SNAPSHOTS.name: self.snapshot_store, MESSAGES.name: self.message_store}[
            table.name
        ].read()

    def message_total(self) -> int:
        """Return the total message count. Each live-mode poll counts only the batches added since the previous poll."""
        return self.message_store.table.count()


def _batch_checksums(snapshots: DataFrame) -> dict[date, tuple[int, int]]:
    """Return each batch's row count and an order-independent hash of its snapshot IDs."""
    checksum = F.struct(F.count("*"), F.bit_xor(F.xxhash64("snapshot_id")))
    return dict(snapshots.groupBy("arrival_day").agg(checksum).collect())


def _rebalance_for_write(
    df: DataFrame, partition_columns: list[str], time_column: str
) -> DataFrame:
    """Cluster rows by output partition and sort them by time. Unlike a repartition, a rebalance splits skewed days."""
    return df.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, time_column
    )
