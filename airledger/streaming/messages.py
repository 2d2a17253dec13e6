"""Running aggregates over the message stream."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.functions.text import null_if_empty
from airledger.schemas import MESSAGES
from airledger.sinks.tables import VersionedTable, keep_all, upsert_by
from airledger.sources.tables import RecordingSource, ParquetFolderSource
from airledger.streaming.base import StreamJob
from airledger.workspace import is_file


class IncrementalMessageCounter:
    """Tracks the total message count for jobs that need it on every poll.

    Files in a Parquet directory are assumed immutable, so each is counted once. The counts are persisted
    under ``folder`` and survive restarts. Other sources fall back to their own ``message_total``.
    """

    def __init__(self, source: RecordingSource, folder: str):
        self.source = source
        self._table = VersionedTable(
            source.spark, folder, "file string, messages long", merge=keep_all
        )
        self._counts: dict[str, int] | None = None

    def total(self) -> int:
        """Return the total row count of the files currently in the message log."""
        if not isinstance(self.source, ParquetFolderSource) or is_file(
            self.source.spark, self.source.path(MESSAGES)
        ):
            return self.source.message_total()
        if self._counts is None:
            self._counts = dict(self._table.read().collect())
        paths = [
            _relative_log_path(uri) for uri in self.source.message_times().inputFiles()
        ]
        if new_paths := [path for path in paths if path not in self._counts]:
            self._counts |= self._count_and_store(new_paths)
        return sum(self._counts[path] for path in paths)

    def _count_and_store(self, paths: list[str]) -> dict[str, int]:
        spark = self.source.spark
        log_folder = self.source.path(MESSAGES)
        messages_df = spark.read.schema(MESSAGES.schema).parquet(
            *[f"{log_folder}/{path}" for path in paths]
        )
        count_rows = (
            messages_df.select(F.input_file_name().alias("uri"))
            .groupBy("uri")
            .count()
            .collect()
        )
        counts = dict.fromkeys(paths, 0) | {
            _relative_log_path(uri): count for uri, count in count_rows
        }
        self._table.append(
            spark.createDataFrame(
                pa.table({"file": paths, "messages": [*counts.values()]})
            ).coalesce(1)
        )
        self._table.discard_own_history()
        return counts


def _relative_log_path(uri: str) -> str:
    return unquote(uri.rpartition(f"/{MESSAGES.name}.parquet/")[2])


class StreamingMessageCounter(StreamJob):
    """Maintains the total message count in streaming state to avoid rescanning the log."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        schema = "messages long, undated long, last_received_at timestamp"
        super().__init__(folder, VersionedTable(spark, f"{folder}/total", schema))

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("received_at").isNull()).alias("undated"),
            F.max("received_at").alias("last_received_at"),
        )

    def commit(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.replace(batch_df, batch_name)

    def read(self) -> DataFrame:
        """Return the latest totals as a single row, with zero counts before any message arrives."""
        count_columns = [
            F.coalesce(F.max(name), F.lit(0)).alias(name)
            for name in ("messages", "undated")
        ]
        return self.table.read().agg(
            *count_columns, F.max("last_received_at").alias("last_received_at")
        )


class MessageRate(StreamJob):
    """Computes message rates over sliding windows that start every minute. Each batch upserts the changed windows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, window_minutes: int = 5):
        schema = "window_start timestamp, window_end timestamp, messages long, unaddressed long, per_second double"
        super().__init__(
            folder,
            VersionedTable(
                spark, f"{folder}/windows", schema, merge=upsert_by("window_start")
            ),
        )
        self.window_minutes = window_minutes

    def transform(self, messages_df: DataFrame) -> DataFrame:
        return (
            messages_df.groupBy(
                F.window("received_at", f"{self.window_minutes} minutes", "1 minute")
            )
            .agg(
                F.count("*").alias("messages"),
                F.count_if(null_if_empty("icao").isNull()).alias("unaddressed"),
            )
            .select(
                F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"),
                "messages",
                "unaddressed",
                (F.col("messages") / (60.0 * self.window_minutes)).alias("per_second"),
            )
        )
