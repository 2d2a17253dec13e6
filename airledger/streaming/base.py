"""Base class for streaming jobs, providing checkpointing and idempotent micro-batch writes."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airledger.sinks.tables import VersionedTable
from airledger.workspace import short_lived_checkpoints


class StreamJob:
    """A streaming query that maintains ``table`` and stores all its state under ``folder``.

    Spark replays the last micro-batch after a failure. The table tracks committed batch IDs, so replays
    are idempotent. A job recreated with the same folder resumes from its checkpoint.
    """

    output_mode = "append"

    def __init__(self, folder: str, table: VersionedTable):
        self.folder = folder
        self.table = table

    def transform(self, df: DataFrame) -> DataFrame:
        """Transform the input stream into the rows passed to :meth:`commit`."""
        return df

    def commit(self, batch_df: DataFrame, batch_name: str) -> None:
        """Process one micro-batch. Write to ``table`` last, since that marks the batch as committed."""
        self.table.append(batch_df, batch_name)

    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, refresh_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query with the given trigger interval. Without one, process the available input and stop."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        if refresh_seconds is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{round(refresh_seconds * 1000)} milliseconds"
        ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has(str(batch_id)):
            # Stateful operators commit their state only if their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with short_lived_checkpoints():
                self.commit(batch_df, str(batch_id))
            self.table.discard_own_history()
