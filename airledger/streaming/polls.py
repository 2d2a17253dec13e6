"""Streaming jobs that detect session transitions from a stream of polls."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from airledger.functions.times import DAY, timestamp_literal, time_slot, utc_datetime
from airledger.operators.naming import document_name
from airledger.operators.sequences import add_running_total
from airledger.operators.sessions import (
    get_current_session,
    label_transitions,
    poll_sort_key,
    attach_current_session,
    detect_session_transitions,
)
from airledger.settings import ExportSettings
from airledger.sinks.tables import VersionedTable
from airledger.sources.tables import RecordingSource
from airledger.streaming.base import StreamJob

logger = logging.getLogger(__name__)

_TRANSITIONS_SCHEMA = (
    "tick_id long, polled_at timestamp, session_id long, started_at timestamp, "
    "previous_session_id long, previous_started_at timestamp, transition string"
)


def read_clock_poll_stream(spark: SparkSession) -> DataFrame:
    """Return a stream with one poll per trigger, using the batch timestamp, which is stable across retries."""
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return rate_df.select(
        F.col("value").alias("tick_id"), F.current_timestamp().alias("polled_at")
    )


def serialize_poll() -> list[Column]:
    """Return the poll and session columns as integers, with timestamps in epoch microseconds."""
    timestamp_cols = [
        F.unix_micros(name).alias(name) for name in ("polled_at", "started_at")
    ]
    return [F.col("tick_id"), F.col("session_id"), *timestamp_cols]


def deserialize_poll(values: Mapping[str, int | None]) -> dict[str, Column]:
    """Convert values from :func:`serialize_poll` back to typed columns. Missing values become null."""
    id_cols = {
        name: F.lit(values.get(name)).cast("long") for name in ("tick_id", "session_id")
    }
    return id_cols | {
        name: timestamp_literal(values.get(name))
        for name in ("polled_at", "started_at")
    }


class SessionTransitionJob(StreamJob, ABC):
    """Base class for jobs that handle session transitions. Out-of-order polls are skipped with a warning.

    Each batch is labelled using a fresh read of the session table and the last processed poll.
    The labels are persisted before they are handled, so batch retries are deterministic.
    A session that ended while the job was down is detected at the first poll after the restart.
    """

    def __init__(
        self,
        source: RecordingSource,
        settings: ExportSettings,
        folder: str,
        table: VersionedTable,
    ):
        super().__init__(folder, table)
        self.source = source
        self.settings = settings
        self._transitions = VersionedTable(
            source.spark, f"{folder}/transitions", _TRANSITIONS_SCHEMA
        )

    @abstractmethod
    def act(self, transitions: DataFrame, batch_id: str) -> None:
        """Handle the labelled polls of one batch. Implementations must write to ``table`` last."""

    def commit(self, batch_df: DataFrame, batch_id: str) -> None:
        if not self._transitions.has(batch_id):
            if (transitions := self._label(batch_df)) is None:
                return
            self._transitions.replace(transitions, batch_id)
            self._transitions.discard_own_history()
        self.act(self._transitions.read(), batch_id)

    def _label(self, batch_df: DataFrame) -> DataFrame | None:
        """Label the transitions of a single clock poll or a backlog. Return None if there is no in-order poll."""
        combined_df = self._transitions.read().unionByName(
            batch_df, allowMissingColumns=True
        )
        is_new = F.col("transition").isNull()
        sorted_df = combined_df.orderBy(is_new.desc(), poll_sort_key().desc()).select(
            is_new.alias("is_new"), *serialize_poll()
        )
        polls = sorted_df.take(2)
        new_polls = [poll for poll in polls if poll.is_new]
        previous_poll = next((poll for poll in polls if not poll.is_new), None)
        if len(new_polls) > 1:
            return self._label_backlog(batch_df, self._last_poll())
        return self._label_one(new_polls[0], previous_poll) if new_polls else None

    def _last_poll(self) -> Row | None:
        return (
            self._transitions.read()
            .orderBy(poll_sort_key().desc())
            .select(*serialize_poll())
            .first()
        )

    def _label_one(self, poll: Row, previous_poll: Row | None) -> DataFrame | None:
        if previous_poll and (poll.polled_at, poll.tick_id) <= (
            previous_poll.polled_at,
            previous_poll.tick_id,
        ):
            logger.warning("Skipped 1 poll(s) that came out of order")
            return None
        session_df = get_current_session(
            self.source.sessions(), utc_datetime(poll.polled_at)
        )
        session_id, started_at = session_df.select(
            "id", F.unix_micros("started_at")
        ).first() or (None, None)
        current_cols = deserialize_poll(
            poll.asDict() | {"session_id": session_id, "started_at": started_at}
        )
        previous_cols = deserialize_poll(
            previous_poll.asDict() if previous_poll else {}
        )
        previous_struct = F.struct(
            *[value.alias(name) for name, value in previous_cols.items()]
        )
        return label_transitions(
            self._one_row(current_cols | {"previous": previous_struct})
        )

    def _label_backlog(
        self, batch_df: DataFrame, previous_poll: Row | None
    ) -> DataFrame | None:
        if previous_poll is None:
            return detect_session_transitions(
                attach_current_session(batch_df, self.source.sessions())
            )
        previous_cols = deserialize_poll(previous_poll.asDict())
        is_in_order = poll_sort_key() > F.struct(
            *[previous_cols[name].alias(name) for name in ("polled_at", "tick_id")]
        )
        in_order_count, skipped_count = batch_df.agg(
            F.count_if(is_in_order), F.count_if(~is_in_order)
        ).first()
        if skipped_count:
            logger.warning("Skipped %d poll(s) that came out of order", skipped_count)
        if not in_order_count:
            return None
        polls = attach_current_session(
            batch_df.filter(is_in_order), self.source.sessions()
        )
        return detect_session_transitions(
            polls.unionByName(self._one_row(previous_cols))
        ).filter(is_in_order)

    def _one_row(self, columns: dict[str, Column]) -> DataFrame:
        return (
            self.source.spark.range(1, numPartitions=1).withColumns(columns).drop("id")
        )

    def file_name(self) -> Column:
        """Return the document file name for the session that began at ``started_at``."""
        return document_name("started_at", self.settings.prefix, self.settings.zone)


class SessionRotation(SessionTransitionJob):
    """Track stints: runs of consecutive polls whose rolling output is written to the same session file."""

    def __init__(self, source: RecordingSource, settings: ExportSettings):
        folder = settings.table_folder("session_rotation")
        schema = (
            "stint_no long, first_tick_id long, session_id long, started_at timestamp, opened_at timestamp, "
            "last_polled_at timestamp, polls long, ended_by string"
        )
        stints_table = VersionedTable(
            source.spark, f"{folder}/stints", schema, merge=_merge_partial_stints
        )
        super().__init__(source, settings, folder, stints_table)

    def act(self, transitions: DataFrame, batch_id: str) -> None:
        """Append this batch's partial aggregate for each stint. Partial aggregates are merged on read."""
        stint_offset = self.table.read().agg(F.max("stint_no")).first()[0] or 0
        is_stint_start = F.col("transition").isin("open", "rotate")
        numbered_df = add_running_total(
            transitions.filter(F.col("transition") != "idle"),
            "stint_no",
            is_stint_start.cast("long"),
            keys=[],
            order=["polled_at", "tick_id"],
            slice_no=time_slot("polled_at", DAY),
        ).withColumn("stint_no", F.col("stint_no") + stint_offset)
        stint_polls_df = numbered_df.filter(F.col("session_id").isNotNull()).select(
            "stint_no",
            F.when(is_stint_start, F.col("tick_id")).alias("first_tick_id"),
            "session_id",
            "started_at",
            F.col("polled_at").alias("opened_at"),
            F.col("polled_at").alias("last_polled_at"),
            F.lit(1).alias("polls"),
        )
        stint_ends_df = numbered_df.filter(
            F.col("transition").isin("rotate", "close")
        ).select(
            (F.col("stint_no") - is_stint_start.cast("long")).alias("stint_no"),
            F.col("transition").alias("ended_by"),
        )
        self.table.append(
            _merge_partial_stints(
                stint_polls_df.unionByName(stint_ends_df, allowMissingColumns=True)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row per stint. ``ended_by`` is ``rotate``, ``close``, or null while the stint is open."""
        file_name = self.file_name().alias("file_name")
        return self.table.read().select(
            "first_tick_id",
            "session_id",
            file_name,
            "opened_at",
            "last_polled_at",
            "polls",
            "ended_by",
        )


def _merge_partial_stints(shares: DataFrame) -> DataFrame:
    attribute_aggs = [
        F.max(name).alias(name)
        for name in ("first_tick_id", "session_id", "started_at", "ended_by")
    ]
    return shares.groupBy("stint_no").agg(
        *attribute_aggs,
        F.min("opened_at").alias("opened_at"),
        F.max("last_polled_at").alias("last_polled_at"),
        F.sum("polls").alias("polls"),
    )
