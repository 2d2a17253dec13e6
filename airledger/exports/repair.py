"""Repair exports of ended sessions that are stale because of late-arriving snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airledger.exports.sessions import finished_windows
from airledger.operators.joins import broadcast_if_small
from airledger.operators.observations import get_latest_per_aircraft
from airledger.operators.payloads import Payloads, attach_message_counts
from airledger.operators.records import aircraft_records, drop_unidentified
from airledger.operators.windows import TimeWindows
from airledger.schemas import ENTRY_FIELDS, ENTRY_SCHEMA
from airledger.settings import ExportSettings
from airledger.sinks.documents import write_session_documents
from airledger.sinks.tables import VersionedTable, upsert_by
from airledger.sources.tables import RecordingSource
from airledger.workspace import materialize

_SESSION_KEY = ["session_id"]


class ExportedEntries:
    """A state table that tracks the entries exported for each ended session.

    It stores the latest snapshot per raw ICAO address, including those that produced no entry, so a
    repair only has to merge in the late snapshots. A marker row with a null ``snapshot_id`` tracks
    the session itself, even if it had no entries.
    """

    def __init__(self, spark: SparkSession, settings: ExportSettings):
        self.settings = settings
        schema = f"session_id long, icao string, snapshot_id long, captured_at timestamp, {ENTRY_SCHEMA.toDDL()}"
        self._table = VersionedTable(
            spark,
            settings.table_folder("session_entries"),
            schema,
            merge=upsert_by(*_SESSION_KEY),
        )

    def read(self) -> DataFrame:
        """Return the exported entries of all tracked sessions."""
        return drop_unidentified(self._table.read())

    def record_first_exports(self, source: RecordingSource) -> None:
        """Store the entries of each untracked session as of its end time."""
        new_windows = self._windows(source, "left_anti")
        if not new_windows.rows.isEmpty():
            on_time_snapshots = new_windows.assign(
                source.snapshots(), "captured_at"
            ).filter(F.col("stored_at") <= F.col("window_end"))
            self._replace_sessions(
                new_windows.rows, _get_latest_records(on_time_snapshots)
            )

    def repair(self, source: RecordingSource) -> DataFrame:
        """Rewrite and re-enqueue sessions whose entries have changed, and return a report row for each.

        Documents are written before the state table is updated, so the next run retries an interrupted repair.
        """
        windows = self._windows(source, "left_semi")
        session_snapshots = windows.assign(source.snapshots(), "captured_at")
        late_snapshots = materialize(
            session_snapshots.filter(F.col("stored_at") > F.col("window_end"))
        )
        late_counts = materialize(
            late_snapshots.groupBy(*_SESSION_KEY).agg(
                F.count("*").alias("late_snapshots")
            )
        )
        stored_records = self._table.read().join(
            broadcast_if_small(late_counts, late_counts.count()),
            _SESSION_KEY,
            "left_semi",
        )
        merged_records = materialize(
            get_latest_per_aircraft(
                stored_records.unionByName(_get_latest_records(late_snapshots)),
                _SESSION_KEY,
            )
        )
        changes = _diff_entries(
            drop_unidentified(stored_records), drop_unidentified(merged_records)
        )
        report = materialize(late_counts.join(changes, _SESSION_KEY))
        if not (num_changed := report.count()):
            return report.withColumn("messages", F.lit(0).cast("long"))
        stale_windows = TimeWindows(
            windows.rows.join(report, _SESSION_KEY, "left_semi"), _SESSION_KEY
        )
        records = merged_records.join(
            broadcast_if_small(report, num_changed), _SESSION_KEY, "left_semi"
        )
        headers = attach_message_counts(
            stale_windows, source.message_times(*stale_windows.span)
        )
        receipts = write_session_documents(
            Payloads(headers, drop_unidentified(records), _SESSION_KEY), self.settings
        )
        self._replace_sessions(report, records)
        return report.join(receipts.select(*_SESSION_KEY, "messages"), _SESSION_KEY)

    def _windows(self, source: RecordingSource, how: str) -> TimeWindows:
        """Return windows for ended sessions that are tracked (``left_semi``) or untracked (``left_anti``)."""
        session_markers = self._table.read().filter(F.col("snapshot_id").isNull())
        windows = finished_windows(source.sessions(), self.settings).rows.join(
            session_markers, _SESSION_KEY, how
        )
        return TimeWindows(materialize(windows), _SESSION_KEY)

    def _replace_sessions(self, sessions: DataFrame, records: DataFrame) -> None:
        self._table.append(
            records.unionByName(
                sessions.select(*_SESSION_KEY), allowMissingColumns=True
            )
        )


def _get_latest_records(session_snapshots: DataFrame) -> DataFrame:
    latest_snapshots = get_latest_per_aircraft(
        session_snapshots, _SESSION_KEY
    ).withColumn("raw_icao", F.col("icao"))
    return aircraft_records(latest_snapshots, "as_of").select(
        *_SESSION_KEY,
        F.col("raw_icao").alias("icao"),
        "snapshot_id",
        "captured_at",
        *ENTRY_FIELDS,
    )


def _diff_entries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sets of entries by snapshot ID and return change counts for the sessions that differ."""
    join_keys = [*_SESSION_KEY, "snapshot_id"]
    return (
        before.select(*join_keys, F.lit(True).alias("was_listed"))
        .join(
            after.select(*join_keys, F.lit(True).alias("is_listed")), join_keys, "full"
        )
        .groupBy(*_SESSION_KEY)
        .agg(
            F.count("was_listed").alias("aircraft_before"),
            F.count("is_listed").alias("aircraft_after"),
            F.count_if(F.col("was_listed").isNull()).alias("entries_added"),
            F.count_if(F.col("is_listed").isNull()).alias("entries_removed"),
        )
        .filter(F.col("entries_added") + F.col("entries_removed") > 0)
    )
