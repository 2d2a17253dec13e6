"""Rolling export for live mode: the current state of every recently seen aircraft."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import (
    SECOND,
    epoch_micros,
    floor_div,
    timestamp_literal,
    time_slot,
)
from airledger.operators.joins import broadcast_if_small
from airledger.operators.naming import document_name, session_document_path
from airledger.operators.observations import (
    filter_recent,
    filter_window,
    get_latest_per_aircraft,
)
from airledger.operators.payloads import order_by_recency, build_rolling_payload
from airledger.operators.records import (
    aircraft_records,
    drop_unidentified,
    observation_ages,
    with_hex,
)
from airledger.operators.sequences import SLICE_COLUMN, get_slice_width
from airledger.operators.sessions import get_current_session
from airledger.settings import ExportSettings
from airledger.sinks.documents import write_documents
from airledger.sources.tables import RecordingSource


def get_rolling_entries(
    snapshots: DataFrame, as_of: datetime, max_age_seconds: int
) -> DataFrame:
    """Return the entries for a poll at ``as_of``: each aircraft's latest snapshot within the maximum age."""
    latest_snapshots = get_latest_per_aircraft(
        filter_recent(snapshots, as_of, max_age_seconds)
    )
    return drop_unidentified(
        aircraft_records(latest_snapshots, timestamp_literal(as_of))
    )


def read_recent_observations(
    source: RecordingSource, as_of: datetime, max_age_seconds: int
) -> DataFrame:
    """Read only the snapshots recent enough for a poll at ``as_of``."""
    return source.observations(epoch_micros(as_of) - max_age_seconds * SECOND)


def export_rolling(
    source: RecordingSource, settings: ExportSettings, as_of: datetime
) -> DataFrame:
    """Run one poll, overwrite the current session's document and the latest document, and return the entries.

    The documents report the all-time message count. If no session is active, nothing is written
    and the entries are returned with a null ``session_id``.
    """
    session = get_current_session(source.sessions(), as_of).select(
        F.col("id").alias("session_id"),
        document_name("started_at", settings.prefix, settings.zone).alias("file_name"),
    )
    session_id, path = session.select(
        "session_id", session_document_path()
    ).first() or (None, None)
    states = get_latest_per_aircraft(
        read_recent_observations(source, as_of, settings.max_age_seconds)
    )
    payload = build_rolling_payload(
        states, as_of, source.message_total(), session_id=F.lit(session_id).cast("long")
    )
    materialized_payload = payload.materialized()
    if path:
        write_documents(
            materialized_payload,
            settings.folder,
            F.lit(path),
            F.lit(settings.latest_name),
        )
    return materialized_payload.flattened()


def build_rolling_history(
    snapshots: DataFrame, polls: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Reconstruct the ranked aircraft list of each past poll from the snapshots stored as of that poll."""
    poll_entries = join_snapshots_to_polls(snapshots, polls, max_age_seconds * SECOND)
    return observation_ages(order_by_recency(poll_entries, ["tick_id"]), "polled_at")


def join_snapshots_to_polls(
    snapshots: DataFrame, polls: DataFrame, max_age_micros: int
) -> DataFrame:
    """Join each snapshot to exactly the polls that list it, so the cost scales with the output size.

    The range join is bucketed into time slots sized from the mean interval between polls.
    """
    poll_micros = F.unix_micros("polled_at")
    poll_count, first_poll, last_poll = polls.agg(
        F.count("*"), F.min(poll_micros), F.max(poll_micros)
    ).first()
    first_poll = first_poll or 0
    last_poll = last_poll or 0
    width = max(
        SECOND, max_age_micros, math.ceil((last_poll - first_poll) / max(poll_count, 1))
    )
    from_micros = F.greatest("since", F.lit(first_poll))
    until_micros = F.least(
        F.col("until") - 1,
        F.unix_micros("captured_at") + max_age_micros,
        F.lit(last_poll),
    )
    return (
        drop_unidentified(
            _snapshot_validity_intervals(
                filter_window(
                    snapshots, "captured_at", first_poll - max_age_micros, None
                )
            )
        )
        .filter(from_micros <= until_micros)
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    floor_div(from_micros, width), floor_div(until_micros, width)
                )
            ),
        )
        .join(
            broadcast_if_small(
                polls.withColumn("slot", time_slot("polled_at", width)), poll_count
            ),
            "slot",
        )
        .filter(poll_micros.between(from_micros, until_micros))
        .drop("slot", "since", "until")
    )


def _snapshot_validity_intervals(snapshots: DataFrame) -> DataFrame:
    """Return disjoint ``[since, until)`` intervals in epoch microseconds, each with its raw address's latest snapshot.

    Each address's history is partitioned into slices of storage time for sorting. The latest snapshot so far
    is carried forward to the next non-empty slice, where it also covers the gap between the two slices.
    """
    slice_width = get_slice_width(snapshots)
    slice_end = (F.col(SLICE_COLUMN) + 1) * slice_width
    updates = (
        with_hex(snapshots)
        .groupBy("icao", F.unix_micros("stored_at").alias("since"))
        .agg(F.max(F.struct("captured_at", "snapshot_id", "hex")).alias("state"))
        .withColumn(SLICE_COLUMN, floor_div(F.col("since"), slice_width))
    )
    icao_window = Window.partitionBy("icao").orderBy(SLICE_COLUMN)
    carry_columns = {
        "since": slice_end,
        "state": F.max("state").over(icao_window),
        SLICE_COLUMN: F.lead(SLICE_COLUMN).over(icao_window),
    }
    carried_forward = (
        updates.groupBy("icao", SLICE_COLUMN)
        .agg(F.max("state").alias("state"))
        .withColumns(carry_columns)
    )
    slice_window = Window.partitionBy("icao", SLICE_COLUMN).orderBy("since")
    interval_columns = {
        "state": F.max("state").over(slice_window),
        "until": F.coalesce(F.lead("since").over(slice_window), slice_end),
    }
    return (
        updates.unionByName(carried_forward)
        .withColumns(interval_columns)
        .select("since", "until", "state.*")
    )
