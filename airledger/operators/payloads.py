"""Build ``{now, messages, aircraft}`` payloads for any number of windows in one query plan.

A payload can list millions of aircraft, so it is kept as two flat DataFrames, headers and entries, until
a consumer needs another format.
"""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.times import (
    SECOND,
    epoch_micros,
    epoch_seconds,
    floor_div,
    timestamp_literal,
)
from airledger.operators.joins import broadcast_if_small
from airledger.operators.observations import get_latest_per_aircraft
from airledger.operators.ordering import (
    RANGE_COLUMN,
    add_row_numbers,
    compute_range_offsets,
    sort_in_range_partitions,
)
from airledger.operators.records import aircraft_records, drop_unidentified
from airledger.operators.windows import TimeWindows
from airledger.schemas import ENTRY_FIELDS, SNAPSHOT_FIELDS
from airledger.workspace import materialize, materialize_concurrently

_OMIT_NULLS = {"ignoreNullFields": "true"}

RecordBuilder = Callable[[DataFrame, str], DataFrame]
Cleaner = Callable[[DataFrame], DataFrame]


def get_visible_snapshots(snapshots: DataFrame, windows: TimeWindows) -> DataFrame:
    """Assign snapshots to windows. If the windows have a ``stored_by`` cutoff, keep only snapshots stored by then."""
    windowed = windows.assign(snapshots, "captured_at")
    return (
        windowed.filter(F.col("stored_at") <= F.col("stored_by"))
        if "stored_by" in windowed.columns
        else windowed
    )


def get_latest_states(snapshots: DataFrame, windows: TimeWindows) -> DataFrame:
    """Return the latest raw snapshot per aircraft and window, with the window's keys and ``as_of``."""
    visible = get_visible_snapshots(snapshots, windows)
    projected = visible.select(
        *windows.keys,
        "as_of",
        "snapshot_id",
        "captured_at",
        *SNAPSHOT_FIELDS,
        "snapshot",
    )
    return get_latest_per_aircraft(projected, windows.keys)


def to_entries(
    states: DataFrame, record_builder: RecordBuilder = aircraft_records
) -> DataFrame:
    """Parse and clean raw states, compute their age at ``as_of``, and drop those without an address."""
    return drop_unidentified(record_builder(states, "as_of"))


def build_window_entries(
    snapshots: DataFrame,
    windows: TimeWindows,
    record_builder: RecordBuilder = aircraft_records,
) -> DataFrame:
    """Build each window's document entries. Rows are deduplicated before they are parsed and cleaned."""
    return to_entries(get_latest_states(snapshots, windows), record_builder).drop(
        "as_of"
    )


def total_messages(messages: DataFrame) -> DataFrame:
    """Return one row with the total message count, including messages without a timestamp."""
    return messages.agg(F.count("*").alias("total_messages"))


def count_messages_per_window(messages: DataFrame, windows: TimeWindows) -> DataFrame:
    """Count messages per window, omitting empty windows."""
    return windows.count(messages, "received_at", "messages")


def attach_message_counts(windows: TimeWindows, messages: DataFrame) -> DataFrame:
    """Return every window with its ``messages`` count, which is 0 for empty windows."""
    return windows.with_counts(
        broadcast_if_small(
            count_messages_per_window(messages, windows), windows.max_filled
        )
    )


def filter_nonempty_windows(
    windows: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep windows that have at least one entry."""
    return windows.join(entries.select(*keys).distinct(), list(keys), "left_semi")


def _sort_in_document_order(
    df: DataFrame, keys: Sequence[str], cleaner: Cleaner | None = None
) -> DataFrame:
    return sort_in_range_partitions(
        df, [*keys, F.desc("captured_at"), F.desc("snapshot_id")], cleaner
    )


def order_by_recency(entries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``entry_no``, the 1-based row number within the document, by exact capture time descending."""
    return _add_entry_numbers(materialize(_sort_in_document_order(entries, keys)), keys)


def _add_entry_numbers(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    offsets = materialize(compute_range_offsets(sorted_df, keys))
    return add_row_numbers(sorted_df, offsets, offsets.count(), "entry_no", keys)


def entry_json() -> Column:
    """Serialize an entry as compact JSON, omitting null fields."""
    return F.to_json(F.struct(*ENTRY_FIELDS), _OMIT_NULLS)


def header_json() -> Column:
    """Build the JSON prefix that precedes the aircraft array, formatting ``now`` without scientific notation."""
    seconds = (F.unix_micros("as_of").cast("decimal(20,0)") / SECOND).cast("string")
    now = F.regexp_replace(seconds, r"(\.[0-9]+?)0*$", "$1")
    return F.format_string('{"now":%s,"messages":%s,"aircraft":', now, "messages")


@dataclass(frozen=True)
class Payloads:
    """Payload headers and entries, related by the non-null join keys in ``keys``.

    Attributes:
        headers: One row per payload, with ``as_of``, ``messages`` and any other metadata.
            Headers with equal keys share the same entries.
        rows: One row per aircraft and key, with ``captured_at``, ``snapshot_id`` and the aircraft's fields.
        are_raw: Whether the rows are still raw snapshots with an ``as_of``. Cleaning is deferred until after sorting.
        max_filled: An upper bound on the number of headers that have entries, if known.
    """

    headers: DataFrame
    rows: DataFrame
    keys: list[str]
    are_raw: bool = False
    max_filled: int = sys.maxsize
    is_materialized: bool = False

    @classmethod
    def of_windows(
        cls, snapshots: DataFrame, messages: DataFrame, windows: TimeWindows
    ) -> "Payloads":
        """Build one payload per window: its message count and latest aircraft states, with ages at ``as_of``."""
        headers = attach_message_counts(windows, messages)
        return cls(
            headers,
            get_latest_states(snapshots, windows),
            windows.keys,
            are_raw=True,
            max_filled=windows.max_filled,
        )

    @property
    def entries(self) -> DataFrame:
        """The cleaned entries of all payloads."""
        return self._cleaned(self.rows)

    def _cleaned(self, df: DataFrame) -> DataFrame:
        if not self.are_raw:
            return df
        return to_entries(df) if "as_of" in self.keys else to_entries(df).drop("as_of")

    def sorted_entries(self) -> DataFrame:
        """Return the entries in document order, with a ``position`` column."""
        return (
            self.rows
            if self.is_materialized
            else _sort_in_document_order(self.rows, self.keys, self._cleaned)
        )

    def materialized(self) -> "Payloads":
        """Materialize the headers and sorted entries so that writing and numbering do not recompute them."""
        if self.is_materialized:
            return self
        headers, entries = materialize_concurrently(self.headers, self.sorted_entries())
        return replace(
            self, headers=headers, rows=entries, are_raw=False, is_materialized=True
        )

    def without_empty(self) -> "Payloads":
        """Return only the payloads with at least one aircraft."""
        return replace(
            self, headers=filter_nonempty_windows(self.headers, self.entries, self.keys)
        )

    def flattened(self, *, keep_empty: bool = False) -> DataFrame:
        """Join numbered entries to their headers. With ``keep_empty``, each empty payload gets a row numbered 0."""
        materialized = self.materialized()
        offsets = materialized.headers.join(
            compute_range_offsets(materialized.entries, self.keys).hint("merge"),
            self.keys,
            "left",
        )
        # Each range partition boundary splits at most one payload.
        num_partitions = int(
            offsets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        numbered = add_row_numbers(
            materialized.entries,
            offsets,
            self.max_filled + num_partitions,
            "entry_no",
            self.keys,
        )
        if keep_empty:
            empty_payloads = offsets.filter(F.col(RANGE_COLUMN).isNull()).select(
                *self.headers.columns, F.lit(0).alias("entry_no")
            )
            numbered = numbered.unionByName(empty_payloads, allowMissingColumns=True)
        return numbered.withColumn("now", epoch_seconds("as_of"))

    def in_parts(self, entries_per_part: int) -> "Payloads":
        """Split large payloads into consecutive parts (``part_no`` 1 to ``parts``), each with a copy of the header."""
        part_no = floor_div(F.col("entry_no") - 1, entries_per_part) + 1
        numbered = _add_entry_numbers(materialize(self.sorted_entries()), self.keys)
        entries = numbered.withColumn("part_no", part_no).drop("entry_no")
        headers = (
            self.headers.join(
                entries.groupBy(*self.keys).agg(F.max("part_no").alias("parts")),
                self.keys,
                "left",
            )
            .fillna(1, ["parts"])
            .withColumn("part_no", F.explode(F.sequence(F.lit(1), "parts")))
        )
        return Payloads(headers, entries, [*self.keys, "part_no"])


def build_rolling_payload(
    states: DataFrame, as_of: datetime, messages: int, **header_cols: Column
) -> Payloads:
    """Build the payload for one poll, keyed by its time ``as_of``, from each aircraft's latest snapshot.

    ``header_cols`` are additional constant columns for the header.
    """
    as_of_micros = epoch_micros(as_of)
    header = states.sparkSession.range(
        as_of_micros, as_of_micros + 1, numPartitions=1
    ).select(
        F.timestamp_micros("id").alias("as_of"),
        F.lit(messages).cast("long").alias("messages"),
        *[value.alias(name) for name, value in header_cols.items()],
    )
    return Payloads(
        header,
        states.withColumn("as_of", timestamp_literal(as_of)),
        ["as_of"],
        are_raw=True,
        max_filled=1,
    )


def assemble_payloads(
    payloads: Payloads, fields: Sequence[str] = ENTRY_FIELDS
) -> DataFrame:
    """Return one row per payload, with ``now`` and an ``aircraft`` array of entry ``fields``, newest first.

    Each row holds all of its payload's entries; use :meth:`Payloads.in_parts` to limit row size.
    """
    sortable_entry = F.struct(
        "captured_at", "snapshot_id", F.struct(*fields).alias("entry")
    )
    sorted_entries = F.sort_array(F.collect_list(sortable_entry), asc=False).getField(
        "entry"
    )
    aircraft_arrays = payloads.entries.groupBy(*payloads.keys).agg(
        sorted_entries.alias("aircraft")
    )
    return payloads.headers.join(aircraft_arrays, payloads.keys, "left").withColumns(
        {"now": epoch_seconds("as_of"), "aircraft": F.coalesce("aircraft", F.array())}
    )


def serialize_payloads(parts: DataFrame) -> DataFrame:
    """Serialize each assembled payload part as a compact JSON fragment in ``document``.

    Concatenating the fragments in ``part_no`` order gives the payload file without its trailing newline.
    """
    prefix = F.when(
        F.col("part_no") == 1, F.concat(header_json(), F.lit("["))
    ).otherwise(",")
    entries_json = F.btrim(F.to_json("aircraft", _OMIT_NULLS), F.lit("[]"))
    suffix = F.when(F.col("part_no") == F.col("parts"), "]}").otherwise("")
    return parts.withColumn("document", F.concat(prefix, entries_json, suffix))
