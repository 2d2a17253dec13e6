"""Sessionize each aircraft's sightings into spells: periods of activity separated by long gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import SECOND, micros_between, time_slot
from airledger.operators.joins import HotKeys
from airledger.operators.sequences import SLICE_COLUMN

# Maximum gap between sightings within a single aircraft visit.
VISIT_GAP = 900 * SECOND


def assign_spell_numbers(segments: DataFrame, max_gap: int) -> DataFrame:
    """Add a 1-based ``spell_no``, shared by an aircraft's segments that are at most ``max_gap`` apart.

    A segment is an interval from ``first_seen`` to ``last_seen`` for one ``hex``; segments may overlap.
    The segment count per aircraft must be bounded by the recording's duration, not by its traffic volume.
    """
    aircraft_window = Window.partitionBy("hex").orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_spell_start = F.coalesce(
        micros_between(max_previous_end, "first_seen") > max_gap, F.lit(True)
    )
    return segments.withColumn("spell_no", is_spell_start.cast("long")).withColumn(
        "spell_no", F.sum("spell_no").over(aircraft_window)
    )


def build_spell_segments(
    sightings: DataFrame, max_gap: int, *aggregates: Column
) -> DataFrame:
    """Aggregate sightings per aircraft and ``max_gap``-wide time slot, then apply :func:`assign_spell_numbers`.

    No gap within a slot can exceed ``max_gap`` and end a spell, so a plain aggregation does most of the work.
    """
    segments = sightings.groupBy(
        "hex", time_slot("captured_at", max_gap).alias(SLICE_COLUMN)
    ).agg(
        F.min("captured_at").alias("first_seen"),
        F.max("captured_at").alias("last_seen"),
        F.count("*").alias("snapshots"),
        *aggregates,
    )
    return assign_spell_numbers(segments, max_gap)


def merge_spell_segments(segments: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge numbered segments into one row per spell, with any additional ``aggregates``."""
    return segments.groupBy("hex", "spell_no").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("snapshots").alias("snapshots"),
        *aggregates,
    )


def with_spells(df: DataFrame, max_gap: int, *, spells_of: DataFrame) -> DataFrame:
    """Add ``spell_no``, ``first_seen`` and ``last_seen`` to rows derived from the sightings in ``spells_of``.

    Each row must have the ``hex``, ``captured_at`` and ``snapshot_id`` of its source sighting.
    """
    spell_window = Window.partitionBy("hex", "spell_no")
    spells_by_slot = build_spell_segments(spells_of, max_gap).select(
        "hex",
        SLICE_COLUMN,
        "spell_no",
        F.min("first_seen").over(spell_window).alias("first_seen"),
        F.max("last_seen").over(spell_window).alias("last_seen"),
    )
    slot = time_slot("captured_at", max_gap)
    hot_keys = HotKeys.of(
        spells_of.withColumn(SLICE_COLUMN, slot), ["hex", SLICE_COLUMN]
    )
    return hot_keys.join(
        df.withColumn(SLICE_COLUMN, slot),
        spells_by_slot,
        ["hex", SLICE_COLUMN],
        spread_by="snapshot_id",
    ).drop(SLICE_COLUMN)
