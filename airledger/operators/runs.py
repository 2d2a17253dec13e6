"""Detect runs: an aircraft's consecutive sightings that share a value, such as a callsign or a squawk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import micros_between, time_slot
from airledger.operators.joins import HotKeys
from airledger.operators.ordering import (
    POSITION_COLUMN,
    RANGE_COLUMN,
    sort_in_range_partitions,
)
from airledger.operators.sequences import SLICE_COLUMN, get_slice_width
from airledger.workspace import materialize


def find_value_runs(
    sightings: DataFrame,
    value_col: str,
    max_gap: int | None = None,
    max_rows_per_task: int | None = None,
) -> DataFrame:
    """Return one row per run of an aircraft's consecutive sightings with the same non-null ``value_col``.

    A gap of more than ``max_gap`` microseconds also ends a run. Runs are detected in parallel within
    time slices, then merged across slice boundaries using one summary row per slice.

    Returns:
        ``hex``, ``run_no`` (1-based), ``snapshots``, ``last_seen``, and the structs ``first`` and
        ``next``: the timestamp, id and value of the run's first sighting and of the one after the run.
    """

    def is_same_run(previous: Column, current: Column) -> Column:
        condition = previous[value_col] == current[value_col]
        if max_gap is not None:
            condition &= (
                micros_between(previous["captured_at"], current["captured_at"])
                <= max_gap
            )
        return condition.eqNullSafe(True)

    sliced = _assign_slices(
        sightings.select("hex", "captured_at", "snapshot_id", value_col),
        max_rows_per_task,
    )
    sighting = F.struct("captured_at", "snapshot_id", value_col)
    slice_window = Window.partitionBy("hex", SLICE_COLUMN).orderBy(
        "captured_at", "snapshot_id"
    )
    segments = materialize(
        sliced.withColumn(
            "starts", ~is_same_run(F.lag(sighting).over(slice_window), sighting)
        )
        .withColumn(
            "piece_no",
            F.count_if("starts").over(
                slice_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("hex", SLICE_COLUMN, "piece_no", value_col)
        .agg(
            F.min("captured_at").alias("captured_at"),
            F.min(F.when(F.col("starts"), F.col("snapshot_id"))).alias("snapshot_id"),
            F.max("captured_at").alias("last_seen"),
            F.count("*").alias("snapshots"),
        )
        .withColumn("next", F.lead(sighting).over(slice_window))
    )
    aircraft_window = Window.partitionBy("hex").orderBy(SLICE_COLUMN)
    segment_end = F.struct(
        "piece_no", F.col("last_seen").alias("captured_at"), value_col
    )
    slice_boundaries = (
        segments.groupBy("hex", SLICE_COLUMN)
        .agg(
            F.min(sighting).alias("first"),
            F.max(segment_end).alias("last"),
            F.count("*").alias("pieces"),
        )
        .withColumn(
            "is_carried_on",
            is_same_run(F.lag("last").over(aircraft_window), F.col("first")),
        )
        .withColumn(
            "runs_so_far",
            F.sum(F.col("pieces") - F.col("is_carried_on").cast("long")).over(
                aircraft_window
            ),
        )
        .select(
            "hex",
            SLICE_COLUMN,
            (F.col("runs_so_far") - F.col("pieces")).alias("run_offset"),
            F.lead("first").over(aircraft_window).alias("after_slice"),
        )
    )
    return (
        segments.join(slice_boundaries, ["hex", SLICE_COLUMN])
        .groupBy("hex", (F.col("run_offset") + F.col("piece_no")).alias("run_no"))
        .agg(
            F.sum("snapshots").alias("snapshots"),
            F.max("last_seen").alias("last_seen"),
            F.min(sighting).alias("first"),
            F.max_by(F.coalesce("next", "after_slice"), SLICE_COLUMN).alias("next"),
        )
    )


def _assign_slices(df: DataFrame, max_rows_per_task: int | None) -> DataFrame:
    """Split each aircraft's history into time slices, falling back to range partitions if any is too large.

    Time slicing cannot split rows that share a timestamp. Range partitioning can, at the cost of an extra shuffle.
    """
    time_sliced = df.withColumn(
        SLICE_COLUMN, time_slot("captured_at", get_slice_width(df))
    )
    if not HotKeys.of(time_sliced, ["hex", SLICE_COLUMN], max_rows_per_task):
        return time_sliced
    return (
        sort_in_range_partitions(df, ["hex", "captured_at", "snapshot_id"])
        .withColumnRenamed(RANGE_COLUMN, SLICE_COLUMN)
        .drop(POSITION_COLUMN)
    )
