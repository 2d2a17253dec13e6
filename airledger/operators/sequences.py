"""Ordered window operations on groups that are too large for one task.

The data can be heavily skewed toward one transmitter or session, so input rows are never partitioned
by key alone. Each group is split into consecutive slices that are sorted in parallel, and only one
summary row per slice passes through a window over the whole group. Slices skewed by a burst are split
into fine slices, narrow enough that one task can sort all of their distinct timestamps.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.times import SECOND, floor_div, slot_start, time_slot
from airledger.operators.joins import HotKeys

SLICE_COLUMN = "slice_no"
SLICE_SECONDS_OPTION = "spark.airledger.sliceSeconds"

# Timestamps have microsecond precision, so this also caps the number of distinct timestamps per fine slice.
FINE_SLICE_WIDTH = SECOND // 20


def get_slice_width(df: DataFrame) -> int:
    """Return the slice width in microseconds from the Spark session config, defaulting to five minutes."""
    return int(df.sparkSession.conf.get(SLICE_SECONDS_OPTION, "300")) * SECOND


@dataclass(frozen=True)
class Bursts:
    """Time slices in which a single key has too many rows. These affect only partitioning, not results."""

    keys: Sequence[str]
    width: int
    crowded: HotKeys

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], time_col: str) -> "Bursts":
        """Detect bursts from a small sample. Sampling is cheapest directly after a scan, before any shuffle."""
        width = get_slice_width(df)
        return cls(
            keys,
            width,
            HotKeys.of(
                df.withColumn(SLICE_COLUMN, time_slot(time_col, width)),
                [*keys, SLICE_COLUMN],
            ),
        )

    def slice_start(self, time_col: str) -> Column:
        """Return the start of a row's slice, using fine slices during bursts and regular slices otherwise."""
        is_skewed = self.crowded.contains(*self.keys, time_slot(time_col, self.width))
        return F.when(is_skewed, slot_start(time_col, FINE_SLICE_WIDTH)).otherwise(
            slot_start(time_col, self.width)
        )


def accumulate_within_slices(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bursts: Bursts,
    **agg_funcs: Callable[[str], Column],
) -> DataFrame:
    """Replace the named columns with their running sum or maximum by ``time_col``, per key and slice.

    If there are bursts, aggregate within fine slices, seeding each with the cumulative result of earlier ones.
    """
    partition_cols = [*keys, SLICE_COLUMN]
    if bursts.crowded:
        df = df.withColumn("fine_no", time_slot(time_col, FINE_SLICE_WIDTH))
        slice_window = Window.partitionBy(*partition_cols).orderBy("fine_no")
        partial_aggs = df.groupBy(*partition_cols, "fine_no").agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        )
        running_aggs = {
            name: agg_func(name).over(slice_window)
            for name, agg_func in agg_funcs.items()
        }
        carryover_rows = partial_aggs.withColumns(
            running_aggs | {"fine_no": F.lead("fine_no").over(slice_window)}
        )
        df = df.unionByName(carryover_rows, allowMissingColumns=True)
        partition_cols = [*partition_cols, "fine_no"]
    running_window = Window.partitionBy(*partition_cols).orderBy(
        F.asc_nulls_first(time_col)
    )
    accumulated = df.withColumns(
        {
            name: agg_func(name).over(running_window)
            for name, agg_func in agg_funcs.items()
        }
    )
    return accumulated.filter(F.col(time_col).isNotNull()).drop("fine_no")


def add_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_no: Column,
) -> DataFrame:
    """Add the running total of ``value`` per group, including the current row.

    ``slice_no`` must be non-decreasing in ``order``, and neither it nor the keys may be null.
    ``df`` is read twice, so materialize it first if it is expensive to compute.
    """
    sliced = df.withColumn(SLICE_COLUMN, slice_no)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum(value).alias(output_col))
        .withColumn(
            output_col, F.coalesce(F.sum(output_col).over(preceding_window), F.lit(0))
        )
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(offsets, [*keys, SLICE_COLUMN])
        .withColumn(output_col, F.col(output_col) + F.sum(value).over(running_window))
        .drop(SLICE_COLUMN)
    )


def with_previous_row(
    df: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    slice_width: int | None = None,
    bursts: Bursts | None = None,
) -> DataFrame:
    """Add ``previous`` (the group's preceding row as a struct, or null) and ``place`` (the 1-based row number).

    ``order`` must start with a timestamp column and be unique within a group. The last row of each slice
    is carried over to the group's next slice, however much later, along with the cumulative row count.
    Unless ``slice_width`` is set, fine slices are used during ``bursts``, which are detected from ``df`` by default.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if slice_width:
        sliced = df.withColumn(SLICE_COLUMN, time_slot(order[0], slice_width))
    else:
        sliced = df.withColumn(
            SLICE_COLUMN,
            (bursts or Bursts.of(df, keys, order[0])).slice_start(order[0]),
        )
    group_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carryover_rows = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(
            F.max_by(F.struct(*value_cols), F.struct(*order)).alias("last_row"),
            F.count("*").alias("size"),
        )
        .withColumn("so_far", F.sum("size").over(group_window))
        .select(
            *keys,
            "last_row.*",
            "so_far",
            F.lead(SLICE_COLUMN).over(group_window).alias(SLICE_COLUMN),
        )
        .filter(F.col(SLICE_COLUMN).isNotNull())
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    row_number = F.sum(F.coalesce("so_far", F.lit(1))).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.unionByName(carryover_rows, allowMissingColumns=True)
        .withColumns(
            {
                "previous": F.lag(F.struct(*value_cols)).over(slice_window),
                "place": row_number,
            }
        )
        .filter(F.col("so_far").isNull())
        .drop(SLICE_COLUMN, "so_far")
    )


def explode_to_slices(time_col: str, lookback: int, slice_width: int) -> Column:
    """Explode a row into every slice that overlaps the interval from ``time_col`` to ``lookback`` microseconds later.

    This lets a window over one slice look back that far without reading other slices.
    """
    return F.explode(
        F.sequence(
            time_slot(time_col, slice_width),
            floor_div(F.unix_micros(time_col) + lookback, slice_width),
        )
    )
