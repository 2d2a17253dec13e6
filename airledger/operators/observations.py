"""Filter and deduplicate observations by time, address, position and recency."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.geo import is_valid_position
from airledger.functions.times import SECOND, epoch_micros, timestamp_literal, utc_day
from airledger.schemas import DAY_PARTITION_COLUMNS


def filter_window(
    df: DataFrame,
    time_col: str,
    start: datetime | int | None,
    end: datetime | int | None,
) -> DataFrame:
    """Filter to ``start <= time_col < end``. Each bound is a datetime, epoch microseconds, or ``None`` (unbounded).

    The bounds are literals, so they are pushed down to the scan. Tables partitioned by day are also
    filtered on their partition column to enable partition pruning.
    """
    partition_col = DAY_PARTITION_COLUMNS.get(time_col)
    partition_date = (
        F.col(partition_col).try_cast("date") if partition_col in df.columns else None
    )
    if start is not None:
        df = df.filter(F.col(time_col) >= timestamp_literal(start))
        if partition_date is not None:
            df = df.filter(partition_date >= utc_day(timestamp_literal(start)))
    if end is not None:
        df = df.filter(F.col(time_col) < timestamp_literal(end))
        if partition_date is not None:
            df = df.filter(partition_date <= utc_day(timestamp_literal(end)))
    return df


def filter_recent(
    snapshots: DataFrame, as_of: datetime, max_age_seconds: int
) -> DataFrame:
    """Keep snapshots at most ``max_age_seconds`` old, including any captured after ``as_of``."""
    return filter_window(
        snapshots, "captured_at", epoch_micros(as_of) - max_age_seconds * SECOND, None
    )


def filter_with_address(df: DataFrame) -> DataFrame:
    """Keep rows with a non-empty ``icao`` and add the lowercase address as ``hex``."""
    return df.filter(F.col("icao") != "").withColumn("hex", F.lower("icao"))


def filter_sightings(df: DataFrame, time_col: str = "captured_at") -> DataFrame:
    """Apply :func:`filter_with_address` to rows with a non-null timestamp."""
    return filter_with_address(df.filter(F.col(time_col).isNotNull()))


def fixes(snapshots: DataFrame) -> DataFrame:
    """Return position fixes: rows from :func:`filter_sightings` with valid ``lat`` and ``lon`` columns."""
    return filter_sightings(
        snapshots.filter(is_valid_position(F.col("lat"), F.col("lon")))
    )


def deduplicate_fixes(
    snapshots: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the fix with the highest snapshot id per aircraft and timestamp, including any ``extra_cols``."""
    positions = fixes(snapshots).select(
        "hex", "captured_at", "snapshot_id", "lat", "lon", *extra_cols
    )
    aggregates = [
        F.max_by(name, "snapshot_id").alias(name)
        for name in ("lat", "lon", *extra_cols)
    ]
    return positions.groupBy("hex", "captured_at").agg(
        F.max("snapshot_id").alias("snapshot_id"), *aggregates
    )


def recency_key() -> Column:
    """Return the sort key that orders snapshots by capture time, then by id."""
    return F.struct("captured_at", "snapshot_id")


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest full row per group, with named ``aggregates`` over the group. Supports streaming."""
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_cols), recency_key()).alias("newest")
    grouped = df.groupBy(*keys).agg(
        latest_row, *[agg_expr.alias(name) for name, agg_expr in aggregates.items()]
    )
    return grouped.select(*keys, "newest.*", *aggregates)


def get_latest_per_aircraft(
    snapshots: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the latest timestamped row per raw ``icao`` and ``keys``. Nulls are not filled from older rows.

    Addresses are compared as stored: matching is case-sensitive, and null addresses form a single group.

    Spark optimizes a top-1 ranking into a window group limit before and after the shuffle, so each task
    shuffles one row per group regardless of skew. For wide rows this is nearly twice as fast as an
    aggregation, and unused columns are pruned. The address is the first sort key because it has the
    highest cardinality.
    """
    recency_window = Window.partitionBy("icao", *keys).orderBy(
        F.desc("captured_at"), F.desc("snapshot_id")
    )
    ranked = snapshots.filter(F.col("captured_at").isNotNull()).withColumn(
        "place", F.row_number().over(recency_window)
    )
    return ranked.filter(F.col("place") == 1).drop("place")
