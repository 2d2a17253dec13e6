"""Sorting and row numbering for groups of any size, regardless of time skew.

Spark's global sort splits rows into range partitions of similar size, so a group may span several.
A row's number is its rank within its group and partition, plus the group's row count in earlier partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import broadcast_if_small

RANGE_COLUMN = "range_no"
POSITION_COLUMN = "position"


def sort_in_range_partitions(
    df: DataFrame,
    order: Sequence[Column | str],
    post_sort: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Sort ``df`` and add ``range_no`` (the partition id) and ``position`` (consecutive within a partition).

    ``order`` must have no ties, so that a retried task assigns the same positions. Every action
    resamples the partition boundaries, so materialize the result if it is used more than once.

    A global sort reads its input twice, first to sample the boundaries. Put expensive row-level
    transformations and filters in ``post_sort``, which runs once, between sorting and numbering.
    """
    sorted_df = post_sort(df.orderBy(*order)) if post_sort else df.orderBy(*order)
    return sorted_df.withColumns(
        {
            RANGE_COLUMN: F.spark_partition_id(),
            POSITION_COLUMN: F.monotonically_increasing_id(),
        }
    )


def compute_range_offsets(sorted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute, per group and partition, the ``offset`` that converts a position to a row number in the group.

    ``sorted_df`` must be the materialized result of :func:`sort_in_range_partitions`, sorted by ``keys`` first.
    """
    preceding_count = F.sum("size").over(
        Window.partitionBy(*keys).orderBy(RANGE_COLUMN)
    ) - F.col("size")
    range_stats = sorted_df.groupBy(*keys, RANGE_COLUMN).agg(
        F.min(POSITION_COLUMN).alias("first"), F.count("*").alias("size")
    )
    return range_stats.select(
        *keys, RANGE_COLUMN, (preceding_count + 1 - F.col("first")).alias("offset")
    )


def add_row_numbers(
    sorted_df: DataFrame,
    offsets: DataFrame,
    max_offset_rows: int,
    output_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add 1-based row numbers per group from :func:`compute_range_offsets`. Extra ``offsets`` columns are kept."""
    joined = sorted_df.join(
        broadcast_if_small(offsets, max_offset_rows), [*keys, RANGE_COLUMN]
    )
    return joined.withColumn(output_col, F.col(POSITION_COLUMN) + F.col("offset")).drop(
        RANGE_COLUMN, POSITION_COLUMN, "offset"
    )
