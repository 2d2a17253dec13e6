"""Skew-tolerant running totals over a whole table, in any sort order."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.salting import get_shuffle_partitions
from airledger.operators.joins import broadcast_if_small
from airledger.workspace import Save


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight_col: str, save: Save
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of the long column ``weight_col``, ordered by ``order_by``.

    The sort produces balanced range partitions. Each task computes a local prefix sum, then an offset table with
    one row per partition adds the total of the preceding partitions.
    """

    def add_local_prefix_sum(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            weights = batch[weight_col].to_numpy()
            yield batch.append_column(
                "before", pa.array(running_total + np.cumsum(weights) - weights)
            )
            running_total += weights.sum()

    sorted_df = df.orderBy(*order_by).withColumn("range_no", F.spark_partition_id())
    local_sums = save(
        sorted_df.mapInArrow(
            add_local_prefix_sum, f"{sorted_df.schema.toDDL()}, before long"
        )
    )
    totals = local_sums.groupBy("range_no").agg(F.sum(weight_col).alias("size"))
    offsets = totals.select(
        "range_no",
        (F.sum("size").over(Window.orderBy("range_no")) - F.col("size")).alias("carry"),
    )
    joined = local_sums.join(
        broadcast_if_small(offsets, get_shuffle_partitions(df)), "range_no"
    )
    return joined.withColumn("before", F.col("before") + F.col("carry")).drop(
        "range_no", "carry"
    )
