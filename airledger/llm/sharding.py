"""Byte-balanced sharding that co-locates similar documents using a k-d tree over their metadata.

Each pass splits all nodes at one depth along their widest dimension, at the exact weighted median. A range sort
and a running total find the median without moving a node into a single task. Only metadata is sorted and no rows
are collected to the driver, so the number of passes is log2 of the shard count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampType

from airledger.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_columns,
    text_or_empty,
    join_document_results,
)
from airledger.llm.running_totals import with_running_total
from airledger.llm.salting import with_group_aggregates
from airledger.operators.joins import broadcast_if_small
from airledger.workspace import Save, materialize, scratch_tables

# Per-row overhead in bytes, excluding the text.
ROW_BYTES = 16

_PARTS_PER_SHARD = 50
_DEFAULT_DIMENSIONS = ("lang", "source")


def plan_shards(
    docs: DataFrame,
    *,
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[str] | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard``, 0-based ``slot`` in it, and ``text_key``.

    The shard count is derived from ``target_bytes`` unless ``shards`` is given. The tree splits on row size and the
    ``dimensions`` columns, by default ``lang`` and ``source`` if present. Numeric and timestamp columns are split
    by value; other columns keep equal values together. Null and non-finite values sort first. Ties are broken
    by a hash of the text, so a heavily skewed source can still be split.

    Identical texts are co-located unless they exceed 1/50 of a shard, in which case they are bucketed into units of
    about that size. A shard deviates from the mean size by at most the largest unit or row, so small inputs can
    leave some shards empty. Null text is treated as empty. Rows with the same id and text get consecutive slots in
    one shard. Slots are ordered by id, nulls last. Other columns are ignored, and empty input gives an empty plan.
    """
    if (target_bytes if shards is None else shards) < 1:
        raise ValueError("Sharding needs at least one shard, or a positive target.")
    if dimensions is None:
        dimensions = [name for name in _DEFAULT_DIMENSIONS if name in docs.columns]
    text = text_or_empty().cast("binary")
    size = F.length(text).cast("long") + ROW_BYTES
    metadata = docs.select(
        "doc_id",
        *[value.alias(name) for name, value in key_columns().items()],
        size.alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.array(
            *[_coordinate(docs, name) for name in dimensions], size.cast("double")
        ).alias("place"),
    )
    with scratch_tables(docs.sparkSession, "sharding") as save:
        df = save(metadata)
        total_bytes, *extents = df.agg(
            F.sum("size"), *_extents(len(dimensions) + 1)
        ).first()
        total_bytes = total_bytes or 1
        shards = shards or math.ceil(total_bytes / target_bytes)

        sized = with_group_aggregates(
            df,
            ["text_key"],
            ["doc_key"],
            copies=(F.sum, "size"),
            point=(F.min, "place"),
        )
        num_buckets = F.ceil(
            F.col("copies") * (_PARTS_PER_SHARD * shards / total_bytes)
        )
        df = save(
            sized.withColumn(
                "unit",
                F.xxhash64("text_key", F.pmod(F.xxhash64("doc_key"), num_buckets)),
            )
        )
        units = df.groupBy("unit").agg(
            F.sum("size").alias("size"), F.min("point").alias("place")
        )
        units = save(units.withColumns({"shard": F.lit(0), "shards": F.lit(shards)}))
        for _ in range((shards - 1).bit_length()):
            units = _split_nodes(units, extents, total_bytes / shards, shards, save)

        assigned = df.join(units.select("unit", "shard"), "unit").withColumn(
            "one", F.lit(1).cast("long")
        )
        projected = assigned.select(
            "doc_id", *DOC_KEY_COLUMNS, "size", "text_crc32", "shard", "one"
        )
        numbered = with_running_total(
            projected, ["shard", *DOC_KEY_COLUMNS], "one", save
        )
        shard_offsets = numbered.groupBy("shard").agg(F.min("before").alias("first"))
        slot = (F.col("before") - F.col("first")).alias("slot")
        with_offsets = numbered.join(broadcast_if_small(shard_offsets, shards), "shard")
        return materialize(
            with_offsets.select(
                "doc_id", "size", "text_crc32", "shard", slot, "text_key"
            )
        )


def write_shards(docs: DataFrame, plan: DataFrame, path: str) -> None:
    """Write ``docs`` to the new directory ``path``, with one slot-ordered Parquet file per ``shard=<n>`` partition."""
    assignments = plan.select(
        key_columns()["doc_key"].alias("doc_key"), "text_key", "shard"
    ).distinct()
    sharded = join_document_results(
        docs, assignments, {"shard": F.col("shard")}
    ).repartition("shard")
    sharded.sortWithinPartitions("shard", *key_columns().values()).write.partitionBy(
        "shard"
    ).parquet(path)


def _coordinate(docs: DataFrame, name: str) -> Column:
    if isinstance(docs.schema[name].dataType, (NumericType, TimestampType)):
        value = docs[name].cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.when(docs[name].isNotNull(), F.xxhash64(docs[name]).cast("double"))


def _extents(dimensions: int) -> list[Column]:
    return [
        F.max(F.col("place")[axis]) - F.min(F.col("place")[axis])
        for axis in range(dimensions)
    ]


def _split_nodes(
    units: DataFrame, extents: list, shard_bytes: float, max_nodes: int, save: Save
) -> DataFrame:
    """Bisect each node, a range of ``shards`` starting at ``shard``. Widths are normalized by the root's extents."""
    widths = [
        F.coalesce(node / (root or 1.0), F.lit(0.0))
        for node, root in zip(_extents(len(extents)), extents)
    ]
    nodes = units.groupBy("shard").agg(F.array(*widths).alias("widths"))
    split_axes = nodes.select(
        "shard",
        F.array_position("widths", F.array_max("widths")).cast("int").alias("axis"),
    )
    with_axis = units.join(broadcast_if_small(split_axes, max_nodes), "shard")
    with_axis_value = with_axis.withColumn(
        "value", F.element_at("place", F.col("axis"))
    ).drop("axis")
    running_totals = with_running_total(
        with_axis_value, ["shard", "value", "unit"], "size", save
    )

    # The running total spans all nodes, so each split targets a global byte offset and errors do not accumulate.
    left_shards = F.shiftright(F.col("shards"), 1)
    is_left = (left_shards > 0) & (
        F.col("before") + F.col("size") / 2
        < (F.col("shard") + left_shards) * shard_bytes
    )
    return running_totals.select(
        "unit",
        "size",
        "place",
        F.when(is_left, F.col("shard"))
        .otherwise(F.col("shard") + left_shards)
        .alias("shard"),
        F.when(is_left, left_shards)
        .otherwise(F.col("shards") - left_shards)
        .alias("shards"),
    )
