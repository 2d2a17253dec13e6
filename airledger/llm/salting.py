"""Salted aggregations and lookup joins that spread skewed keys across tasks."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

type Total = tuple[Callable[[Column | str], Column], Column | str]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the initial number of shuffle partitions for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **aggs: Total
) -> DataFrame:
    """Add named group aggregates, such as ``first=(F.min, "id")``, to each row. Rows with a null key are dropped.

    Supports sum, min and max. Both the aggregation and the join back are salted by ``salt_cols``, so merging a
    group takes only one row per salt. ``df`` is read twice and should be materialized.
    """
    salted = _with_salt(df, salt_cols)
    window = Window.partitionBy(*keys)
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *[agg_fn(col).alias(name) for name, (agg_fn, col) in aggs.items()]
    )
    final_aggs = partial_aggs.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(final_aggs, [*keys, "salt"]).drop("salt")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Left join to ``lookup``, which must have at most one row per key, salting as in :func:`with_group_aggregates`.

    Each lookup row is replicated only for the salts that occur with its key, so rare keys add no overhead.
    """
    salted = _with_salt(df, salt_cols)
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(df)))
    )
