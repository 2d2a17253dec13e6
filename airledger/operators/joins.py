"""Join helpers that handle large lookup tables and skewed join keys."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000
MAX_ROWS_PER_KEY = 50_000

_MAX_HOT_KEYS = 100
_MAX_SALTS = 10_000
_DRAWS_PER_SALT = 50


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if ``max_rows``, an upper bound on its size, is small enough.

    Above ``MAX_BROADCAST_ROWS``, hint a sort-merge join so that adaptive query execution can split skewed keys.
    """
    return rows.hint("broadcast" if max_rows <= MAX_BROADCAST_ROWS else "merge")


@dataclass(frozen=True)
class HotKeys:
    """The most skewed keys of a table, stored as a mapping from key hash to number of salt buckets.

    Only partitioning is affected. False positives and false negatives do not change the results.
    """

    salts: Mapping[int, int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        max_rows: int | None = None,
        *,
        distinct: str | None = None,
    ) -> "HotKeys":
        """Sample the key columns to estimate which keys have more than ``max_rows`` rows.

        If ``distinct`` is set, count distinct values of that column instead of rows.
        """
        max_rows = max_rows or MAX_ROWS_PER_KEY
        samples_per_salt = min(_DRAWS_PER_SALT, max_rows)
        count_expr = F.count_distinct(distinct) if distinct else F.count("*")
        sample_df = rows.select(*keys, *filter(None, [distinct])).sample(
            samples_per_salt / max_rows, seed=0
        )
        key_counts = sample_df.groupBy(F.xxhash64(*keys)).agg(count_expr.alias("size"))
        hot_key_counts = (
            key_counts.filter(F.col("size") > samples_per_salt)
            .orderBy(F.desc("size"))
            .take(_MAX_HOT_KEYS)
        )
        return cls(
            {
                key_hash: min(math.ceil(count / samples_per_salt), _MAX_SALTS)
                for key_hash, count in hot_key_counts
            }
        )

    def __bool__(self) -> bool:
        return bool(self.salts)

    def contains(self, *keys: Column | str) -> Column:
        """Return whether ``keys`` form a hot key. Their data types must match the sampled columns."""
        return F.xxhash64(*keys).isin(list(self.salts))

    def may_contain(self, *keys: Column | str) -> Column:
        """Like :meth:`contains`, but always true if the hot key list may have been truncated."""
        return self.contains(*keys) if len(self.salts) < _MAX_HOT_KEYS else F.lit(True)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        spread_by: str,
    ) -> DataFrame:
        """Run a salted ``inner`` or ``left`` join that spreads each hot key's ``rows`` across tasks.

        The salt is a hash of ``spread_by``, which should vary within a key. Only hot keys' lookup rows are replicated.
        """
        if not self:
            return rows.join(lookup, list(keys), how)
        salt_counts = F.create_map(
            *[
                F.lit(value).cast("long")
                for pair in self.salts.items()
                for value in pair
            ]
        )
        # Cast both sides to the same type before hashing, since equal int and long values hash differently.
        key_hash = F.xxhash64(
            *[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
        )
        num_salts = F.coalesce(F.try_element_at(salt_counts, key_hash), F.lit(1))
        salted_df = rows.withColumn("salt", F.pmod(F.xxhash64(spread_by), num_salts))
        replicated_lookup = lookup.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted_df.join(
            replicated_lookup.hint("merge"), [*keys, "salt"], how
        ).drop("salt")
