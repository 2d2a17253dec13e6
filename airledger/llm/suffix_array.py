"""Distributed suffix sorting with the difference-cover algorithm DC3 (Kärkkäinen, Sanders and Burkhardt, 2006).

Any two suffixes both reach sampled positions (1 and 2 modulo 3) within two steps. The sampled triples are sorted and
replaced by their ranks, the reduced text is ranked recursively, and the remaining suffixes are merged in. Each sort
covers all blocks of a volume, as in Kulla and Sanders (2007); no task holds more than one block or range partition.

A block's ``text`` is two packed rows: its symbols, and a mask of the *active* suffixes, those to be ranked. Suffixes
are sorted only to a given depth, which each recursion level divides by three. An active suffix has at least that many
symbols left in its block, so blocks need no data from adjacent blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.llm.batches import run_start_mask
from airledger.llm.sample_sort import (
    BLOCK_KEYS,
    EntrySelector,
    SampleSort,
    block_key,
    map_blocks,
    unpack_entries,
    pack,
    split_entries,
    unpack,
)
from airledger.workspace import Save, scratch_tables

# Up to this depth, sorting the suffixes directly is cheaper than another level of recursion.
_DIRECT_DEPTH = 4
_PADDING = 6
_DIGESTS_AT_ONCE = 1 << 13

# The increment and the two multipliers of SplitMix64.
MIXERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def find_repeated_suffixes(
    blocks: DataFrame, length: int, sorter: SampleSort, save: Save
) -> DataFrame:
    """Find the active suffixes whose first ``length`` bytes match an earlier active suffix in the same volume.

    Earlier means a smaller ``block``, then a smaller position. Returns each block's ``repeats`` as packed arrays of
    positions. Suffixes adjacent in sort order are compared by 64-bit digests of those bytes.
    """
    with scratch_tables(blocks.sparkSession, "suffixes") as save_temp:
        with scratch_tables(blocks.sparkSession, "byte-triples") as save_triples:
            triples = save_triples(map_blocks(blocks, _byte_triples, "text binary"))
            sample_ranks = rank_suffixes(
                triples, -(-length // 3), sorter, save_temp, beside=blocks
            )
        build_entries = partial(_suffix_entries_with_digests, length=length)
        ranges = sorter.ranges(sample_ranks, build_entries, SuffixOrder(), save_temp)
        schema = "volume long, block long, places binary, edge long, digest long"
        compared = save(ranges.applyInArrow(_compare_neighbours, schema))
    digest_window = Window.partitionBy("volume", "digest").orderBy("block", "edge")
    boundaries = compared.filter(F.col("edge").isNotNull()).withColumn(
        "turn", F.row_number().over(digest_window)
    )
    repeats = compared.filter(F.col("edge").isNull()).unionByName(
        boundaries.filter(F.col("turn") > 1).drop("turn")
    )
    return (
        repeats.repartition(*BLOCK_KEYS)
        .groupBy(*BLOCK_KEYS)
        .agg(F.collect_list("places").alias("repeats"))
    )


def rank_suffixes(
    blocks: DataFrame,
    depth: int,
    sorter: SampleSort,
    save: Save,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Rank the active suffixes of each volume by their first ``depth`` symbols. The order of ties is unspecified.

    Returns each block's ranks by position, packed as ``ranked``, with its ``text`` from ``beside``, the parent level,
    whose merge step needs both. Each level's scratch tables are dropped as soon as it finishes.
    """
    with scratch_tables(blocks.sparkSession, "suffix-level") as save_temp:
        if depth <= _DIRECT_DEPTH:
            return save(
                sorter.ranks(
                    blocks,
                    partial(_prefixes, depth=depth),
                    TupleOrder(depth),
                    save_temp,
                    beside,
                )
            )
        triple_ranks = save_temp(
            sorter.ranks(blocks, _sampled_triples, TupleOrder(3), save_temp)
        )
        sample_ranks = rank_suffixes(
            triple_ranks.withColumnRenamed("ranked", "text"),
            -(-depth // 3),
            sorter,
            save_temp,
            blocks,
        )
        return save(
            sorter.ranks(
                sample_ranks, _suffix_entries, SuffixOrder(), save_temp, beside
            )
        )


@dataclass(frozen=True)
class TupleOrder:
    """Lexicographic ordering of tuples of ``width`` symbols. Equal tuples share a rank (their lexicographic name)."""

    width: int

    def rank(self, entries: np.ndarray) -> np.ndarray:
        symbols = entries[1 : 1 + self.width]
        return reduce(_dense_rank, symbols[2:], _dense_rank(*symbols[:2]))

    def locate(
        self, splitters: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return _search_sorted_tuples(
            splitters[1 : 1 + self.width], entries[1 : 1 + self.width]
        )


@dataclass(frozen=True)
class SuffixOrder:
    """Ordering of suffixes by their first two symbols and the two sample ranks within their first three positions."""

    width: int = 4

    def rank(self, entries: np.ndarray) -> np.ndarray:
        """Sort the suffixes of each remainder modulo 3, and merge the three lists."""
        group_indices, groups = [], []
        for remainder, (indices, group) in enumerate(_group_by_remainder(entries)):
            order = _argsort(*_comparison_key(group, remainder, remainder))
            group_indices.append(indices[order])
            groups.append(group.take(order, axis=1))
        merged_ranks = [np.arange(len(indices)) for indices in group_indices]
        for left, right in permutations(range(3), 2):
            merged_ranks[left] += _search_sorted_tuples(
                _comparison_key(groups[right], right, left),
                _comparison_key(groups[left], left, right),
            )[0]
        ranks = np.empty(entries.shape[1], np.int64)
        ranks[np.concatenate(group_indices)] = np.concatenate(merged_ranks)
        return ranks

    def locate(
        self, splitters: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Locate entries among the splitters by their first two symbols, using ranks only to break the few ties."""
        insertion_points, tied = _search_sorted_values(
            _pack_uint64(*splitters[1:3]), _pack_uint64(*entries[1:3])
        )
        splitter_groups = [group for _, group in _group_by_remainder(splitters)]
        is_frequent = np.zeros(len(insertion_points), bool)
        for left, (indices, group) in enumerate(
            _group_by_remainder(entries[:5].take(tied, axis=1))
        ):
            counts, frequent_masks = zip(
                *[
                    _search_sorted_tuples(
                        _comparison_key(splitter_groups[right], right, left),
                        _comparison_key(group, left, right),
                    )
                    for right in range(3)
                ]
            )
            insertion_points[tied[indices]], is_frequent[tied[indices]] = sum(
                counts
            ), np.any(frequent_masks, axis=0)
        return insertion_points, is_frequent


def _group_by_remainder(
    suffixes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and entries of the suffixes at positions 0, 1 and 2 modulo 3."""
    remainders = suffixes[0] % 3
    for remainder in range(3):
        indices = np.flatnonzero(remainders == remainder)
        yield indices, suffixes[:5].take(indices, axis=1)


def _comparison_key(
    suffixes: np.ndarray, remainder: int, other_remainder: int
) -> list[np.ndarray]:
    """Return the sort key for comparing two remainder groups: symbols until both positions are sampled, then a rank."""
    _, first_symbol, second_symbol, first_rank, second_rank = suffixes
    if remainder and other_remainder:
        return [first_rank]
    if 2 in (remainder, other_remainder):
        return [first_symbol, second_symbol, second_rank]
    return [first_symbol, second_rank if remainder else first_rank]


def _search_sorted_tuples(
    sorted_tuples: Sequence[np.ndarray], queries: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's left insertion point in ``sorted_tuples``, and whether it has multiple matches."""
    keys = reduce(_pack_uint64, sorted_tuples[:2])
    insertion_points, tied = _search_sorted_values(
        keys, reduce(_pack_uint64, queries[:2])
    )
    for key_column, query_column in zip(sorted_tuples[2:], queries[2:]):
        # Replace each key with the index of its first occurrence to make room for one more symbol.
        keys = _pack_uint64(
            np.maximum.accumulate(np.arange(len(keys)) * run_start_mask(keys)),
            key_column,
        )
        insertion_points[tied], still_tied = _search_sorted_values(
            keys, _pack_uint64(insertion_points[tied], query_column[tied])
        )
        tied = tied[still_tied]
    is_frequent = np.zeros(len(insertion_points), bool)
    is_frequent[tied] = np.append(keys[1:] == keys[:-1], False)[insertion_points[tied]]
    return insertion_points, is_frequent


def _search_sorted_values(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's left insertion point in ``sorted_values``, and the indices of the queries with a match."""
    insertion_points = np.searchsorted(sorted_values, queries)
    return insertion_points, np.flatnonzero(
        sorted_values.take(insertion_points, mode="clip") == queries
        if len(sorted_values)
        else []
    )


def _pack_uint64(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint64) << np.uint64(32) | low


def _argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that sort by one or two key columns.

    When a key and its index fit in 64 bits together, sorting the packed values is several times faster than argsort.
    """
    count = len(columns[0])
    if not count:
        return np.arange(0)
    widths = [int(np.ptp(column)).bit_length() for column in columns]
    if sum(widths) + count.bit_length() > 64:
        return np.argsort(reduce(_pack_uint64, columns))
    keys = np.arange(count, dtype=np.uint64)
    shift = count.bit_length()
    for column, width in zip(columns[::-1], widths[::-1]):
        keys |= (column - column.min()).astype(np.uint64) << np.uint64(shift)
        shift += width
    keys.sort()
    return keys.view(np.int64) & (1 << count.bit_length()) - 1


def _dense_rank(*columns: np.ndarray) -> np.ndarray:
    """Return the 0-based dense rank of each symbol or pair."""
    order = _argsort(*columns)
    ranks = np.empty(len(order), np.uint32)
    ranks[order] = (
        np.cumsum(
            run_start_mask(*[column[order] for column in columns]), dtype=np.uint32
        )
        - 1
    )
    return ranks


def _padded_text(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's padded symbols, active-suffix mask and sampled positions (1 modulo 3, then 2 modulo 3)."""
    symbols, is_active = np.pad(unpack(block["text"]), ((0, 0), (0, _PADDING)))
    return (
        symbols,
        is_active > 0,
        np.concatenate(
            [np.arange(remainder, len(symbols) - 2, 3) for remainder in (1, 2)]
        ),
    )


def _prefixes(block: dict, pick: EntrySelector, depth: int) -> np.ndarray:
    """Return the position and first ``depth`` symbols of each active suffix."""
    symbols, is_active = unpack(block["text"])
    positions = pick(np.flatnonzero(is_active))
    return np.array(
        [positions, *[symbols[offset:][positions] for offset in range(depth)]],
        np.uint32,
    )


def _sampled_triples(block: dict, pick: EntrySelector) -> np.ndarray:
    """Return each sampled triple with its index in the sample and whether the merge step needs its suffix's rank."""
    symbols, is_active, sample_positions = _padded_text(block)
    needs_rank = is_active | np.roll(is_active, 1) | np.roll(is_active, 2)
    indices = pick(np.arange(len(sample_positions)))
    positions = sample_positions[indices]
    return np.array(
        [
            indices,
            *[symbols[offset:][positions] for offset in range(3)],
            needs_rank[positions],
        ],
        np.uint32,
    )


def _byte_triples(block: dict) -> Iterator[dict]:
    """Build the reduced text for the second level. Three bytes fit in one symbol, so the triples need no ranking."""
    _, first, second, third, needs_rank = _sampled_triples(
        block, lambda indices: indices
    )
    yield block_key(block) | {
        "text": pack(np.array([first << 16 | second << 8 | third, needs_rank]))
    }


def _suffix_entries(block: dict, pick: EntrySelector) -> np.ndarray:
    """Build the :class:`SuffixOrder` entries for a block's active suffixes from the sample ranks in ``ranked``."""
    symbols, is_active, sample_positions = _padded_text(block)
    (sample_ranks,), ranks = unpack(block["ranked"]), np.zeros(len(symbols), np.uint32)
    ranks[sample_positions[: len(sample_ranks)]] = sample_ranks
    positions = pick(np.flatnonzero(is_active))
    remainders = positions % 3
    first_rank = ranks[positions + (remainders == 0)]
    second_rank = ranks[positions + 2 - (remainders == 1)]
    return np.array(
        [
            positions,
            symbols[positions],
            symbols[1:][positions],
            first_rank,
            second_rank,
        ],
        np.uint32,
    )


def _suffix_entries_with_digests(
    block: dict, pick: EntrySelector, length: int
) -> np.ndarray:
    """Return :func:`_suffix_entries` plus the two 32-bit halves of a digest of each suffix's first ``length`` bytes."""
    suffixes = _suffix_entries(block, pick)
    data = unpack(block["text"])[0].astype(np.uint8)
    positions = suffixes[0]
    digests = np.empty(suffixes.shape[1], np.uint64)
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    for batch_start in range(0, len(positions), _DIGESTS_AT_ONCE):
        batch_positions = positions[
            batch_start : batch_start + _DIGESTS_AT_ONCE
        ].astype(np.int64)
        digest = np.full(len(batch_positions), MIXERS[0])
        for offset in [*range(0, length - width, width), length - width]:
            digest += words[offset:].take(batch_positions)
            for multiplier in MIXERS[1:]:
                digest ^= digest >> np.uint64(32)
                digest *= multiplier
        digests[batch_start : batch_start + len(batch_positions)] = digest
    return np.vstack([suffixes, digests.view(np.uint32).reshape(-1, 2).T])


def _compare_neighbours(parcels: pa.Table) -> pa.Table:
    """Sort a range's suffixes and return the positions (``places``) of all but the earliest occurrence of each prefix.

    The first and last prefixes may also occur in other ranges, so their earliest suffixes are reported in ``edge``.
    """
    parcels = parcels.sort_by("block")
    suffixes, sizes = unpack_entries(parcels["entries"].to_pylist())
    positions = suffixes[0]
    digests = _pack_uint64(*suffixes[-2:]).view(np.int64)
    order = _argsort(SuffixOrder().rank(suffixes))
    earliest = np.minimum.reduceat(
        order, np.flatnonzero(run_start_mask(digests[order]))
    )
    source_rows = np.repeat(np.arange(len(sizes)), sizes)
    repeats = np.delete(np.arange(len(positions)), earliest)
    rows_with_repeats, counts = np.unique(source_rows[repeats], return_counts=True)
    boundaries = np.union1d(earliest[:1], earliest[-1:])
    position_groups = [
        *split_entries(positions[repeats], counts)[: len(rows_with_repeats)],
        *positions[boundaries, None],
    ]
    block_keys = parcels.select(BLOCK_KEYS).take(
        np.concatenate([rows_with_repeats, source_rows[boundaries]])
    )
    nulls = [None] * len(rows_with_repeats)
    return pa.table(
        {name: block_keys[name] for name in BLOCK_KEYS}
        | {
            "places": pa.array(
                [pack(group[None]) for group in position_groups], pa.binary()
            ),
            "edge": pa.array(nulls + positions[boundaries].tolist(), pa.int64()),
            "digest": pa.array(nulls + digests[boundaries].tolist(), pa.int64()),
        }
    )
