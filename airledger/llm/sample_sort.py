"""Distributed sample sort for ranking the many small entries of large blocks.

An entry is a few 32-bit integers, far smaller than the per-row overhead, so entries are shuffled in *chunks*: one
row per source block and target range. Blocks are rows with a long ``volume`` and a unique long ``block``. Volumes
are ranked independently, but all within the same stages.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from airledger.llm.batches import lengths_to_offsets
from airledger.operators.joins import broadcast_if_small
from airledger.workspace import Save

BLOCK_KEYS = ["volume", "block"]

# An extractor returns a block's entries, one per column: position in the block, sort key, and any payload values.
# Its selector chooses which of the positions that have an entry to extract. Plain aliases can be pickled by value.
EntrySelector = Callable[[np.ndarray], np.ndarray]
EntryExtractor = Callable[[dict, EntrySelector], np.ndarray]

_SAMPLES_PER_RANGE = 64


class SortOrder(Protocol):
    """An ordering of entries by their sort key, the ``width`` values that follow the position."""

    width: int

    def rank(self, entries: np.ndarray) -> np.ndarray:
        """Return each entry's rank, which is below the entry count and above the ranks of all smaller entries."""

    def locate(
        self, splitters: np.ndarray, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each entry, how many of the sorted ``splitters`` precede it and whether it equals several."""


@dataclass(frozen=True)
class SampleSort:
    """A sample sort of up to roughly ``total_entries`` entries, in ranges of about ``range_entries`` each."""

    total_entries: int
    range_entries: int

    def ranges(
        self, blocks: DataFrame, extractor: EntryExtractor, order: SortOrder, save: Save
    ) -> GroupedData:
        """Return chunks grouped by range, with ``volume``, ``block``, ``range`` and the packed ``entries``.

        Even-numbered ranges lie between splitters and receive a chunk from every block in their volume. An
        odd-numbered range holds a single hot key, frequent enough to fill a range. It needs no sorting, so each
        block's chunk forms its own group.
        """

        def partition_block(block: dict) -> Iterator[dict]:
            splitters = unpack(block["splitters"])
            entries = extractor(block, lambda positions: positions)
            num_preceding, is_hot_key = order.locate(splitters, entries)
            num_ranges = 2 * splitters.shape[1] + 1
            range_ids = (2 * num_preceding + is_hot_key).astype(
                np.min_scalar_type(num_ranges)
            )
            partitioned = entries.take(np.argsort(range_ids, kind="stable"), axis=1)
            for range_id, chunk in enumerate(
                split_entries(partitioned, np.bincount(range_ids, minlength=num_ranges))
            ):
                if chunk.size or range_id % 2 == 0:
                    yield block_key(block) | {"range": range_id, "entries": pack(chunk)}

        splitters = save(self._splitters(blocks, extractor, order))
        with_splitters = blocks.join(
            broadcast_if_small(splitters, self.total_entries // self.range_entries),
            "volume",
        )
        chunks = map_blocks(
            with_splitters, partition_block, "range long, entries binary"
        )
        hot_key_salt = F.when(F.col("range") % 2 == 1, F.col("block"))
        return chunks.withColumn("share", hot_key_salt).groupBy(
            "volume", "range", "share"
        )

    def ranks(
        self,
        blocks: DataFrame,
        extractor: EntryExtractor,
        order: SortOrder,
        save: Save,
        texts: DataFrame | None = None,
    ) -> DataFrame:
        """Return one row per block, with each entry's rank in its volume and payload packed by position in ``ranked``.

        If given, ``texts`` has a ``text`` for each block, which is cogrouped in while the ranks are gathered.
        Joining it afterwards would shuffle the ranks again.
        """

        def rank_range(chunks: pa.Table) -> pa.Table:
            entries, sizes = unpack_entries(chunks["entries"].to_pylist())
            ranks = order.rank(entries).astype(np.uint32)
            ranked_chunks = split_entries(
                np.vstack([entries[0], ranks, entries[1 + order.width :]]), sizes
            )
            extents = np.full(len(chunks), int(ranks.max(initial=0)) + 1)
            keys = {name: chunks[name] for name in (*BLOCK_KEYS, "range")}
            return pa.table(
                keys | {"extent": extents, "entries": list(map(pack, ranked_chunks))}
            )

        ranges = self.ranges(blocks, extractor, order, save)
        ranked = ranges.applyInArrow(
            rank_range,
            "volume long, block long, range long, extent long, entries binary",
        )
        schema = "volume long, block long, ranked binary"
        if texts is None:
            return ranked.groupBy(*BLOCK_KEYS).applyInArrow(_gather_ranks, schema)
        with_texts = ranked.groupBy(*BLOCK_KEYS).cogroup(texts.groupBy(*BLOCK_KEYS))
        return with_texts.applyInArrow(
            _gather_ranks_with_text, f"{schema}, text binary"
        )

    def _splitters(
        self, blocks: DataFrame, extractor: EntryExtractor, order: SortOrder
    ) -> DataFrame:
        """Select splitters that evenly divide a random sample of each volume. They only affect load balancing."""
        step = min(_SAMPLES_PER_RANGE, self.range_entries)
        sample_rate = step / self.range_entries

        def sample_block(block: dict) -> Iterator[dict]:
            rng = np.random.default_rng(block["block"])
            sample = extractor(
                block,
                lambda positions: rng.choice(
                    positions, rng.binomial(len(positions), sample_rate)
                ),
            )
            yield block_key(block) | {"entries": pack(sample)}

        def select_splitters(samples: pa.Table) -> pa.Table:
            entries = unpack_entries(samples["entries"].to_pylist())[0]
            splitters = entries[:, np.argsort(order.rank(entries))[step::step]]
            return pa.table(
                {"volume": samples["volume"][:1], "splitters": [pack(splitters)]}
            )

        samples = map_blocks(blocks, sample_block, "entries binary")
        return samples.groupBy("volume").applyInArrow(
            select_splitters, "volume long, splitters binary"
        )


def _gather_ranks(replies: pa.Table) -> pa.Table:
    """Convert a block's range-local ranks to volume-wide ranks, indexed by position."""
    entries, sizes = unpack_entries(replies["entries"].to_pylist())
    range_ids = replies["range"].to_numpy()
    is_sorted = range_ids % 2 == 0
    extents = np.ones(range_ids.max() + 1, np.int64)
    extents[range_ids[is_sorted]] = replies["extent"].to_numpy()[is_sorted]
    entries[1] = np.repeat(lengths_to_offsets(extents)[range_ids], sizes) + entries[
        1
    ] * np.repeat(is_sorted, sizes)
    ranked = np.zeros((len(entries) - 1, entries[0].max() + 1), np.uint32)
    ranked[:, entries[0]] = entries[1:]
    return (
        replies.select(BLOCK_KEYS)
        .slice(0, 1)
        .append_column("ranked", pa.array([pack(ranked)]))
    )


def _gather_ranks_with_text(replies: pa.Table, block: pa.Table) -> pa.Table:
    return _gather_ranks(replies).append_column("text", block["text"])


def map_blocks(
    blocks: DataFrame, map_fn: Callable[[dict], Iterable[dict]], columns: str
) -> DataFrame:
    """Map each block in turn to one or more rows with its :func:`block_key` and the long or binary ``columns``."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield pa.RecordBatch.from_pylist(
                    list(map_fn(batch.slice(row, 1).to_pylist()[0]))
                )

    return blocks.mapInArrow(map_batches, f"volume long, block long, {columns}")


def block_key(block: dict) -> dict:
    """Return the key fields that identify a block."""
    return {name: block[name] for name in BLOCK_KEYS}


def pack(numbers: np.ndarray) -> bytes:
    """Serialize and compress a uint32 matrix, split into byte planes so that unused high bytes compress away."""
    planes = np.ascontiguousarray(numbers, "<u4").reshape(-1, 1).view(np.uint8).T.copy()
    return np.array(numbers.shape, "<u4").tobytes() + pa.compress(
        planes.ravel(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize a matrix written by :func:`pack`."""
    num_rows, num_cols = np.frombuffer(packed, "<u4", 2).tolist()
    planes = np.frombuffer(
        pa.decompress(packed[8:], 4 * num_rows * num_cols, "zstd", asbytes=True),
        np.uint8,
    )
    return (
        np.stack(planes.reshape(4, num_rows * num_cols), axis=1)
        .view("<u4")
        .reshape(num_rows, num_cols)
    )


def unpack_entries(chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of ``chunks`` and the number of entries in each chunk."""
    unpacked = list(map(unpack, chunks))
    return np.hstack(unpacked), np.array([entries.shape[1] for entries in unpacked])


def split_entries(entries: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Split ``entries`` into consecutive chunks of the given ``sizes``."""
    return np.split(entries, lengths_to_offsets(sizes)[1:-1], axis=-1)
