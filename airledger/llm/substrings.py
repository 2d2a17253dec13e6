"""Exact substring deduplication with a distributed suffix array: remove long strings seen earlier in the corpus.

:mod:`airledger.llm.stretches` filters out text that cannot contain a repeat and deduplicates the remaining spans.
These are concatenated in corpus order and split into blocks. :mod:`airledger.llm.suffix_array` sorts their suffixes
and compares the prefixes of adjacent ones. Only suffixes with the same anchor can match, so a large corpus is sharded
by anchor into *volumes* that are sorted in parallel, which keeps every rank within 32 bits.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import total_span_length, merge_spans, empty_spans
from airledger.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
    ranges,
)
from airledger.llm.corpus import (
    DOC_KEY_COLUMNS,
    keyed_texts,
    text_or_empty,
    join_document_results,
)
from airledger.llm.sample_sort import BLOCK_KEYS, SampleSort, unpack_entries, pack
from airledger.llm.stretches import find_candidate_spans, span_length
from airledger.llm.suffix_array import find_repeated_suffixes
from airledger.workspace import materialize, scratch_tables

_ANCHORS_PER_VOLUME = 8


@dataclass(frozen=True)
class PartitionSizes:
    """Target sizes for partitioning the work. They do not affect the results.

    A task deduplicates about ``bucket_stretches`` spans of one anchor, holds ``block_bytes`` of text, and sorts about
    ``range_suffixes`` suffixes at a time. One suffix array covers about ``volume_bytes``.
    """

    bucket_stretches: int = 4_000
    block_bytes: int = 2 << 20
    range_suffixes: int = 1 << 19
    volume_bytes: int = 512 << 20

    def __post_init__(self):
        if min(astuple(self)) < 1 or self.volume_bytes > 1 << 30:
            raise ValueError(
                "All sizes must be positive, and a volume may have 1 GiB at most."
            )


def remove_repeated_substrings(
    docs: DataFrame, *, min_bytes: int = 100, sizes: PartitionSizes = PartitionSizes()
) -> DataFrame:
    """Remove from each UTF-8 text every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Matches may overlap, never
    cross documents, and are found in the original input. Adds ``n_bytes``, ``removed`` (maximal 0-based ``[start, end)``
    spans), ``n_removed`` and ``kept`` (the remaining bytes). ``kept`` is binary because a span can split a character.

    Null texts are treated as empty, and null ids sort last. Rows with the same id and text count as one document, so
    they are not deduplicated against each other. Texts of any length are processed in chunks, without truncation.
    """

    @F.arrow_udf("binary")
    def remove_runs_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return _remove_runs(texts, runs)

    text_bytes = text_or_empty().cast("binary")
    runs = F.col("runs")
    removed = F.coalesce(runs, empty_spans())
    result_columns = {
        "n_bytes": F.col("byte_count"),
        "removed": removed,
        "n_removed": total_span_length(removed),
        "kept": F.when(runs.isNull(), text_bytes).otherwise(
            remove_runs_udf(F.when(runs.isNotNull(), text_bytes), removed)
        ),
    }
    spans = find_repeated_spans(docs, min_bytes=min_bytes, sizes=sizes)
    return join_document_results(
        docs,
        spans,
        result_columns,
        {"byte_count": F.octet_length(text_or_empty()).cast("long")},
    )


def find_repeated_spans(
    docs: DataFrame, *, min_bytes: int, sizes: PartitionSizes
) -> DataFrame:
    """Return the byte spans to remove (``runs``) for each document that has any."""
    texts = keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    max_bytes_per_anchor = sizes.volume_bytes // _ANCHORS_PER_VOLUME
    with scratch_tables(docs.sparkSession, "substrings") as save:
        with scratch_tables(docs.sparkSession, "stretches") as save_temp:
            candidates = find_candidate_spans(
                texts,
                min_bytes,
                sizes.bucket_stretches,
                max_bytes_per_anchor,
                save_temp,
            )
            duplicates = save(
                _merge_document_spans(candidates.filter(F.col("anchor").isNull()))
            )
            spans_to_sort = candidates.filter(F.col("anchor").isNotNull())
            if not (total_bytes := spans_to_sort.agg(F.sum(span_length())).first()[0]):
                return materialize(duplicates)
            blocks = save(
                _build_blocks(
                    spans_to_sort,
                    -(-total_bytes // sizes.volume_bytes),
                    min_bytes,
                    sizes.block_bytes,
                )
            )
        sorter = SampleSort(total_bytes, sizes.range_suffixes)
        repeats = find_repeated_suffixes(
            blocks.select(*BLOCK_KEYS, "text"), min_bytes, sorter, save
        )
        spans = _repeats_to_spans(
            repeats.join(blocks.drop("text"), BLOCK_KEYS), min_bytes
        )
        return materialize(
            save(
                _merge_document_spans(
                    spans.unionByName(
                        duplicates.select(*DOC_KEY_COLUMNS, F.inline("runs"))
                    )
                )
            )
        )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DOC_KEY_COLUMNS).agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("runs")
    )


def _build_blocks(
    spans: DataFrame, num_volumes: int, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Pack each volume's spans into blocks numbered in corpus order, recording their source positions in ``origins``."""

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_block_start = run_start_mask(
                batch["volume"].to_numpy(),
                flatten_bytes(batch["bytes"])[1][:-1] // block_bytes,
            )
            for start, end in pairwise([*np.flatnonzero(is_block_start), len(batch)]):
                yield _build_block(batch.slice(start, end - start), min_bytes)

    sharded = spans.select(
        F.pmod(F.xxhash64("anchor"), F.lit(num_volumes)).alias("volume"),
        *DOC_KEY_COLUMNS,
        "start",
        "bytes",
    )
    origins_type = (
        "array<struct<doc_key: long, text_key: long, start: int, place: long>>"
    )
    blocks = sharded.orderBy("volume", *DOC_KEY_COLUMNS, "start").mapInArrow(
        pack_partition, f"volume long, text binary, origins {origins_type}"
    )
    return blocks.withColumn("block", F.monotonically_increasing_id())


def _build_block(spans: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Concatenate consecutive spans into one block. Bytes shared by adjacent spans are stored once."""
    data, offsets = flatten_bytes(spans["bytes"])
    starts = spans["start"].to_numpy()
    lengths = np.diff(offsets)
    overlaps = np.maximum(np.roll(starts + lengths, 1) - starts, 0)
    overlaps[run_start_mask(*[spans[key].to_numpy() for key in DOC_KEY_COLUMNS])] = 0
    symbols = data[ranges(offsets[:-1] + overlaps, lengths - overlaps)]
    positions = lengths_to_offsets(lengths - overlaps)[:-1] - overlaps
    is_active = np.zeros_like(symbols)
    is_active[ranges(positions, lengths - min_bytes + 1)] = 1
    origins = (
        spans.select([*DOC_KEY_COLUMNS, "start"])
        .append_column("place", pa.array(positions))
        .to_struct_array()
    )
    return pa.record_batch(
        {
            "volume": spans["volume"][:1],
            "text": [pack(np.array([symbols, is_active]))],
            "origins": pa.ListArray.from_arrays([0, len(origins)], origins),
        }
    )


def _repeats_to_spans(blocks: DataFrame, min_bytes: int) -> DataFrame:
    """Convert each run of consecutive positions in a block's ``repeats`` to document ``start`` and ``end`` offsets."""

    def convert_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for repeats, origins in zip(batch["repeats"], batch["origins"]):
                positions = np.sort(unpack_entries(repeats.as_py())[0][0])
                yield _map_to_document_offsets(
                    positions,
                    pa.RecordBatch.from_struct_array(origins.values),
                    min_bytes,
                )

    return blocks.mapInArrow(
        convert_partition, "doc_key long, text_key long, start int, end int"
    )


def _map_to_document_offsets(
    positions: np.ndarray, origins: pa.RecordBatch, min_bytes: int
) -> pa.RecordBatch:
    origin_indices = (
        np.searchsorted(origins["place"].to_numpy(), positions, side="right") - 1
    )
    run_starts = np.flatnonzero(
        run_start_mask(origin_indices, positions - np.arange(len(positions)))
    )
    sources = origins.take(origin_indices[run_starts])
    starts = (
        sources["start"].to_numpy()
        + positions[run_starts]
        - sources["place"].to_numpy()
    )
    ends = starts + np.diff(run_starts, append=len(positions)) + min_bytes - 1
    bounds = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.record_batch({key: sources[key] for key in DOC_KEY_COLUMNS} | bounds)


def _remove_runs(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """Remove the byte spans in ``runs`` from each text. A text's spans must not be adjacent or overlap."""
    data, offsets = flatten_bytes(texts)
    text_indices = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
    starts, ends = (
        offsets[text_indices] + runs.flatten().field(name).to_numpy()
        for name in ("start", "end")
    )
    lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
    removed_lengths = np.bincount(text_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    return to_binary_array(
        data[keep_mask], offsets - lengths_to_offsets(removed_lengths)
    ).cast(pa.binary())
