"""Prefilter a corpus to the candidate spans whose suffixes must be sorted to find all repeats of ``min_bytes``.

Suffixes that share their first ``min_bytes`` have the same *anchor* (minimizer): the minimum hash of the n-grams in
those bytes. Consecutive suffixes usually share an anchor too, and form one *span* of text. A span with a unique anchor
contains no repeats, and among identical spans only the earliest needs sorting. A common phrase is enough to share an
anchor, so the remaining spans are filtered again with anchors of twice the length. There are no false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.arrays import indices
from airledger.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
    rebatch_by_group,
)
from airledger.llm.corpus import DOC_KEY_COLUMNS
from airledger.llm.salting import get_shuffle_partitions
from airledger.llm.sample_sort import pack, unpack
from airledger.llm.suffix_array import MIXERS
from airledger.operators.joins import broadcast_if_small
from airledger.workspace import Save, scratch_tables

_HASH_BATCH_BYTES = 1 << 15
_ANCHORS_PER_BIN = 1 << 17
_POSITION_MASK = np.uint64(2 * _HASH_BATCH_BYTES - 1)

_CHUNKS_SCHEMA = (
    "keys array<struct<doc_key: long, text_key: long>>, size long, stretches binary"
)
_MARK_FIELDS = ["anchor", "start", "suffixes", "load", "parts"]
_MARKS_SCHEMA = "doc_key long, text_key long, marks array<struct<anchor: long, start: int, suffixes: int, load: int, parts: int>>"
_CANDIDATES_SCHEMA = (
    "doc_key long, text_key long, start int, end int, anchor long, bytes binary"
)


def find_candidate_spans(
    texts: DataFrame,
    min_bytes: int,
    bucket_size: int,
    max_bytes_per_anchor: int,
    save: Save,
) -> DataFrame:
    """Return the spans of binary ``texts`` that may contain a repeat, as document key, ``start`` and ``end``.

    Spans with null ``anchor`` and ``bytes`` duplicate an earlier span; the others must be sorted. If an anchor's spans
    exceed ``max_bytes_per_anchor``, they are exploded into single suffixes, each keyed by a hash of its full prefix.
    """
    if not 1 <= min_bytes <= _HASH_BATCH_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {_HASH_BATCH_BYTES}.")
    marks = _find_shared_anchor_spans(texts, min_bytes, bucket_size, save)
    candidates = save(
        _deduplicate_spans(_extract_spans(texts, marks, min_bytes), min_bytes)
    )
    anchor_sizes = (
        candidates.dropna(subset="anchor")
        .groupBy("anchor")
        .agg(F.sum(span_length()).alias("weight"))
    )
    skewed_anchors = save(
        anchor_sizes.filter(F.col("weight") > max_bytes_per_anchor).select("anchor")
    )
    if not (skewed_count := skewed_anchors.count()):
        return candidates
    skewed_anchors = broadcast_if_small(skewed_anchors, skewed_count)
    suffix_spans = _deduplicate_spans(
        _explode_suffixes(
            candidates.join(skewed_anchors, "anchor", "left_semi"), min_bytes
        ),
        min_bytes,
    )
    return save(
        candidates.join(skewed_anchors, "anchor", "left_anti").unionByName(suffix_spans)
    )


def span_length() -> Column:
    """Return the length of a candidate span in bytes."""
    return F.col("end") - F.col("start")


def _find_shared_anchor_spans(
    texts: DataFrame, min_bytes: int, bucket_size: int, save: Save
) -> DataFrame:
    """Return each document's ``marks``: its spans with a non-unique anchor, and that anchor's bucket count (``parts``).

    Each *chunk* of documents shuffles its distinct anchors to hash *bins*, one row per bin, and gets the bucket counts
    back in the same order. Anchors are pre-aggregated, so even a hot anchor reaches its bin only once per chunk.
    """

    def build_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_build_chunk(batch, min_bytes) for batch in batches)

    def aggregate_loads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, spans in zip(batch["chunk"], batch["stretches"]):
                yield _anchor_loads(chunk_id.as_py(), unpack(spans.as_py()), num_bins)

    def count_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_parts(batch, bucket_size)
            for batch, _ in rebatch_by_group(batches, ["bin"])
        )

    def mark_shared_spans(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, spans, bucket_counts in zip(
                batch["keys"], batch["stretches"], batch["parts"]
            ):
                yield _build_marks(
                    keys.values,
                    unpack(spans.as_py()),
                    flatten_bytes(bucket_counts.values)[0].view(np.uint16),
                )

    with scratch_tables(texts.sparkSession, "anchors") as save_temp:
        chunks = save_temp(
            texts.mapInArrow(build_chunks, _CHUNKS_SCHEMA).withColumn(
                "chunk", F.monotonically_increasing_id()
            )
        )
        num_bins = (chunks.agg(F.sum("size")).first()[0] or 0) // _ANCHORS_PER_BIN + 1
        loads = chunks.select("chunk", "stretches").mapInArrow(
            aggregate_loads, "chunk long, bin long, loads binary"
        )
        loads_by_bin = loads.repartition("bin").sortWithinPartitions("bin")
        counts = loads_by_bin.mapInArrow(
            count_buckets, "chunk long, bin long, parts binary"
        ).repartition("chunk")
        counts_by_chunk = counts.groupBy("chunk").agg(
            F.sort_array(F.collect_list(F.struct("bin", "parts"))).alias("bins")
        )
        marks = chunks.join(
            counts_by_chunk.select("chunk", "bins.parts"), "chunk"
        ).mapInArrow(mark_shared_spans, _MARKS_SCHEMA)
        return save(marks).dropDuplicates(DOC_KEY_COLUMNS)


def _build_chunk(texts: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Build one row with the documents' ``keys`` and their spans, sorted by anchor and packed into ``stretches``."""
    doc_indices, anchors, *span_fields = _anchored_spans(
        texts["text"], min_bytes, min_bytes // 3
    )
    anchor_halves = anchors.view(np.uint32).reshape(-1, 2).T
    spans = np.array([*anchor_halves, doc_indices, *span_fields], np.uint32).take(
        np.argsort(anchors), axis=1
    )
    keys = pa.ListArray.from_arrays(
        [0, len(texts)], texts.select(list(DOC_KEY_COLUMNS)).to_struct_array()
    )
    return pa.record_batch(
        {"keys": keys, "size": [len(doc_indices)], "stretches": [pack(spans)]}
    )


def _unpack_anchors(spans: np.ndarray) -> np.ndarray:
    return spans[1].astype(np.uint64) << np.uint64(32) | spans[0]


def _anchor_loads(chunk_id: int, spans: np.ndarray, num_bins: int) -> pa.RecordBatch:
    """Return one row per bin with the chunk's distinct anchors and their total ``loads``, as pairs of 64-bit integers."""
    anchors = _unpack_anchors(spans)
    anchor_starts = np.flatnonzero(run_start_mask(anchors))
    pairs = np.column_stack(
        [
            anchors[anchor_starts],
            np.add.reduceat(spans[-1], anchor_starts, dtype=np.uint64),
        ]
    )
    bin_ids = spans[1, anchor_starts].astype(np.int64) * num_bins >> 32
    bin_starts = np.flatnonzero(run_start_mask(bin_ids))
    loads = to_binary_array(
        pairs.ravel().view(np.uint8), 16 * np.append(bin_starts, len(pairs))
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "chunk": np.full(len(bin_starts), chunk_id),
            "bin": bin_ids[bin_starts],
            "loads": loads,
        }
    )


def _bucket_parts(batch: pa.RecordBatch, bucket_size: int) -> pa.RecordBatch:
    """Compute each anchor's 16-bit bucket count (``parts``), or 0 if it is unique. The batch must hold complete bins."""
    data, offsets = flatten_bytes(batch["loads"])
    anchors, loads = data.view(np.int64).reshape(-1, 2).T
    anchor_ids = np.unique(anchors, return_inverse=True)[1]
    total_loads = np.bincount(anchor_ids, loads)[anchor_ids]
    bucket_counts = (
        np.minimum(np.ceil(total_loads / bucket_size), np.iinfo(np.uint16).max)
        * (total_loads > 1)
    ).astype(np.uint16)
    packed_counts = to_binary_array(
        bucket_counts.view(np.uint8), offsets // 16 * bucket_counts.itemsize
    ).cast(pa.binary())
    return batch.select(["chunk", "bin"]).append_column("parts", packed_counts)


def _build_marks(
    keys: pa.Array, spans: np.ndarray, bucket_counts: np.ndarray
) -> pa.RecordBatch:
    """Group a chunk's spans with a nonzero bucket count by document. Expects one count per distinct anchor."""
    anchors = _unpack_anchors(spans)
    doc_indices = spans[2]
    bucket_counts = bucket_counts[np.cumsum(run_start_mask(anchors)) - 1]
    shared = np.flatnonzero(bucket_counts)
    shared = shared[np.lexsort((spans[3, shared], doc_indices[shared]))]
    span_fields = [
        column[shared].astype(np.int32) for column in (*spans[3:], bucket_counts)
    ]
    marks = pa.StructArray.from_arrays(
        [anchors[shared].view(np.int64), *span_fields], _MARK_FIELDS
    )
    doc_starts = np.flatnonzero(run_start_mask(doc_indices[shared]))
    documents = pa.RecordBatch.from_struct_array(
        keys.take(doc_indices[shared[doc_starts]])
    )
    return documents.append_column(
        "marks", pa.ListArray.from_arrays(np.append(doc_starts, len(shared)), marks)
    )


def _anchored_spans(
    texts: pa.Array, min_bytes: int, max_width: int
) -> list[np.ndarray]:
    """Group consecutive suffixes of at least ``min_bytes`` by anchor; return text index, anchor, start, size and load.

    A span's ``load`` is 1 unless the anchor recurs within it, as in a row of dashes. In that case it is the number of
    ordinary spans its length would cover, and at least 2, since the span may match itself.
    """
    data, offsets = flatten_bytes(texts)
    # Spans also end at text boundaries and where the suffixes become shorter than min_bytes.
    limits = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.column_stack([offsets[:-1], limits]).ravel()
    span_batches = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool))]
    for batch_start in range(0, len(data) - min_bytes + 1, _HASH_BATCH_BYTES):
        hashes, min_hashes = _rolling_min_hashes(
            data[batch_start : batch_start + _HASH_BATCH_BYTES + min_bytes - 1],
            min_bytes,
            max_width,
        )
        is_boundary = np.zeros(len(min_hashes), bool)
        is_boundary[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [batch_start, batch_start + len(min_hashes)]
                    )
                )
            ]
            - batch_start
        ] = True
        run_starts = np.flatnonzero(run_start_mask(min_hashes) | is_boundary)
        anchors = hashes[min_hashes[run_starts] & _POSITION_MASK]
        changes = np.flatnonzero(run_start_mask(anchors) | is_boundary[run_starts])
        span_batches.append(
            (
                batch_start + run_starts[changes],
                anchors[changes],
                np.diff(changes, append=len(run_starts)) > 1,
            )
        )
    starts, anchors, anchor_recurs = map(np.concatenate, zip(*span_batches))
    sizes = np.diff(starts, append=len(data) - min_bytes + 1)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_valid = starts < limits[text_indices]
    span_fields = (
        starts - offsets[text_indices],
        sizes,
        np.where(anchor_recurs, 2 + sizes // min_bytes, 1),
    )
    return [column[is_valid] for column in (text_indices, anchors, *span_fields)]


def _rolling_min_hashes(
    data: np.ndarray, min_bytes: int, max_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of about ``max_width`` bytes, and their minimum in each ``min_bytes`` window.

    Each minimum stores its position in the low bits, which also breaks ties in favour of the leftmost.
    """
    width = 8 if min_bytes >= 24 else 1
    hashes = (
        np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1) * MIXERS[0]
    )
    while 2 * width <= max_width:
        hashes ^= hashes >> np.uint64(32)
        hashes = hashes[:-width] * MIXERS[0] + hashes[width:] * MIXERS[1]
        width = 2 * width
    min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    target_size = min_bytes - width + 1
    while window_size < target_size:
        step = min(window_size, target_size - window_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        window_size = window_size + step
    return hashes, min_hashes


def _extract_spans(texts: DataFrame, marks: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per marked span, with its ``bytes`` extracted from the text."""

    def with_bytes(mark: Column) -> Column:
        return mark.withField(
            "bytes", F.substring("text", mark.start + 1, mark.suffixes + min_bytes - 1)
        )

    return texts.join(marks, list(DOC_KEY_COLUMNS)).select(
        *DOC_KEY_COLUMNS, F.inline(F.transform("marks", with_bytes))
    )


def _explode_suffixes(spans: DataFrame, min_bytes: int) -> DataFrame:
    """Explode spans into one span per suffix. Any of the new anchors may be skewed, so all of them are salted."""
    prefix = F.substring("bytes", F.col("step") + 1, min_bytes)
    return spans.withColumn(
        "step", F.explode(indices(span_length() - min_bytes + 1))
    ).select(
        *DOC_KEY_COLUMNS,
        (F.col("start") + F.col("step")).alias("start"),
        F.xxhash64(prefix).alias("anchor"),
        F.lit(1).alias("load"),
        F.lit(get_shuffle_partitions(spans)).alias("parts"),
        prefix.alias("bytes"),
    )


def _deduplicate_spans(spans: DataFrame, min_bytes: int) -> DataFrame:
    """Salt each anchor's spans across ``parts`` buckets, then deduplicate and filter within each bucket."""

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in rebatch_by_group(batches, ["bucket"]):
            yield from _filter_buckets(batch, min_bytes)

    bucket = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS, "start"), F.col("parts"))
    ).alias("bucket")
    bucketed = spans.select(
        bucket,
        (F.col("parts") > 1).alias("is_part"),
        "anchor",
        "load",
        *DOC_KEY_COLUMNS,
        "start",
        "bytes",
    )
    return (
        bucketed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(filter_partition, _CANDIDATES_SCHEMA)
    )


def _filter_buckets(spans: pa.RecordBatch, min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicates of each distinct span, then its first occurrence trimmed to the part that may have a match.

    The first occurrence is dropped if it contains its anchor once and all other spans with that anchor duplicate it.
    """
    content_ids = spans["bytes"].dictionary_encode().indices.to_numpy()
    position = [spans[name].to_numpy() for name in (*DOC_KEY_COLUMNS, "start")]
    order = np.lexsort([*position[::-1], content_ids])
    earliest = order[run_start_mask(content_ids[order])]
    duplicates = np.flatnonzero(
        np.any([column != column[earliest[content_ids]] for column in position], axis=0)
    )

    content_changes = np.flatnonzero(
        run_start_mask(content_ids) & ~run_start_mask(spans["bucket"].to_numpy())
    )
    is_always_candidate = (spans["load"].to_numpy() > 1) | spans["is_part"].to_numpy(
        zero_copy_only=False
    )
    candidates = earliest[
        np.unique(
            content_ids[
                np.concatenate(
                    [
                        content_changes,
                        content_changes - 1,
                        np.flatnonzero(is_always_candidate),
                    ]
                )
            ]
        )
    ]

    ends = position[-1] + np.diff(flatten_bytes(spans["bytes"])[1]).astype(np.int32)
    duplicate_spans = {
        name: spans[name].take(duplicates) for name in (*DOC_KEY_COLUMNS, "start")
    } | {"end": ends[duplicates]}
    yield pa.record_batch(
        duplicate_spans
        | {
            name: pa.nulls(len(duplicates), spans[name].type)
            for name in ("anchor", "bytes")
        }
    )
    yield _trim_candidates(spans.take(candidates), min_bytes)


def _trim_candidates(candidates: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Trim each span to the range of suffixes whose longer anchor recurs in the bucket, dropping spans with none.

    Equal prefixes share the longer anchor too. A salted bucket lacks some of its anchor's spans, so it is not trimmed.
    """
    row_indices, anchors, starts, sizes, loads = _anchored_spans(
        candidates["bytes"], min_bytes, 2 * min_bytes // 3
    )
    anchor_ids = np.unique(
        anchors.view(np.int64) ^ candidates["bucket"].to_numpy()[row_indices],
        return_inverse=True,
    )[1]
    is_salted = candidates["is_part"].to_numpy(zero_copy_only=False)[row_indices]
    shared = np.flatnonzero(
        (np.bincount(anchor_ids, loads)[anchor_ids] > 1) | is_salted
    )

    group_starts = np.flatnonzero(run_start_mask(row_indices[shared]))
    ends = np.maximum.reduceat((starts + sizes)[shared], group_starts) + min_bytes - 1
    matched, starts = (
        candidates.take(row_indices[shared[group_starts]]),
        starts[shared[group_starts]],
    )
    trimmed = [
        text[start:end]
        for text, start, end in zip(matched["bytes"].to_pylist(), starts, ends)
    ]
    base_offsets = matched["start"].to_numpy()
    return pa.record_batch(
        {key: matched[key] for key in DOC_KEY_COLUMNS}
        | {
            "start": (base_offsets + starts).astype(np.int32),
            "end": (base_offsets + ends).astype(np.int32),
            "anchor": matched["anchor"],
            "bytes": pa.array(trimmed, matched["bytes"].type),
        }
    )
