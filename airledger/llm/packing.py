"""Pack documents into token sequences in id order, minimizing padding and split penalties.

Cut points are optimized jointly with dynamic programming, which trades off padding against a penalty for splitting
a document and a larger penalty for splitting a sentence. The corpus is first divided into segments of equal byte
size that tasks pack independently, so the result does not depend on the input partitioning.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    to_binary_array,
    flatten_bytes,
    run_start_mask,
    rebatch_by_group,
)
from airledger.llm.corpus import DOC_KEY_COLUMNS, key_columns, text_or_empty
from airledger.llm.encoding import WordEncoder, require_byte_level
from airledger.llm.running_totals import with_running_total
from airledger.workspace import scratch_tables

MAX_SEGMENTS = 500_000

_SENTENCE_MARKS = np.isin(np.arange(256), list(b".!?"))
_BYTES_PER_PACKING_GROUP = 4 << 20
_SEQUENCE_BITS = 32
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class PackingRules:
    """The sequence length, end-of-document token id and split penalties (measured in padding tokens)."""

    sequence_tokens: int = 1024
    end_id: int = 0
    document_penalty: int = 16
    sentence_penalty: int = 64


def choose_cuts(
    boundaries: Iterable[tuple[int, int]], max_length: int, default_penalty: int
) -> list[int]:
    """Return the minimum-cost cut points from 0 to the last boundary, at most ``max_length`` apart.

    ``boundaries`` holds ``(position, penalty)`` pairs in ascending position order. A cut between boundaries costs
    ``default_penalty``, which must be at least as large as any boundary penalty.

    A sequence costs its padding plus the penalty at its end. The token count is fixed, so total padding equals
    ``max_length`` per sequence minus a constant. The best start for a sequence is therefore the cheapest cut within
    range, which a monotonic queue provides in constant time. A cut between boundaries is only worthwhile after a
    full sequence, so it is enqueued only when its start goes out of range.
    """
    # Each entry is (cost, position, previous cut). Cost and position both increase along the queue.
    candidates = deque([(0, 0, None)])

    def enqueue_cut(prev_cut: tuple, position: int, penalty: int) -> None:
        cost = prev_cut[0] + max_length + penalty
        while candidates and candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, position, prev_cut))

    for position, penalty in boundaries:
        while (max_end := candidates[0][1] + max_length) < position:
            enqueue_cut(candidates.popleft(), max_end, default_penalty)
        enqueue_cut(candidates[0], position, penalty)
    cuts, cut = [], candidates[-1]
    while cut:
        _, position, cut = cut
        cuts.append(position)
    return cuts[::-1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    rules: PackingRules = PackingRules(),
    *,
    segment_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece to a sequence.

    ``tokenizer_path`` must point to a byte-level ``tokenizer.json``. Each document is encoded as its token ids plus
    the end-of-document token, ``doc_tokens`` in total. A piece holds ``length`` tokens beginning at ``start``,
    stored as little-endian 32-bit ``ids``, and is placed at ``offset`` in sequence ``sequence_id``.
    Sequence ids increase in document order, with a gap after each segment. A sentence ends at a newline, or at
    ``.``, ``!`` or ``?`` followed by a space.

    Every token is in exactly one piece, regardless of text length. Null or empty text yields only the end-of-document
    token. Duplicate rows are all packed consecutively, and null document ids sort last. Other columns are ignored.
    """
    if (
        rules.sequence_tokens < 1
        or min(rules.document_penalty, rules.sentence_penalty) < 0
    ):
        raise ValueError(
            "A sequence needs room for a token, and penalties cannot be negative."
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    require_byte_level(tokenizer_json)
    keyed_df = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        key_columns()
    )
    start_keys = _segment_starts(keyed_df, segment_bytes)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    @F.arrow_udf("int")
    def assign_segment(doc_keys: pa.Array, text_keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                start_keys[1:], _to_sortable_bytes(doc_keys, text_keys), side="right"
            ),
            pa.int32(),
        )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = WordEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        next_sequence_id = 0
        for batch, group_bounds in rebatch_by_group(
            _assign_packing_groups(batches), ["segment", "program"]
        ):
            for start, end in pairwise(group_bounds):
                next_sequence_id = max(
                    next_sequence_id, batch["segment"][start].as_py() << _SEQUENCE_BITS
                )
                pieces = _pack_in_order(
                    batch.slice(start, end - start), encoder, rules, next_sequence_id
                )
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    partitioned_df = keyed_df.withColumn(
        "segment", assign_segment(*DOC_KEY_COLUMNS)
    ).repartitionById(max(len(start_keys), 1), "segment")
    return (
        partitioned_df.sortWithinPartitions("segment", *DOC_KEY_COLUMNS)
        .drop(*DOC_KEY_COLUMNS)
        .mapInArrow(pack_partition, _PIECES_SCHEMA)
    )


def assemble_sequences(
    pieces_df: DataFrame, rules: PackingRules = PackingRules(), pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens`` and ``input_ids``, right-padded with ``pad_id``."""

    @F.arrow_udf("array<int>")
    def pad_sequences(sequences: pa.Array) -> pa.Array:
        input_ids = np.full((len(sequences), rules.sequence_tokens), pad_id, np.int32)
        for row, parts in zip(input_ids, sequences):
            token_ids = np.frombuffer(b"".join(parts.as_py()), "<u4")
            row[: len(token_ids)] = token_ids
        return pa.ListArray.from_arrays(
            np.arange(len(input_ids) + 1) * rules.sequence_tokens, input_ids.ravel()
        )

    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    return sequences_df.select(
        "sequence_id", "n_tokens", pad_sequences("parts").alias("input_ids")
    )


def _segment_starts(keyed_df: DataFrame, segment_bytes: int) -> np.ndarray:
    """Return the first key of each segment. Segments exceed ``segment_bytes`` if needed to respect ``MAX_SEGMENTS``."""
    with scratch_tables(keyed_df.sparkSession, "packing") as save:
        sizes_df = save(
            keyed_df.groupBy(*DOC_KEY_COLUMNS).agg(
                F.sum(F.octet_length("text") + 1).alias("size")
            )
        )
        cumulative_df = with_running_total(sizes_df, DOC_KEY_COLUMNS, "size", save)
        target_bytes = max(
            segment_bytes,
            (sizes_df.agg(F.sum("size")).first()[0] or 0) // MAX_SEGMENTS + 1,
        )
        is_segment_start = F.pmod(-F.col("before"), F.lit(target_bytes)) < F.col("size")
        return np.sort(
            _to_sortable_bytes(
                *cumulative_df.filter(is_segment_start)
                .select(*DOC_KEY_COLUMNS)
                .toArrow()
                .columns
            )
        )


def _to_sortable_bytes(*keys: pa.Array) -> np.ndarray:
    """Encode composite int64 keys as byte strings that preserve their sort order."""
    unsigned = np.column_stack([key.to_numpy() for key in keys]).view(
        np.uint64
    ) ^ np.uint64(1 << 63)
    return unsigned.astype(">u8").view(f"S{8 * len(keys)}").ravel()


def _assign_packing_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each segment into packing groups of a few megabytes, adding the group id as the ``program`` column."""
    current_segment, byte_offset = None, 0
    for batch in batches:
        group_ids = []
        for segment, size in zip(
            batch["segment"].to_pylist(),
            np.diff(flatten_bytes(batch["text"])[1]).tolist(),
        ):
            if segment != current_segment:
                current_segment, byte_offset = segment, 0
            group_ids.append(byte_offset // _BYTES_PER_PACKING_GROUP)
            byte_offset += size + 1
        yield batch.append_column("program", pa.array(group_ids, pa.int64()))


def _pack_in_order(
    docs: pa.RecordBatch,
    encoder: WordEncoder,
    rules: PackingRules,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Pack consecutive documents into sequences numbered from ``first_sequence_id`` and return the pieces."""
    data, offsets = flatten_bytes(docs["text"])
    tokens = encoder.encode(data, offsets)
    text_bounds = np.searchsorted(tokens.bounds, offsets)
    token_ids = np.insert(tokens.ids, text_bounds[1:], rules.end_id).astype(
        "<u4", copy=False
    )
    doc_bounds = text_bounds + np.arange(len(offsets))

    sentence_ends = np.searchsorted(tokens.bounds, _sentence_ends(data))
    next_doc_idx = np.searchsorted(text_bounds, sentence_ends)
    interior_ends = (sentence_ends + next_doc_idx - 1)[
        sentence_ends < text_bounds[next_doc_idx]
    ]
    positions = np.sort(
        np.concatenate([doc_bounds[1:], interior_ends[run_start_mask(interior_ends)]])
    )
    penalties = np.where(np.isin(positions, doc_bounds), 0, rules.document_penalty)
    mid_sentence_penalty = rules.document_penalty + rules.sentence_penalty
    cuts = np.array(
        choose_cuts(
            zip(positions.tolist(), penalties.tolist()),
            rules.sequence_tokens,
            mid_sentence_penalty,
        )
    )

    piece_bounds = np.union1d(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, starts, side="right") - 1
        for bounds in (doc_bounds, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx).cast(pa.int64()),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "ids": to_binary_array(
                token_ids.view(np.uint8), piece_bounds * token_ids.itemsize
            ).cast(pa.binary()),
        }
    )


def _sentence_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offset after each newline and each sentence-ending punctuation mark followed by a space."""
    before_spaces = np.flatnonzero(data[1:] == ord(" "))
    return (
        np.sort(
            np.concatenate(
                [
                    before_spaces[_SENTENCE_MARKS[data[before_spaces]]],
                    np.flatnonzero(data == ord("\n")),
                ]
            )
        )
        + 1
    )
