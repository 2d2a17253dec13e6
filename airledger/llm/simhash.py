"""Near-duplicate detection with SimHash (Charikar, 2002) and a hierarchical index in Gray code order.

Distinct fingerprints are sorted by Gray rank and split into equal-sized blocks, regardless of skew. The tree above
the blocks consists of a few small tables traversed with joins; the tree within a block is built by the task that
searches it. See :mod:`airledger.llm.gray_index` for the pruning rules. The search is exact, with no false negatives.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.clusters import (
    LINKS,
    LINKS_AT_ONCE,
    contract_edges,
    label_components,
)
from airledger.llm.corpus import DOC_KEY_COLUMNS, filter_documents_by_keys, key_columns
from airledger.llm.gray_index import find_close_pairs, segment_bits
from airledger.llm.running_totals import with_running_total
from airledger.llm.salting import salted_left_join
from airledger.workspace import Save, materialize, scratch_tables

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_FAN_OUT = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the text's shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *[
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def simhash_components(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    block_size: int = 16_384,
) -> DataFrame:
    """Return each row's ``doc_id``, text hash ``text_key``, ``fingerprint``, ``component_id`` and ``root``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words is one
    shingle. Null or blank text has fingerprint 0, which is matched like any other. Fingerprints within Hamming
    distance ``max_distance`` are linked. ``component_id`` is the minimum id in the connected component, and is null
    only if all its ids are; ``root``, the minimum fingerprint, always identifies the component. Duplicate rows are
    preserved, other columns are ignored, and texts are never truncated.
    """
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "Shingles need at least one word, and max_distance must be between 0 and 63."
        )

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    with scratch_tables(docs.sparkSession, "simhash") as save:
        node = compute_fingerprints(F.col("text").cast("binary"))
        members = save(
            docs.select(
                "doc_id",
                key_columns()["text_key"].alias("text_key"),
                node.alias("node"),
            )
        )
        edges = save(
            hamming_links(
                members.select("node").distinct(), max_distance, block_size, save
            )
        )
        labels = label_components(members, edges, "doc_id", save)
        labelled = salted_left_join(members, labels, "node", ["doc_id", "text_key"])
        result = labelled.withColumnRenamed("node", "fingerprint")
        return materialize(
            result.select("doc_id", "text_key", "fingerprint", "component_id", "root")
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Deduplicate ``docs``, keeping only the lowest-id row, unchanged, of each of the :func:`simhash_components`.

    Null ids sort last. Among rows with the same id and text, an arbitrary one is kept.
    """
    components = simhash_components(docs, **options).withColumn(
        "doc_key", key_columns()["doc_key"]
    )
    representatives = components.groupBy("root").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    return filter_documents_by_keys(docs, representatives.select("first.*"))


def hamming_links(
    nodes: DataFrame, max_distance: int, block_size: int, save: Save
) -> DataFrame:
    """Return edges that connect all distinct long ``node`` values within Hamming distance ``max_distance``."""
    shifts = [
        segment * segment_bits(max_distance) for segment in range(max_distance + 1)
    ]
    rotations = [
        F.struct(
            F.lit(shift).alias("turn"), _rotate(F.col("node"), shift).alias("code")
        )
        for shift in shifts
    ]
    entries = nodes.select(
        F.inline(F.array(*rotations)), F.lit(1).cast("long").alias("one")
    )
    ranked = with_running_total(
        entries.withColumn("rank", _gray_rank(F.col("code"))),
        ["turn", "rank"],
        "one",
        save,
    )
    sorted_codes = F.sort_array(F.collect_list(F.struct("rank", "code")))["code"]
    grouped = ranked.groupBy("turn", F.floor(F.col("before") / block_size).alias("id"))
    blocks = save(
        grouped.agg(*_shared_bits("code", "code"), sorted_codes.alias("codes"))
    )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(_search_blocks(batches, max_distance), LINKS_AT_ONCE)

    pairs = _candidate_block_pairs(blocks.drop("codes"), max_distance).withColumn(
        "other", F.nullif("other", "one")
    )
    for id_col, codes_col in (("one", "own"), ("other", "partner")):
        block_codes = blocks.select(
            "turn", F.col("id").alias(id_col), F.col("codes").alias(codes_col)
        )
        pairs = pairs.join(block_codes, ["turn", id_col], "left")
    return pairs.select("turn", "own", "partner").mapInArrow(find_edges, LINKS)


def _rotate(bits: Column, shift: int) -> Column:
    return F.shiftleft(bits, shift).bitwiseOR(F.shiftrightunsigned(bits, -shift % 64))


def _gray_rank(code: Column) -> Column:
    """Return the rank of ``code`` in reflected Gray code order, by XORing each bit with all higher bits."""
    shifts = F.array(*map(F.lit, (1, 2, 4, 8, 16, 32)))
    return F.aggregate(
        shifts,
        code,
        lambda acc, n: acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, n)),
    )


def _shared_bits(and_col: str, or_col: str) -> list[Column]:
    """Return the bitwise AND and OR of a node's fingerprints. The node's mask is the bits where the two agree."""
    return [F.bit_and(and_col).alias("in_all"), F.bit_or(or_col).alias("in_any")]


def _candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return the block pairs (``one``, ``other``) for each rotation ``turn`` that the index tree cannot prune."""
    levels = [blocks]
    max_id = blocks.agg(F.max("id")).first()[0] or 0
    while max_id >= _FAN_OUT:
        parents = levels[-1].groupBy(
            "turn", F.floor(F.col("id") / _FAN_OUT).alias("id")
        )
        levels = [*levels, parents.agg(*_shared_bits("in_all", "in_any"))]
        max_id = max_id // _FAN_OUT
    zero_cols = {
        name: F.lit(0).cast("long") for name in ("one", "other", "compared", "distance")
    }
    roots = blocks.select("turn").distinct().withColumns(zero_cols)
    return reduce(
        lambda pairs, level: _expand_child_pairs(pairs, level, max_distance),
        reversed(levels),
        roots,
    )


def _expand_child_pairs(
    pairs: DataFrame, level: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs into pairs of their children in ``level``, pruning those that cannot contain a match."""
    mask = F.bitwise_not(F.col("in_all").bitwiseXOR(F.col("in_any")))
    child = F.struct("id", mask.alias("mask"), F.col("in_all").alias("pattern"))
    for parent_col, child_col in (("one", "left"), ("other", "right")):
        children = level.select(
            "turn",
            F.floor(F.col("id") / _FAN_OUT).alias(parent_col),
            child.alias(child_col),
        )
        pairs = pairs.join(children, ["turn", parent_col])
    left, right = F.col("left"), F.col("right")
    shared_mask = left.mask.bitwiseAND(right.mask)
    diff_bits = (
        left.pattern.bitwiseXOR(right.pattern)
        .bitwiseAND(shared_mask)
        .bitwiseAND(F.bitwise_not("compared"))
    )
    distance = F.col("distance") + F.bit_count(diff_bits)
    is_candidate = (distance <= max_distance) & (
        F.shiftrightunsigned(diff_bits, 64 - segment_bits(max_distance)) == 0
    )
    return pairs.filter((left.id <= right.id) & is_candidate).select(
        "turn",
        left.id.alias("one"),
        right.id.alias("other"),
        shared_mask.alias("compared"),
        distance.alias("distance"),
    )


def _search_blocks(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield close fingerprint pairs across two blocks, or within an unpaired block, with the rotation undone."""
    for batch in batches:
        for shift, *block_pair in zip(
            batch["turn"].to_pylist(), batch["own"], batch["partner"]
        ):
            left, right = (
                codes.values.to_numpy().view(np.uint64) if codes.is_valid else None
                for codes in block_pair
            )
            right_shift, left_shift = np.uint64(shift), np.uint64(-shift % 64)
            for endpoints in find_close_pairs(left, right, max_distance):
                yield tuple(
                    (codes >> right_shift | codes << left_shift).view(np.int64)
                    for codes in endpoints
                )
