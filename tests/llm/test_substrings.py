"""Tests for suffix sorting against an in-memory sort, and substring deduplication against a set-based reference."""

import hashlib
import random
import subprocess
import sys
from contextlib import nullcontext
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark import cloudpickle
from pyspark.sql import functions as F

from airledger.llm import queries, suffix_array
from airledger.llm.corpus import keyed_texts, read_table
from airledger.llm.sample_sort import SampleSort, unpack_entries, pack, unpack
from airledger.llm.stretches import find_candidate_spans
from airledger.llm.substrings import PartitionSizes, remove_repeated_substrings
from airledger.llm.suffix_array import (
    SuffixOrder,
    TupleOrder,
    _suffix_entries_with_digests,
    rank_suffixes,
)
from airledger.workspace import scratch_tables
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    table,
    collect_sorted_rows,
    add_conflicting_columns,
)


def reference_substring_dedup(rows, min_bytes):
    seen = set()
    for doc_id, text in sorted(rows):
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removed_mask[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        spans = (
            np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, np.frombuffer(data, np.uint8)[~removed_mask].tobytes(), list(
            map(tuple, spans)
        )


@pytest.mark.parametrize("range_entries", [16, 10_000])
def test_suffix_ranks_match_in_memory_sort(spark, range_entries):
    rng, depth = random.Random(range_entries), 71
    texts = {}
    for block in range(400):
        alphabet = [
            symbol * rng.choice([1, 10**9]) for symbol in range(1, rng.randint(2, 4))
        ]
        texts[block % 50, block] = rng.choices(alphabet, k=rng.randint(1, depth - 1))
    rows = [
        (*key, pack(np.pad([text, [1] * len(text)], ((0, 0), (0, depth)))))
        for key, text in texts.items()
    ]
    with scratch_tables(spark, "test") as save:
        blocks = table(spark, rows, "volume long, block long, text binary")
        ranked = rank_suffixes(
            blocks, depth, SampleSort(400 * depth, range_entries), save
        ).collect()
    suffixes = sorted(
        ((volume, texts[volume, block][offset:]), (volume, rank))
        for volume, block, ranks in ranked
        for offset, rank in enumerate(unpack(ranks)[0].tolist())
    )
    assert len(suffixes) == sum(map(len, texts.values()))
    assert all(
        suffix == next_suffix or rank < next_rank
        for (suffix, rank), (next_suffix, next_rank) in pairwise(suffixes)
    )


def test_joins_ranks_to_text_without_sort_merge_join(
    spark, spark_options, monkeypatch, capsys
):
    spark_options({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    text = pack(np.array([np.arange(1, 41), np.arange(40) <= 20]))
    with scratch_tables(spark, "test") as save:

        def explain_and_save(df):
            df.explain()
            return save(df)

        monkeypatch.setattr(
            suffix_array, "scratch_tables", lambda *_: nullcontext(explain_and_save)
        )
        blocks = table(
            spark,
            [(0, 0, text), (0, 1, text), (1, 2, text)],
            "volume long, block long, text binary",
        )
        (actual,) = suffix_array.find_repeated_suffixes(
            blocks, 20, SampleSort(120, 1_000), explain_and_save
        ).collect()
    assert (actual.block, sorted(unpack_entries(actual.repeats)[0][0])) == (
        1,
        list(range(21)),
    )
    plans = capsys.readouterr().out
    assert "Exchange" in plans and "SortMergeJoin" not in plans


@settings(max_examples=100)
@given(arrays(np.uint32, st.tuples(st.integers(1, 4), st.integers(0, 30))))
def test_pack_unpack_round_trip(values):
    assert np.array_equal(unpack(pack(values)), values)


def test_task_code_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['airledger'] = None; pickle.load(sys.stdin.buffer)"
    payload = cloudpickle.dumps((_suffix_entries_with_digests, SuffixOrder()))
    subprocess.run([sys.executable, "-c", script], input=payload, check=True)


def test_range_partition_sizes_are_bounded_under_key_skew(spark):
    keys = np.random.default_rng(0).integers(10**6, size=(20, 1_000))
    keys[:, :700] = 500_000
    rows = [
        (0, block, pack(np.array([np.arange(len(block_keys)), block_keys])))
        for block, block_keys in enumerate(keys)
    ]

    def get_entries(block, selector):
        entries = unpack(block["text"])
        return entries[:, selector(entries[0])]

    with scratch_tables(spark, "test") as save:
        blocks = table(spark, rows, "volume long, block long, text binary")
        groups = SampleSort(keys.size, 500).ranges(
            blocks, get_entries, TupleOrder(1), save
        )
        sizes = [
            unpack_entries(row[-1])[1].sum()
            for row in groups.agg(F.collect_list("entries")).collect()
        ]
    assert sum(sizes) == keys.size and max(sizes) < 1_000


@pytest.mark.parametrize(
    ("min_bytes", "sizes"),
    [
        (100, PartitionSizes()),
        (
            100,
            PartitionSizes(bucket_stretches=3, block_bytes=5_000, range_suffixes=200),
        ),
        (
            30,
            PartitionSizes(
                bucket_stretches=3,
                block_bytes=3_000,
                range_suffixes=100,
                volume_bytes=20_000,
            ),
        ),
        (
            7,
            PartitionSizes(bucket_stretches=20, block_bytes=10_000, range_suffixes=300),
        ),
        (1, PartitionSizes(bucket_stretches=20, block_bytes=1_000, range_suffixes=100)),
    ],
)
def test_removes_duplicate_substrings_regardless_of_partitioning(
    spark, min_bytes, sizes
):
    rng = random.Random(min_bytes)
    shared_texts = [prose(rng, 60), prose(rng, 40, "ru"), "ab" * 150, "x" * 250]

    def generate_overlapping_text():
        passage_starts = [
            (passage, rng.randrange(len(passage)))
            for passage in rng.choices(shared_texts, k=rng.randint(0, 4))
        ]
        return "".join(
            passage[start : start + rng.randint(1, 250)] + prose(rng, rng.randint(0, 3))
            for passage, start in passage_starts
        )

    rows = [
        (doc_id, generate_overlapping_text())
        for doc_id in rng.sample(range(-500, 500), 200)
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), min_bytes=min_bytes, sizes=sizes
    )
    assert collect_sorted_rows(result, "doc_id", "kept", "removed") == list(
        reference_substring_dedup(rows, min_bytes)
    )


def test_splits_anchor_exceeding_volume_size_into_single_suffixes(spark):
    texts = keyed_texts(documents(spark, [(1, "ab" * 2_000)])).withColumn(
        "text", F.col("text").cast("binary")
    )
    with scratch_tables(spark, "test") as save:
        candidates = collect_sorted_rows(
            find_candidate_spans(texts, 100, 4_000, 2_000, save),
            "start",
            "end",
            "bytes",
        )
    assert [row[:2] for row in candidates] == [
        (start, start + 100) for start in range(3_901)
    ]
    assert (
        candidates[0][2] == b"ab" * 50
        and sum(len(row[2] or b"") for row in candidates) < 2_000
    )


def test_candidate_spans_exclude_texts_sharing_only_short_phrase(spark):
    rng = random.Random(5)
    phrase = rng.randbytes(25).hex()
    passage = rng.randbytes(50).hex()
    shared_texts = [phrase] * 40 + [passage] * 10
    rows = [
        (doc_id, f"{rng.randbytes(100).hex()}{text}{rng.randbytes(100).hex()}")
        for doc_id, text in enumerate(shared_texts)
    ]
    rows += [rows[0], rows[-1], (50, None), (None, "")]
    texts = keyed_texts(documents(spark, rows)).withColumn(
        "text", F.col("text").cast("binary")
    )
    with scratch_tables(spark, "test") as save:
        candidates = collect_sorted_rows(
            find_candidate_spans(texts, 100, 4_000, 10**6, save).dropna(),
            "doc_key",
            "start",
            "end",
            "bytes",
        )
    assert [row[0] for row in candidates if row[0] < 40] == []
    assert [
        doc_key for doc_key, start, end, _ in candidates if start <= 200 and end >= 300
    ] == list(range(40, 50))
    assert all(
        data == rows[doc_key][1].encode()[start:end]
        for doc_key, start, end, data in candidates
    )


def test_handles_edge_case_rows(spark):
    min_length_text = prose(random.Random(1), 50)[:100]
    long_text = prose(random.Random(2), 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, min_length_text),
        (3, min_length_text),
        (4, min_length_text[:99]),
        (5, min_length_text[99:]),
    ]
    rows += [
        (6, f"{long_text}|{long_text}"),
        (7, "z" * 2_000_000),
        (None, f"<{min_length_text}>"),
    ]
    result = remove_repeated_substrings(
        add_conflicting_columns(documents(spark, rows), "n_bytes")
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_bytes",
        "removed",
        "n_removed",
        "kept",
    ]
    assert collect_sorted_rows(result, "doc_id", "n_bytes", "n_removed", "kept") == [
        (1, 0, 0, b""),
        (2, 0, 0, b""),
        (3, 100, 0, min_length_text.encode()),
        (3, 100, 0, min_length_text.encode()),
        (4, 99, 0, min_length_text[:99].encode()),
        (5, 1, 0, min_length_text[99:].encode()),
        (6, 2 * len(long_text) + 1, len(long_text), f"{long_text}|".encode()),
        (7, 2_000_000, 1_999_999, b"z"),
        (None, 102, 100, b"<>"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_matches_reference_on_sample_data(spark, recorded):
    rows = collect_sorted_rows(
        read_table(spark, recorded, "documents"), "doc_id", "text"
    )
    deduplicated = reference_substring_dedup(rows, 100)
    expected = [
        (doc_id, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, kept_bytes, spans in deduplicated
    ]
    assert (
        collect_sorted_rows(
            queries.substring_removal(spark, recorded),
            "doc_id",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )
