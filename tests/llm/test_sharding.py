"""Tests for k-d tree sharding: balance, locality, duplicate handling, slot assignment and output files."""

import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from airledger.llm import queries
from airledger.llm.sharding import plan_shards, write_shards
from tests.llm.corpora import (
    documents,
    in_order,
    collect_sorted_rows,
    add_conflicting_columns,
)

METADATA_SCHEMA = "lang string, source string, n_chars long"


def get_validated_shard_sizes(plan):
    """Return each shard's size in bytes, asserting that its slots are consecutive from 0 in ``doc_id`` order."""
    sizes_by_shard = defaultdict(list)
    for row in sorted(plan, key=lambda row: (row.doc_id is None, row.doc_id, row.slot)):
        assert row.slot == len(sizes_by_shard[row.shard])
        sizes_by_shard[row.shard].append(row.size)
    return {shard: sum(sizes) for shard, sizes in sizes_by_shard.items()}


def test_partitions_grid_into_quadrants(spark):
    rows = [(8 * x + y, f"{x}{y}..", x, 1000.0 * y) for x in range(8) for y in range(8)]
    plan = plan_shards(
        documents(spark, rows, "x int, y double"),
        target_bytes=16 * 20,
        dimensions=["x", "y"],
    )
    assert collect_sorted_rows(plan, "doc_id", "shard") == [
        (8 * x + y, 2 * (x // 4) + y // 4) for x in range(8) for y in range(8)
    ]


def test_splits_large_duplicate_groups_and_colocates_small_ones(spark):
    rng = random.Random(1)
    skewed_rows = [(doc_id, "the same text", "en", "hot", 13) for doc_id in range(1500)]
    duplicate_pairs = [
        (2000 + i, f"text {i // 2}", "en", rng.choice("abc"), i) for i in range(3000)
    ]
    plan = plan_shards(
        documents(spark, skewed_rows + duplicate_pairs, METADATA_SCHEMA), shards=7
    ).collect()
    sizes = get_validated_shard_sizes(plan)
    assert sorted(sizes) == list(range(7)) and max(sizes.values()) < 1.05 * min(
        sizes.values()
    )
    shard_by_doc = {row.doc_id: row.shard for row in plan}
    assert all(
        shard_by_doc[doc_id] == shard_by_doc[doc_id + 1]
        for doc_id in range(2000, 5000, 2)
    )


def test_edge_case_rows_are_planned_and_written_exactly_once(spark, tmp_path):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (4, "x" * 2_000_000, "de", "b", 2_000_000),
    ]
    rows += [
        (3, "é", "en", "a", 1),
        (3, "é", "en", "a", 1),
        (None, "nameless", "fr", None, 8),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows, METADATA_SCHEMA), "shard", "slot"
    )
    plan = plan_shards(docs, shards=3)
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = in_order(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded
    )
    assert collect_sorted_rows(plan, "doc_id", "size", "text_crc32") == expected
    write_shards(docs, plan, str(tmp_path / "shards"))
    for shard in get_validated_shard_sizes(plan.collect()):
        (shard_file,) = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        planned_ids = [
            doc_id
            for doc_shard, _, doc_id in collect_sorted_rows(
                plan, "shard", "slot", "doc_id"
            )
            if doc_shard == shard
        ]
        assert pq.ParquetFile(shard_file).read()["doc_id"].to_pylist() == planned_ids


def test_empty_input_returns_empty_plan(spark):
    assert plan_shards(documents(spark, [], METADATA_SCHEMA), shards=2).collect() == []


def test_partitions_sample_data_into_40_balanced_shards(spark, recorded):
    plan = queries.build_shard_plan(spark, recorded).collect()
    sizes = get_validated_shard_sizes(plan)
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sum(sizes.values()) / 40) <= max(row.size for row in plan)
        for size in sizes.values()
    )
    assert Counter((row.law, row.grown_shard) for row in plan) == {
        ("bytes", None): 1000
    }
