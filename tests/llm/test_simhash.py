"""Tests for SimHash fingerprinting and indexing against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from airledger.llm import clusters, queries
from airledger.llm.clusters import label_components
from airledger.llm.corpus import read_table
from airledger.llm.gray_index import find_close_pairs
from airledger.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    simhash_components,
)
from airledger.workspace import scratch_tables
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    compute_component_ids,
    prose,
    table,
    collect_sorted_rows,
    add_conflicting_columns,
)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def generate_random_walk_fingerprints(rng, count):
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_local_index_finds_all_close_pairs_with_same_prefix():
    hashes = generate_random_walk_fingerprints(random.Random(1), 700)
    hash_list = hashes.tolist()
    expected = {
        (a, b)
        for a in hash_list
        for b in hash_list
        if a < b and (a ^ b).bit_count() <= 2 and a >> 43 == b >> 43
    }
    searches = [
        (hashes[::7], None),
        (np.delete(hashes, np.s_[::7]), None),
        (hashes[::7], np.delete(hashes, np.s_[::7])),
    ]
    actual = [
        pair
        for inputs in searches
        for endpoints in find_close_pairs(*inputs, 2)
        for pair in np.sort(endpoints, axis=0).T.tolist()
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize(
    ("max_distance", "block_size", "links_at_once"), [(2, 5, 60), (3, 1000, 10_000)]
)
def test_components_match_brute_force_across_blocks_and_tasks(
    spark, monkeypatch, max_distance, block_size, links_at_once
):
    monkeypatch.setattr(clusters, "LINKS_AT_ONCE", links_at_once)
    hashes = generate_random_walk_fingerprints(random.Random(max_distance), 400)
    nodes = hashes.view(np.int64).tolist()
    hash_list = hashes.tolist()
    ids = random.Random(0).sample(range(10_000), len(nodes))
    nodes_df = table(spark, list(zip(nodes, ids)), "node long, doc_id long")
    with scratch_tables(spark, "test") as save:
        links_df = save(
            hamming_links(nodes_df.select("node"), max_distance, block_size, save)
        )
        actual = collect_sorted_rows(
            label_components(nodes_df, links_df, "doc_id", save), "node", "component_id"
        )
    expected = compute_component_ids(
        ids, lambda i, j: (hash_list[i] ^ hash_list[j]).bit_count() <= max_distance
    )
    assert actual == sorted(zip(nodes, expected))


@pytest.fixture(scope="module")
def odd_rows():
    long_text = prose(random.Random(2), 100_000)
    duplicates = [
        (5, "Two  WORDS"),
        (5, "Two  WORDS"),
        (6, "two\x0bwords"),
        (None, "two words"),
    ]
    return [
        (1, None),
        (2, " \n"),
        *duplicates,
        (7, long_text),
        (8, f"{long_text} more"),
        (9, "É"),
        (None, "é"),
        (None, "alone"),
    ]


def test_handles_edge_case_rows(spark, odd_rows):
    result = simhash_components(
        add_conflicting_columns(documents(spark, odd_rows), "fingerprint")
    ).collect()
    actual = sorted(
        (row.fingerprint % 2**64, row.doc_id or 0, row.component_id or 0)
        for row in result
    )
    components = [1, 1, 5, 5, 5, 5, 7, 7, 9, 0, 0]
    assert actual == sorted(
        (plain_fingerprint(row[1]), row[0] or 0, component_id)
        for row, component_id in zip(odd_rows, components)
    )


def test_keeps_one_row_per_component(spark, odd_rows):
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, odd_rows))
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        odd_rows[i] for i in (0, 2, 6, 8, 10, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_data(spark, recorded):
    ids, texts = zip(
        *collect_sorted_rows(read_table(spark, recorded, "documents"), "doc_id", "text")
    )
    fingerprints = list(map(plain_fingerprint, texts))
    components = compute_component_ids(
        ids, lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2
    )
    actual = collect_sorted_rows(
        queries.simhash_duplicates(spark, recorded),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == list(
        zip(ids, [f"{fingerprint:016x}" for fingerprint in fingerprints], components)
    )
