"""Tests for benchmark decontamination against brute-force and SQL reference implementations."""

import math
import random

import pytest

from airledger.llm import decontamination, queries
from airledger.llm.decontamination import (
    ContaminationRules,
    drop_contaminated,
    find_contamination,
)
from airledger.operators import joins
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    table,
    collect_sorted_rows,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"

# Synthetic 14-word benchmark item.
BENCHMARK_TEXT = (
    "which of the seven old rivers flows north into the cold grey sea today"
)


def get_hit_count_and_items(text, items, rules):
    words = text.split()
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = item_text.split()
        window_size = min(len(item_words), rules.window_words)
        shingle_size = min(window_size, rules.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for doc_start in range(len(words) - window_size + 1):
                n_matches = sum(
                    words[doc_start + i :][:shingle_size]
                    == item_words[item_start + i :][:shingle_size]
                    for i in offsets
                )
                if n_matches >= math.ceil(len(offsets) * rules.min_containment):
                    hit_positions.update(range(doc_start, doc_start + window_size))
                    matched_ids.add(item_id)
    return len(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize(
    ("min_containment", "max_broadcast"), [(1.0, 0), (0.5, joins.MAX_BROADCAST_ROWS)]
)
def test_find_contamination_matches_brute_force(
    spark, monkeypatch, min_containment, max_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast)
    monkeypatch.setattr(decontamination, "_FILTER_CELL_BITS", 1)
    rng = random.Random(4)
    rules = ContaminationRules(
        window_words=7, shingle_words=4, min_containment=min_containment
    )
    items = [
        (item_id, " ".join(rng.choices("abc", k=size)))
        for item_id, size in enumerate([0, 3, 5, 6, 7, 12, 20, 20])
    ]
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 70))))
        for doc_id in range(60)
    ]
    result = find_contamination(
        documents(spark, rows), table(spark, items, ITEMS_SCHEMA), rules
    )
    expected = [
        (doc_id, *get_hit_count_and_items(text, items, rules)) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result, "doc_id", "n_hit", "items") == expected


def test_handles_edge_case_rows(spark):
    items = [
        (10, BENCHMARK_TEXT),
        (10, BENCHMARK_TEXT),
        (9, BENCHMARK_TEXT),
        (None, "Émile Zola"),
        (11, None),
        (12, "?!"),
    ]
    unnormalized_text = BENCHMARK_TEXT.upper().replace(" ", ",\x00_\x7f")
    first_13_words = BENCHMARK_TEXT.removesuffix(" today")
    rows = [
        (1, None),
        (2, ""),
        (3, unnormalized_text),
        (3, unnormalized_text),
        (4, "filler " * 247 + first_13_words),
        (5, "filler " * 248 + first_13_words),
        (6, first_13_words.removesuffix(" sea") + " émile\u00a0😀 zola émile zola"),
        (7, "filler " * 300_000 + BENCHMARK_TEXT),
        (None, "ÉMILE ZOLA"),
    ]
    benchmark = add_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    result = find_contamination(
        add_conflicting_columns(documents(spark, rows), "n_words"), benchmark
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "hits",
        "n_hit",
        "items",
        "contaminated",
    ]
    assert collect_sorted_rows(
        result, "doc_id", "n_words", "hits", "items", "contaminated"
    ) == [
        (1, 0, [], [], False),
        (2, 0, [], [], False),
        (3, 14, [(0, 14)], [9, 10], True),
        (3, 14, [(0, 14)], [9, 10], True),
        (4, 260, [(247, 260)], [9, 10], True),
        (5, 261, [(248, 261)], [9, 10], False),
        (6, 16, [], [], False),
        (7, 300_014, [(300_000, 300_014)], [9, 10], False),
        (None, 2, [(0, 2)], [], True),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, BENCHMARK_TEXT)], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, [(1, BENCHMARK_TEXT)]), table(spark, [], ITEMS_SCHEMA)
    ).collect() == [(1, BENCHMARK_TEXT)]


def test_matches_sql_reference_on_sample_data(spark, recorded):
    expected = run_sql(queries.BENCHMARK_CONTAMINATION_SQL, recorded)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, recorded), expected)
