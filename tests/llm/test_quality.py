"""Tests for the quality classifier: gradients, learned attention and edge cases."""

import random

import numpy as np
import pytest

from airledger.llm import quality, queries
from airledger.llm.corpus import read_table
from airledger.llm.quality import score_quality, train_quality_model
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    table,
    collect_sorted_rows,
    add_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic ad text, the only feature shared by the low-quality documents in these tests.
SPAM = " BUY NOW!!! $$$ 100% FREE ###" * 18


def spoiled(rng, words):
    n_prefix_words = rng.randint(0, words)
    return prose(rng, n_prefix_words) + SPAM + prose(rng, words - n_prefix_words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, (prose if doc_id % 2 else spoiled)(rng, rng.randint(100, 700)))
        for doc_id in range(120)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(120)]
    labels += [(0, 1), (1, None), (3, 7), (None, 0), (999, 1), (120, 1)]
    return train_quality_model(
        documents(spark, [*rows, (120, None)]),
        table(spark, labels, LABELS_SCHEMA),
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = quality.extract_passage_features(
        rng.integers(30, 130, (7, 40)).astype(np.uint8)
    ).astype(float)
    doc_indices = np.array([0, 0, 0, 1, 2, 2, 2])
    labels = np.array([1.0, 0.0, 1.0])
    weights = quality.initial_weights(rng, 4)
    assert_gradients_match(
        weights,
        lambda params: quality.loss_gradients(params, features, doc_indices, labels),
    )


def test_attention_detects_spam_at_end_of_long_document(spark, model):
    clean_text = prose(random.Random(2), 1500)
    result = score_quality(
        documents(spark, [(1, clean_text), (2, clean_text + SPAM)]), model
    )
    assert collect_sorted_rows(result, "doc_id", "predicted") == [(1, 1), (2, 0)]


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(3)
    rows = [
        (1, None),
        (2, ""),
        (3, SPAM),
        (3, SPAM),
        (4, prose(rng, 200_000)),
        (None, prose(rng, 200)),
    ]
    result = score_quality(
        add_conflicting_columns(documents(spark, rows), "score"), model
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "score",
        "predicted",
    ]
    actual = collect_sorted_rows(result, "doc_id", "predicted", "score")
    assert [row[:2] for row in actual] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
        (4, 1),
        (None, 1),
    ]
    assert [row[2] for row in actual[:2]] == [0.0, 0.0]


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = documents(spark, [])
    assert score_quality(empty_df, model).count() == 0
    untrained_model = train_quality_model(empty_df, table(spark, [], LABELS_SCHEMA))
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "words")]), untrained_model),
        "score",
        "predicted",
    ) == [(0.5, 1)]


def test_held_out_recall_per_class_on_sample_data(spark, recorded):
    scores = queries.compute_quality_scores(spark, recorded).join(
        read_table(spark, recorded, "labels"), "doc_id"
    )
    held_out = collect_sorted_rows(scores.filter("held_out"), "quality", "predicted")
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in held_out
                    if true_label == label
                ]
            )
            > 0.9
        )
