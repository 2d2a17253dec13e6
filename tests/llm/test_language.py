"""Tests for language identification: GRU gradients, accuracy and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from airledger.llm import gru, queries
from airledger.llm.batches import PADDING, iter_passages
from airledger.llm.corpus import read_table
from airledger.llm.language import (
    identify_language,
    label_language_spans,
    train_language_model,
)
from airledger.llm.training import sample_per_class
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    SYLLABLES,
    documents,
    prose,
    collect_sorted_rows,
    add_conflicting_columns,
)
from tests.llm.gradients import assert_gradients_match


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng, 30, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 30)
    ]
    invalid_rows = [
        (None, None, "en"),
        (100, "12345", "xx"),
        (101, prose(rng, 30, "de"), None),
    ]
    return train_language_model(
        documents(spark, rows + invalid_rows, "lang string"), steps=60
    )


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    symbols = rng.integers(0, 200, (4, 9)).astype(np.uint8)
    symbols[1, 5:] = PADDING
    labels = np.array([0, 2, 1, 2])
    assert_gradients_match(
        gru.initial_weights(rng, 3, 5),
        lambda weights: gru.loss_gradients(weights, symbols, labels),
    )


def test_gru_uses_bidirectional_context_and_ignores_padding():
    weights = gru.initial_weights(np.random.default_rng(0), 3, 5)
    symbols = np.array(
        [[1, 2, 3, PADDING], [9, 2, 3, PADDING], [1, 2, 9, PADDING]], np.uint8
    )
    mid_log_probs = gru.predict_log_probs(weights, symbols)[1]
    assert not np.allclose(
        mid_log_probs[:, 0], mid_log_probs[:, 1]
    ) and not np.allclose(mid_log_probs[:, 0], mid_log_probs[:, 2])
    assert np.allclose(mid_log_probs, gru.predict_log_probs(weights, symbols[:, :3])[1])


def test_passages_cover_each_byte_exactly_once():
    texts = ["", "é" * 41, None, "x", "abcdefghij" * 30]
    reconstructed = [b""] * len(texts)
    for batch in iter_passages(pa.array(["skipped", *texts]).slice(1), 16, 5):
        for doc_index, symbols in zip(*batch):
            reconstructed[doc_index] += symbols[symbols != PADDING].tobytes()
    assert reconstructed == [(text or "").encode() for text in texts]


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    german = prose(rng, 40, "de")
    long_russian = prose(rng, 400) + prose(rng, 40_000, "ru")
    rows = [
        (1, None),
        (2, ""),
        (3, "123 !?"),
        (4, german),
        (4, german),
        (5, long_russian),
        (None, prose(rng, 40)),
    ]
    result = identify_language(
        add_conflicting_columns(documents(spark, rows), "score"), model
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "lang_pred",
        "score",
    ]
    actual = collect_sorted_rows(result, "doc_id", "lang_pred", "score")
    assert actual[:3] == [(1, "und", 0.0), (2, "und", 0.0), (3, "und", 0.0)]
    assert [row[:2] for row in actual[3:]] == [
        (4, "de"),
        (4, "de"),
        (5, "ru"),
        (None, "en"),
    ]
    assert all(0.8 < row[2] <= 1 for row in actual[3:])


def test_byte_level_spans_detect_language_boundaries(spark, model):
    rng = random.Random(3)
    text_by_lang = {"en": prose(rng, 200), "ru": prose(rng, 200, "ru")}
    docs = documents(
        spark, [(1, None), (2, "th"), (3, "".join(text_by_lang.values())), (4, "")]
    ).coalesce(1)
    null_spans, short_spans, mixed_spans, empty_spans = (
        row[1]
        for row in collect_sorted_rows(
            label_language_spans(docs, model), "doc_id", "lang_spans"
        )
    )
    assert null_spans == empty_spans == [] and (
        short_spans[0].start,
        short_spans[-1].end,
    ) == (0, 2)
    actual = [span.lang for span in mixed_spans for _ in range(span.start, span.end)]
    expected = [lang for lang, text in text_by_lang.items() for _ in text.encode()]
    assert (
        np.mean(
            [
                predicted == lang
                for predicted, lang in zip(actual, expected, strict=True)
            ]
        )
        > 0.95
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = documents(spark, [], "lang string")
    assert identify_language(empty_df, model).count() == 0
    untrained_model = train_language_model(empty_df)
    result = label_language_spans(
        identify_language(documents(spark, [(1, "words")]), untrained_model),
        untrained_model,
    )
    assert collect_sorted_rows(result, "lang_pred", "score", "lang_spans") == [
        ("und", 0.0, [])
    ]


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(5000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 20 == 0).alias("label")
    )
    sampled_df, class_counts = sample_per_class(df, 200, seed=0)
    sampled_rows = collect_sorted_rows(sampled_df, "doc_id", "label")
    assert class_counts == {False: 4750, True: 250}
    assert (
        160 < len(sampled_rows) <= 200
        and 70 < sum(label for _, label in sampled_rows) < 130
    )
    assert sampled_rows == collect_sorted_rows(
        sample_per_class(df.repartition(5), 200, seed=0)[0], "doc_id", "label"
    )


def test_held_out_accuracy_on_sample_data(spark, recorded):
    predictions = queries.predict_languages(spark, recorded).join(
        read_table(spark, recorded, "documents"), "doc_id"
    )
    held_out = collect_sorted_rows(predictions.filter("held_out"), "lang", "lang_pred")
    assert len(held_out) > 200
    assert np.mean([lang == predicted for lang, predicted in held_out]) > 0.98
