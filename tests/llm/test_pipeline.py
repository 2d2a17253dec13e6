"""Tests for each stage of the corpus pipeline, including edge cases. The benchmark item is synthetic."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from airledger.workspace import scratch_tables, get_shared_folder
from tests.llm.corpora import (
    documents,
    prose,
    table,
    collect_sorted_rows,
    add_conflicting_columns,
)

METADATA_SCHEMA = "lang string, source string, n_chars long"
RESULT_COLUMNS = (
    "score",
    "lang_pred",
    "n_removed",
    "removed",
    "fingerprint",
    "is_over_limit",
    "contaminated",
)

RNG = random.Random(1)
BENCHMARK_TEXT = prose(RNG, 40)
FOOTER = "\n".join(prose(RNG, 8) for _ in range(3))
CLEAN_ROWS = [
    (doc_id, prose(RNG, 80, lang), lang)
    for doc_id, lang in enumerate(["en", "de"] * 10)
]
OWN, LONG = prose(RNG, 60), prose(RNG, 60_000)
DIRTY_ROWS = [
    (20, None, None),
    (21, "", "en"),
    (22, "123 456", "en"),
    (23, f"{prose(RNG, 60)}\n{FOOTER}", "en"),
    (24, f"{OWN}\n{FOOTER}", None),
    (25, FOOTER, "en"),
    (26, CLEAN_ROWS[0][1].replace(" ", "  "), "en"),
    CLEAN_ROWS[1],
    (27, f"{prose(RNG, 60)} {BENCHMARK_TEXT}", "en"),
    (28, f"{LONG} {BENCHMARK_TEXT}", "en"),
    (None, prose(RNG, 60, "de"), "de"),
]


@pytest.fixture
def folder(spark, tmp_path):
    table(
        spark, [(1, BENCHMARK_TEXT), (None, None)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def create_corpus_df(spark, rows):
    return documents(
        spark,
        [(*row, None, len(row[1]) if row[1] else None) for row in rows],
        METADATA_SCHEMA,
    )


def test_each_stage_drops_only_expected_rows(spark, folder):
    docs = add_conflicting_columns(
        create_corpus_df(spark, CLEAN_ROWS + DIRTY_ROWS), *RESULT_COLUMNS
    )
    expected_dtypes = docs.dtypes
    expected_ids = [row[0] for row in collect_sorted_rows(docs, "doc_id")]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    with scratch_tables(spark, "test") as save:
        for (name, stage), dropped_ids in zip(
            filter_stages, [(20, 21, 22), (25,), (26, 1), (27,)], strict=True
        ):
            docs = save(stage(spark, docs, folder))
            for doc_id in dropped_ids:
                expected_ids.remove(doc_id)
            assert [
                row[0] for row in collect_sorted_rows(docs, "doc_id")
            ] == expected_ids, name
            assert docs.dtypes == expected_dtypes, name
        assert collect_sorted_rows(
            docs.filter("doc_id = 24"), "text", "lang", "n_chars"
        ) == [(OWN, None, len(OWN))]
        assert set(collect_sorted_rows(docs, *RESULT_COLUMNS)) == {
            ("own",) * len(RESULT_COLUMNS)
        }
        assert [
            row[0]
            for row in collect_sorted_rows(
                pack_stage(spark, docs, folder).filter("start = 0"), "doc_id"
            )
        ] == expected_ids


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(
    spark, folder
):
    docs = create_corpus_df(
        spark, [(1, "words", None), (2, "123", None), (3, None, None)]
    )
    assert collect_sorted_rows(
        corpus_pipeline.keep_known_languages(spark, docs, folder), "doc_id"
    ) == [(1,)]


def test_handles_empty_input_and_cleans_up_stage_tables(spark, folder):
    create_corpus_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    existing_stage_dirs = set(shared_dir.glob("corpus-stages-*"))
    pieces = corpus_pipeline.run(spark, folder, output=f"{folder}/pieces")
    assert pieces.count() == 0 and {"doc_id", "sequence_id", "ids"} < set(
        pieces.columns
    )
    assert set(shared_dir.glob("corpus-stages-*")) <= existing_stage_dirs
