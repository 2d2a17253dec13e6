"""Tests for line deduplication against pure-Python and SQL reference implementations."""

import random

import pytest

import corpus_pipeline
from airledger.llm import queries
from airledger.llm.lines import remove_repeated_lines
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    prose,
    collect_sorted_rows,
    add_conflicting_columns,
)

# These notices and all other texts in this module are synthetic test data.
NOTICE = "All rights reserved."
LONG_NOTICE = "Sign up for our letter and never miss a story."


def reference_line_dedup(rows, min_lines):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for run_indices in zip(
            *[nonblank_indices[offset:] for offset in range(min_lines)]
        ):
            run = tuple(lines[i].strip() for i in run_indices)
            if run in seen:
                removed_indices.update(range(run_indices[0], run_indices[-1] + 1))
            seen.add(run)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


@pytest.mark.parametrize(("min_lines", "seed_lines"), [(3, 2), (5, 2), (1, 1)])
def test_removes_duplicate_runs_after_first_occurrence(spark, min_lines, seed_lines):
    rng = random.Random(min_lines)
    choices = ["a", "a ", "b", "\tb\r", "c", "d", "é", ""]
    rows = [
        (doc_id, "\n".join(rng.choices(choices, k=rng.randint(0, 25))))
        for doc_id in rng.sample(range(999), 70)
    ]
    result = remove_repeated_lines(
        documents(spark, rows), min_lines=min_lines, seed_lines=seed_lines
    )
    assert collect_sorted_rows(result, "doc_id", "text", "n_removed") == list(
        reference_line_dedup(rows, min_lines)
    )


def test_handles_edge_case_rows(spark):
    run = "one\ntwo\nthree"
    long_text = "\n".join(map(str, range(40_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, run),
        (3, run),
        (4, f"head\n{run}\ntail"),
        (5, f"{long_text}\n{long_text}"),
        (None, run),
    ]
    result = remove_repeated_lines(
        add_conflicting_columns(documents(spark, rows), "n_lines")
    )
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_removed",
        "removed",
    ]
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "removed", "runs"
    ) == [
        (1, None, 0, [], "own"),
        (2, "", 0, [], "own"),
        (3, run, 3, [], "own"),
        (3, run, 3, [], "own"),
        (4, "head\ntail", 5, [(1, 4)], "own"),
        (5, long_text, 80_000, [(40_000, 80_000)], "own"),
        (None, "", 3, [(0, 3)], "own"),
    ]


def between_own_lines(doc_id, *lines):
    return doc_id, "\n".join([f"head {doc_id}", *lines, f"tail {doc_id}"])


@pytest.mark.parametrize("through", ["query", "stage"])
def test_deduplicates_single_line_boilerplate_passages_and_documents(
    spark, tmp_path, through
):
    passage = prose(random.Random(0), 60)
    short_text = "A text of one line."
    rows = [between_own_lines(doc_id, NOTICE) for doc_id in range(20)]
    rows += [
        between_own_lines(20, passage),
        between_own_lines(21, passage),
        (22, short_text),
        (23, short_text),
        (24, passage),
    ]
    expected = [
        rows[0],
        *map(between_own_lines, range(1, 20)),
        rows[20],
        between_own_lines(21),
        rows[22],
    ]
    docs = documents(spark, rows)
    if through == "query":
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        assert collect_sorted_rows(
            queries.line_removal(spark, str(tmp_path)), "doc_id", "text"
        ) == [*expected, (23, ""), (24, "")]
    else:
        assert (
            collect_sorted_rows(
                corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)),
                "doc_id",
                "text",
            )
            == expected
        )


def test_short_run_removal_respects_length_and_frequency_thresholds(spark):
    cases = [
        ([LONG_NOTICE], 2, True),
        (["é" * 40], 2, True),
        (["ü" * 39], 2, False),
        (["a" * 20, "", "b" * 20], 2, True),
        (["c" * 20, "d" * 19], 2, False),
        (["Read more"], 5, True),
        (["Thank you"], 4, False),
        (["Top", "Map"], 5, True),
        (["No."], 6, False),
    ]
    rows, expected = [], []
    for lines, count, should_remove in cases:
        for occurrence in range(count):
            rows.append(between_own_lines(len(rows), *lines))
            expected.append(
                between_own_lines(len(expected))
                if should_remove and occurrence
                else rows[-1]
            )
    assert (
        collect_sorted_rows(
            remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_counts_short_runs_within_document_but_ignores_duplicate_rows(spark):
    rare_notice_rows = [between_own_lines(1, NOTICE)] * 5 + [
        between_own_lines(2, NOTICE)
    ]
    result = remove_repeated_lines(
        documents(
            spark, [*rare_notice_rows, (3, f"{LONG_NOTICE}\nown\n\t{LONG_NOTICE} \r")]
        )
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        *rare_notice_rows,
        (3, f"{LONG_NOTICE}\nown"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_matches_sql_reference_on_sample_data(spark, recorded):
    assert_same_rows(
        queries.line_removal(spark, recorded),
        run_sql(queries.LINE_REMOVAL_SQL, recorded),
    )
