"""Tests for sequence packing: optimal cut points, token ID parity with the tokenizer and lossless round trips."""

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airledger.llm import encoding, queries
from airledger.llm.batches import flatten_bytes
from airledger.llm.corpus import read_table
from airledger.llm.packing import (
    PackingRules,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from tests.llm.corpora import (
    documents,
    in_order,
    prose,
    collect_sorted_rows,
    add_conflicting_columns,
)

WHITESPACE = [*" \n\r\t\u00a0\u2003\u3000\x85\x1c", "  "]
FRAGMENTS = [
    *WHITESPACE,
    "a",
    "l",
    "the",
    "'s",
    "'",
    "7",
    ".",
    "!",
    "é",
    "…",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_path():
    return queries.tokenizer_file(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(tokenizer_path):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(encoding, "_REMEMBERED_WORDS", 50)
        yield encoding.WordEncoder(tokenizer_path.read_text(encoding="utf-8"))


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 25), st.integers(0, 6)), min_size=1, max_size=15),
    st.integers(6, 20),
)
def test_choose_cuts_minimizes_cost(segments, default_penalty):
    penalties = dict(
        zip(
            itertools.accumulate(length for length, _ in segments),
            (penalty for _, penalty in segments),
        )
    )

    def compute_cost(start, end):
        return (
            10 - (end - start) + penalties.get(end, default_penalty)
            if 0 < end - start <= 10
            else np.inf
        )

    min_costs = [0]
    for end in range(1, max(penalties) + 1):
        min_costs.append(
            min(min_costs[start] + compute_cost(start, end) for start in range(end))
        )
    cuts = choose_cuts(penalties.items(), 10, default_penalty)
    assert (cuts[0], cuts[-1]) == (0, max(penalties))
    assert (
        sum(itertools.starmap(compute_cost, itertools.pairwise(cuts))) == min_costs[-1]
    )


@settings(max_examples=1000)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=15).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, ids_of, texts):
    tokens = encoder.encode(*flatten_bytes(pa.array(texts)))
    assert tokens.ids.tolist() == [
        token_id for text in texts for token_id in ids_of(text)
    ]


def test_cuts_prefer_document_then_sentence_boundaries(spark, tokenizer_path):
    rows = [
        (1, "a b c d e f"),
        (2, "a b c d. a b c d e f g h"),
        (3, "a b c d e f g h i j k l m n o p q r s"),
    ]
    pieces = pack_documents(
        documents(spark, rows), tokenizer_path, PackingRules(sequence_tokens=10)
    )
    assert collect_sorted_rows(pieces, "sequence_id", "doc_id", "start", "length") == [
        (0, 1, 0, 7),
        (1, 2, 0, 5),
        (2, 2, 5, 9),
        (3, 3, 0, 10),
        (4, 3, 10, 10),
    ]


def test_edge_case_rows_round_trip_in_order_regardless_of_partitioning(
    spark, spark_options, tokenizer_path, ids_of
):
    rng = random.Random(1)
    rows = [
        (doc_id, prose(rng, rng.randint(0, 90), "de"))
        for doc_id in rng.sample(range(-999, 0), 80)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, "Twice."),
        (3, "Twice."),
        (4, "no end " * 30_000),
        (None, "Last."),
    ]
    rules = PackingRules(sequence_tokens=64, end_id=7)
    docs = add_conflicting_columns(documents(spark, rows), "ids", "offset")
    sequences = assemble_sequences(
        pack_documents(docs, tokenizer_path, rules, segment_bytes=3000),
        rules,
        pad_id=-1,
    )
    actual = collect_sorted_rows(sequences, "sequence_id", "n_tokens", "input_ids")
    assert all(ids[n_tokens:] == [-1] * (64 - n_tokens) for _, n_tokens, ids in actual)
    expected = [
        token_id for _, text in in_order(rows) for token_id in [*ids_of(text), 7]
    ]
    assert [
        token_id for _, n_tokens, ids in actual for token_id in ids[:n_tokens]
    ] == expected

    spark_options({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    repacked_df = pack_documents(
        docs.repartition(5), tokenizer_path, rules, segment_bytes=3000
    )
    assert (
        collect_sorted_rows(
            assemble_sequences(repacked_df, rules, pad_id=-1),
            "sequence_id",
            "n_tokens",
            "input_ids",
        )
        == actual
    )


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert pack_documents(documents(spark, []), tokenizer_path).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(
            documents(spark, []), queries.tokenizer_file("word_bpe_49k.json")
        )


def test_packs_sample_data_with_low_padding_overhead(spark, recorded, ids_of):
    rows = collect_sorted_rows(
        read_table(spark, recorded, "documents"), "doc_id", "text"
    )
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], "<u4") for doc_id, text in rows
    }
    doc_offsets = dict.fromkeys(tokens_by_doc, 0)
    sequence_lengths = {}
    for piece in (
        queries.build_packed_pieces(spark, recorded)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
        .itertuples()
    ):
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths.get(piece.sequence_id, 0),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        doc_offsets[piece.doc_id], sequence_lengths[piece.sequence_id] = (
            piece.start + piece.length,
            piece.offset + piece.length,
        )
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert (
        max(sequence_lengths.values()) <= 1024
        and np.mean(list(sequence_lengths.values())) > 0.97 * 1024
    )
