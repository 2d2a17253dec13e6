"""Test token counts against a backtracking longest-match reference and an independent WordPiece tokenizer."""

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from airledger.llm import queries
from airledger.llm.corpus import read_table
from airledger.llm.token_counts import PieceAutomaton, count_tokens, load_vocabulary
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    collect_sorted_rows,
    add_conflicting_columns,
)

SUBWORD_SETS = st.sets(st.text("abé", min_size=1, max_size=5), max_size=25)


def count_tokens_greedily(word, initial_pieces, continuation_pieces):
    count = 0
    while word:
        matches = [
            piece
            for piece in (continuation_pieces if count else initial_pieces)
            if word.startswith(piece)
        ]
        if not matches:
            return 0
        word, count = word[max(map(len, matches)) :], count + 1
    return count


@settings(max_examples=300)
@given(
    SUBWORD_SETS,
    SUBWORD_SETS,
    st.lists(st.text("abé", min_size=1, max_size=14), max_size=20),
)
def test_automaton_counts_equal_greedy_longest_match(
    initial_pieces, continuation_pieces, words
):
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    assert list(map(automaton.count, words)) == [
        count_tokens_greedily(word, initial_pieces, continuation_pieces)
        for word in words
    ]


@pytest.fixture
def vocabulary(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    return load_vocabulary(tmp_path / "vocab.txt")


def test_count_tokens_handles_edge_cases(spark, vocabulary):
    rows = [
        (1, None),
        (2, " \n"),
        (3, "abcdz abcd"),
        (3, "abcdz abcd"),
        (4, "a" + "bc" * 500_000),
        (None, "abcdx a"),
    ]
    result_df = count_tokens(
        add_conflicting_columns(documents(spark, rows), "n_tokens"), vocabulary
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_words",
        "n_tokens",
        "n_unknown",
    ]
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_tokens", "n_unknown"
    ) == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 2, 5, 1),
        (3, 2, 5, 1),
        (4, 1, 1_000_001, 0),
        (None, 2, 2, 0),
    ]
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


def test_sample_token_counts_match_wordpiece_tokenizer(spark, recorded):
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(queries.tokenizer_file(queries.COUNTING_VOCABULARY))
    )
    regular_ids = [
        n
        for n in range(len(model))
        if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))
    ]
    subwords = [
        piece[1:] if piece[0] == "▁" else f"##{piece}"
        for piece in model.id_to_piece(regular_ids)
    ]
    token_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *subwords])
    }
    tokenizer = WordPiece(
        token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6
    )
    texts = collect_sorted_rows(
        read_table(spark, recorded, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, sum(len(tokenizer.tokenize(word)) for word in text.split()))
        for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            queries.compute_token_counts(spark, recorded), "doc_id", "n_tokens"
        )
        == expected
    )
