"""Count WordPiece tokens in linear time without materializing the tokens.

Greedy longest-match tokenization backtracks after every piece. A vocabulary trie with failure links avoids that
(Song et al., "Fast WordPiece Tokenization", 2021): when no edge matches, the link gives the number of completed pieces
and the node at which matching resumes. Counting takes a single pass with no shuffle.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.corpus import with_struct_fields

MAX_TRIE_NODES = 5_000_000

_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1
_REMEMBERED_WORDS = 1 << 18
_COUNTS_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_tokens", pa.int64()), ("n_unknown", pa.int64())]
)


class PieceAutomaton:
    """A trie of word-initial and continuation pieces, with failure links."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in initial_pieces if piece
        }
        terminal_nodes |= {
            self._insert(_WORD_REST, piece) for piece in continuation_pieces if piece
        }
        if len(self.edges) > MAX_TRIE_NODES:
            raise ValueError(
                f"A vocabulary of over {MAX_TRIE_NODES} trie nodes is too large to send to every executor."
            )
        self.failure = [_NOWHERE] * len(self.edges)
        self.popped = [0] * len(self.edges)
        self._link(terminal_nodes)

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self.edges[node].setdefault(character, len(self.edges))
            if node == len(self.edges):
                self.edges.append({})
        return node

    def _link(self, terminal_nodes: set[int]) -> None:
        """Compute each node's failure link and failure pop count in breadth-first order."""
        queue = deque([_WORD_START, _WORD_REST])
        while queue:
            parent = queue.popleft()
            for character, node in self.edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self.failure[node], self.popped[node] = _WORD_REST, 1
                    continue
                fallback = self.failure[parent]
                popped = self.popped[parent]
                while fallback != _NOWHERE and character not in self.edges[fallback]:
                    fallback, popped = (
                        self.failure[fallback],
                        popped + self.popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self.failure[node], self.popped[node] = (
                        self.edges[fallback][character],
                        popped,
                    )

    def count(self, word: str) -> int:
        """Return the number of greedy longest-match pieces in ``word``, or 0 if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        node, num_pieces = _WORD_START, 0
        for character in word:
            while character not in edges[node]:
                node, num_pieces = failure[node], num_pieces + popped[node]
                if node == _NOWHERE:
                    return 0
            node = edges[node][character]
        while node != _WORD_REST:
            node, num_pieces = failure[node], num_pieces + popped[node]
            if node == _NOWHERE:
                return 0
        return num_pieces


def load_vocabulary(path: str | Path) -> PieceAutomaton:
    """Load a SentencePiece ``.model`` (``▁`` starts a word) or a WordPiece list (``##`` marks a continuation)."""
    if Path(path).suffix != ".model":
        pieces = Path(path).read_text(encoding="utf-8").split()
        initial_pieces = [piece for piece in pieces if not piece.startswith("##")]
        return PieceAutomaton(
            initial_pieces, [piece[2:] for piece in pieces if piece.startswith("##")]
        )
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    special_token_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_token_checks)
    ]
    initial_pieces = [piece[1:] for piece in pieces if piece.startswith("▁")]
    return PieceAutomaton(
        initial_pieces, [piece for piece in pieces if not piece.startswith("▁")]
    )


def count_tokens(docs: DataFrame, vocabulary: PieceAutomaton) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``.

    Words are split on whitespace and may have any length. A word that cannot be tokenized counts as one unknown token.
    All three counts are zero for null or empty text. Every row gets its own result, including duplicates.
    """

    @F.arrow_udf("n_words long, n_tokens long, n_unknown long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_pieces = lru_cache(_REMEMBERED_WORDS)(vocabulary.count)

        def compute_counts(text: pa.Scalar) -> tuple[int, int, int]:
            piece_counts = list(map(count_pieces, (text.as_py() or "").split()))
            num_unknown = piece_counts.count(0)
            return len(piece_counts), sum(piece_counts) + num_unknown, num_unknown

        for texts in batches:
            yield pa.array(list(map(compute_counts, texts)), _COUNTS_TYPE)

    return with_struct_fields(docs, count_tokens_udf("text"))
