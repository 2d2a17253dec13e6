"""Batch-encode texts with a byte-level BPE tokenizer, tokenizing each distinct word only once."""

import json
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airledger.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    ranges,
)

_REMEMBERED_WORDS = 500_000
_WORDS_PER_TEXT = 100
_TEXTS_PER_CALL = 50

# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# Byte pairs that form a token boundary in any context: an ASCII letter followed by an ASCII non-letter, and
# visible ASCII followed by whitespace.
_ALWAYS_APART = np.outer(_IS_LETTER, ~_IS_LETTER & (np.arange(256) < 0x80))
_ALWAYS_APART[0x21:0x7F, list(b" \t\r\n")] = True


class Tokens(NamedTuple):
    """Concatenated token ``ids`` and their byte ``bounds``: each token's start offset, then the final end offset."""

    ids: np.ndarray
    bounds: np.ndarray


def require_byte_level(definition: str) -> None:
    """Raise ``ValueError`` if the tokenizer modifies the text or its tokens could cross a word boundary."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    has_added_tokens = any(not token["special"] for token in config["added_tokens"])
    if (
        not splits_words
        or pre_tokenizer.get("add_prefix_space")
        or config["normalizer"]
        or has_added_tokens
    ):
        raise ValueError(
            "The tokenizer must be byte-level, without a normalizer, a prefix space or added words."
        )


class WordEncoder:
    """Caching encoder that produces the same ids as the tokenizer, treating special tokens as ordinary text."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._counts = np.zeros(0, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> Tokens:
        """Tokenize the UTF-8 texts delimited by ``offsets`` in ``data``."""
        is_boundary = _safe_split_mask(data, offsets)
        is_boundary[offsets] = True
        dict_encoded = to_binary_array(
            data, np.flatnonzero(is_boundary)
        ).dictionary_encode()
        id_buffer, starts, counts = self._look_up(dict_encoded.dictionary)
        word_idx = dict_encoded.indices.to_numpy()
        ids = id_buffer[ranges(starts[word_idx], counts[word_idx])]
        return Tokens(ids, lengths_to_offsets(self._token_bytes[ids]))

    def _look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each word's offset and token count. The cache keeps the first words seen."""
        matches = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        positions = np.full(len(distinct), -1)
        positions[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = distinct.filter(positions < 0)
        positions[positions < 0] = len(self._words) + np.arange(len(new_words))
        new_ids, new_counts = self._encode_words(*flatten_bytes(new_words))
        id_buffer = np.concatenate([self._ids, new_ids])
        counts = np.concatenate([self._counts, new_counts])
        self._words = pa.concat_arrays(
            [self._words, new_words.slice(0, _REMEMBERED_WORDS - len(self._words))]
        )
        self._counts = counts[: len(self._words)]
        self._ids = id_buffer[: self._counts.sum()]
        return id_buffer, lengths_to_offsets(counts)[positions], counts[positions]

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-word token counts. Words that cannot merge are encoded as one text."""
        is_boundary = ~_safe_split_mask(data, offsets)[offsets]
        is_boundary[::_WORDS_PER_TEXT] = True
        texts = (
            to_binary_array(data, offsets[is_boundary])
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        ids = []
        for batch in batched(texts, _TEXTS_PER_CALL):
            ids += self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        ids = np.array(ids, np.uint32)
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _safe_split_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking where a split does not change the tokenization.

    A split is safe within an ``_ALWAYS_APART`` pair, or before a space followed by non-whitespace in the same text.
    """
    is_safe_split = np.zeros(len(data) + 1, bool)
    is_space = data[:-1] == ord(" ")
    is_space[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    space_offsets = np.flatnonzero(is_space)
    is_safe_split[1:-1] = _ALWAYS_APART.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_safe_split[space_offsets[~_MAY_BEGIN_SPACE[data[space_offsets + 1]]]] = True
    return is_safe_split
