"""Language identification with a byte-level bidirectional GRU.

The model is trained once on a bounded sample of labelled documents. Inference is a single pass with no shuffle:
every byte is classified, and the per-byte probabilities are pooled for each document.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import PADDING, flatten_bytes, run_start_mask, iter_passages
from airledger.llm.corpus import with_struct_fields
from airledger.llm.gru import initial_weights, predict_log_probs, loss_gradients
from airledger.llm.training import Weights, sample_per_class, minimize

UNDETERMINED = "und"
LETTER = r"\p{L}"

_CONTEXT_BYTES = 128
_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BYTES = 48
_TRAINING_BATCH = 96


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, consisting of its language labels and a few thousand weights."""

    languages: tuple[str, ...]
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities: the geometric mean over its bytes, normalized to sum to 1."""
        log_prob_sums = np.zeros((len(texts), len(self.languages)))
        byte_counts = np.zeros(len(texts))
        for doc_idx, byte_ids in iter_passages(
            texts, _CONTEXT_BYTES, _INFERENCE_BATCH_SIZE
        ):
            mask = np.ascontiguousarray(byte_ids.T != PADDING, np.float32)
            np.add.at(
                log_prob_sums,
                doc_idx,
                np.einsum(
                    "tcp,tp->cp", predict_log_probs(self.weights, byte_ids), mask
                ).T,
            )
            np.add.at(byte_counts, doc_idx, mask.sum(axis=0, dtype=float))
        pooled = np.exp(log_prob_sums / np.maximum(byte_counts, 1)[:, None])
        return pooled / pooled.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its probability for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            rows_with_letters = np.flatnonzero(
                pc.match_substring_regex(texts, LETTER).fill_null(False)
            )
            probs = self.probabilities(texts)[rows_with_letters]
            labels[rows_with_letters] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[rows_with_letters] = probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        offsets = flatten_bytes(texts)[1]
        labels = [np.zeros(0, np.int16)]
        for _, byte_ids in (
            iter_passages(texts, _CONTEXT_BYTES, _INFERENCE_BATCH_SIZE)
            if self.languages
            else ()
        ):
            labels.append(
                predict_log_probs(self.weights, byte_ids)
                .argmax(axis=1)
                .T[byte_ids != PADDING]
                .astype(np.int16)
            )
        labels = np.concatenate(labels)
        starts = np.union1d(
            np.flatnonzero(run_start_mask(labels)), offsets[offsets < len(labels)]
        )
        relative_starts = (
            starts - offsets[np.searchsorted(offsets, starts, side="right") - 1]
        )
        span_languages = pa.array(self.languages, pa.string()).take(labels[starts])
        fields = [
            relative_starts,
            relative_starts + np.diff(starts, append=len(labels)),
            span_languages,
        ]
        span_structs = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), span_structs)


def train_language_model(
    docs: DataFrame,
    *,
    max_documents: int = 12_000,
    excerpt_length: int = 256,
    hidden_size: int = 12,
    steps: int = 250,
    seed: int = 0,
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``. ``doc_id`` is used only for sampling.

    Samples up to ``max_documents`` rows, roughly balanced across languages, and takes ``excerpt_length``
    characters from a random offset in each. Rows with a null language or no letters are skipped. If no rows remain,
    returns an empty model. ``hidden_size`` is the state size per direction; increase it for many languages.
    """
    num_offsets = F.greatest(F.length("text") - excerpt_length, F.lit(0)) + 1
    excerpt = F.substring(
        "text",
        F.pmod(F.xxhash64("text", F.lit(seed)), num_offsets).cast("int") + 1,
        excerpt_length,
    )
    labelled_df = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    examples_df = labelled_df.select(
        "doc_id", F.col("lang").alias("label"), excerpt.alias("excerpt")
    )
    sample = sample_per_class(examples_df, max_documents, seed)[0].toArrow()
    if not sample.num_rows:
        return LanguageModel((), {})

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    passage_batches = iter_passages(
        sample["excerpt"].combine_chunks(), _TRAINING_BYTES, _INFERENCE_BATCH_SIZE
    )
    doc_idx, byte_ids = map(np.concatenate, zip(*passage_batches))
    rng = np.random.default_rng(seed)
    weights = initial_weights(rng, len(languages), hidden_size)

    def compute_batch_gradients() -> Weights:
        batch_idx = rng.integers(len(doc_idx), size=_TRAINING_BATCH)
        return loss_gradients(weights, byte_ids[batch_idx], labels[doc_idx[batch_idx]])[
            1
        ]

    minimize(weights, compute_batch_gradients, steps, rate=0.03)
    return LanguageModel(tuple(languages), weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only ``text``.

    Texts are processed in passages of up to 128 bytes and are never truncated. The result is ``und`` with score 0
    if the text is null or has no letters, or if the model is empty. Every row is scored independently, including
    duplicates. Ties are broken alphabetically by language.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return with_struct_fields(docs, predict("text"))


def label_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans``: the per-byte predictions before pooling, as ``[start, end)`` spans with a ``lang``.

    The spans show where a text switches language. The array is empty if the text is null or empty, or if the
    model is empty.
    """

    @F.arrow_udf("array<struct<start: long, end: long, lang: string>>")
    def predict_spans(texts: pa.Array) -> pa.Array:
        return model.spans(texts)

    return docs.withColumn("lang_spans", predict_spans("text"))
