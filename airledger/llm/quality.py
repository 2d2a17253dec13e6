"""Quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, labelled only at the bag level. Passages are encoded, weighted by a gated
attention layer, and pooled into a weighted mean that is then scored. Scoring requires no shuffle.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.batches import (
    PADDING,
    lengths_to_offsets,
    run_start_mask,
    iter_passages,
    ranges,
)
from airledger.llm.corpus import text_or_empty, with_struct_fields
from airledger.llm.training import (
    Weights,
    sample_per_class,
    minimize,
    random_weights,
    sigmoid,
)
from airledger.operators.joins import broadcast_if_small

_PASSAGE_BYTES = 512
_INFERENCE_BATCH_SIZE = 256
_BAGS_PER_STEP = 64
_WEIGHT_DECAY = 2e-3

# Byte classes used for passage features. All unlisted bytes share one additional class.
_BYTE_CLASSES = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"|<>[]{}/\\=_",
    bytes(range(0x80, PADDING)),
    bytes([PADDING]),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, members in enumerate(_BYTE_CLASSES, 1)
            if byte in members
        )
        for byte in range(256)
    ],
    "u1",
)
_REPEAT_BYTES = (4, 8)
_NUM_FEATURES = (_NUM_BYTE_CLASSES - 1) ** 2 + len(_REPEAT_BYTES) + 1


def extract_passage_features(symbols: np.ndarray) -> np.ndarray:
    """Return each passage's byte-class bigram frequencies, n-gram repetition rates and fill ratio."""
    count, width = symbols.shape
    lengths = np.count_nonzero(symbols != PADDING, axis=1)
    classes = _BYTE_TO_CLASS.take(symbols)
    bins = (
        classes[:, :-1] * _NUM_BYTE_CLASSES
        + classes[:, 1:]
        + (np.arange(count) * _NUM_BYTE_CLASSES**2)[:, None]
    )
    bigram_counts = np.bincount(
        bins.ravel(), minlength=count * _NUM_BYTE_CLASSES**2
    ).reshape(count, _NUM_BYTE_CLASSES, _NUM_BYTE_CLASSES)[:, :-1, :-1]
    padded = np.pad(symbols, ((0, 0), (0, max(_REPEAT_BYTES))), constant_values=PADDING)
    repetition_rates = []
    for n in _REPEAT_BYTES:
        ngrams = np.sort(
            np.ndarray(
                (count, width + 1), f"<u{n}", padded, strides=(padded.strides[0], 1)
            ),
            axis=1,
        )
        repetition_rates.append(
            1 - np.count_nonzero(ngrams[:, 1:] != ngrams[:, :-1], axis=1) / lengths
        )
    bigram_features = np.sqrt(bigram_counts.reshape(count, -1) / lengths[:, None])
    return np.column_stack(
        [bigram_features, *repetition_rates, lengths / width]
    ).astype(np.float32)


def encode(
    weights: Weights, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's encoding, and the content and gate activations whose product determines its attention."""
    encoded = np.tanh(features @ weights["encoder"].T + weights["encoder_bias"])
    return (
        encoded,
        np.tanh(encoded @ weights["content"].T),
        sigmoid(encoded @ weights["gate"].T),
    )


def attention_pool(
    logits: np.ndarray, encoded: np.ndarray, bag_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax of ``logits`` within each run of equal ``bag_ids``, and each run's pooled encoding."""
    is_bag_start = run_start_mask(bag_ids)
    starts = np.flatnonzero(is_bag_start)
    bag_index = np.cumsum(is_bag_start) - 1
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_index])
    attention = exp_logits / np.add.reduceat(exp_logits, starts)[bag_index]
    return attention, np.add.reduceat(attention[:, None] * encoded, starts)


def loss_gradients(
    weights: Weights, features: np.ndarray, bag_ids: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy over bags and its gradients. ``bag_ids`` numbers the bags from 0."""
    encoded, content, gate = encode(weights, features)
    attention, pooled = attention_pool(
        (content * gate) @ weights["attention"], encoded, bag_ids
    )
    logits = pooled @ weights["head"] + weights["head_bias"]
    d_logits = (sigmoid(logits) - labels) / len(labels)
    d_attention_logits = (
        attention * d_logits[bag_ids] * ((encoded - pooled[bag_ids]) @ weights["head"])
    )
    d_gated = np.outer(d_attention_logits, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_encoded = np.outer(attention * d_logits[bag_ids], weights["head"])
    d_encoded = (
        d_encoded + d_content @ weights["content"] + d_gate @ weights["gate"]
    ) * (1 - encoded**2)
    return float(np.mean(np.logaddexp(0, logits) - labels * logits)), {
        "encoder": d_encoded.T @ features,
        "encoder_bias": d_encoded.sum(axis=0),
        "content": d_content.T @ encoded,
        "gate": d_gate.T @ encoded,
        "attention": d_attention_logits @ (content * gate),
        "head": d_logits @ pooled,
        "head_bias": d_logits.sum(keepdims=True),
    }


def initial_weights(rng: np.random.Generator, hidden_size: int) -> Weights:
    """Return untrained weights, which give every text a score of 0.5."""
    return {
        "encoder": random_weights(rng, hidden_size, _NUM_FEATURES),
        "encoder_bias": np.zeros(hidden_size, np.float32),
        "content": random_weights(rng, hidden_size, hidden_size),
        "gate": random_weights(rng, hidden_size, hidden_size),
        "attention": random_weights(rng, hidden_size),
        "head": np.zeros(hidden_size, np.float32),
        "head_bias": np.zeros(1, np.float32),
    }


@dataclass(frozen=True)
class QualityModel:
    """Weights of the passage encoder, attention layer and scoring head (a few thousand parameters)."""

    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 for a null or empty text."""
        scores, batch_outputs = np.zeros(len(texts)), []
        for bag_ids, symbols in iter_passages(
            texts, _PASSAGE_BYTES, _INFERENCE_BATCH_SIZE
        ):
            encoded, content, gate = encode(
                self.weights, extract_passage_features(symbols).astype(float)
            )
            batch_outputs.append(
                ((content * gate) @ self.weights["attention"], encoded, bag_ids)
            )
        if batch_outputs:
            attention_logits, encoded, bag_ids = map(
                np.concatenate, zip(*batch_outputs)
            )
            pooled = attention_pool(attention_logits, encoded, bag_ids)[1]
            scores[np.unique(bag_ids)] = sigmoid(
                pooled @ self.weights["head"] + self.weights["head_bias"]
            )
        return scores


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 6_000,
    max_passages: int = 16,
    hidden_size: int = 16,
    steps: int = 600,
    seed: int = 0,
) -> QualityModel:
    """Train a quality model on ``docs`` using ``labels``, which maps ``doc_id`` to a ``quality`` of 0 or 1.

    Uses up to ``max_documents`` documents and up to ``max_passages`` evenly spaced passages from each. The classes
    are sampled about equally, then reweighted to their true proportions. Multiple labels for a document are
    deduplicated to the lowest. Null ids, other label values and empty texts are ignored.
    """

    @F.arrow_udf("binary")
    def build_bags(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _sample_passages_evenly(texts.slice(row, 1), max_passages)
                for row in range(len(texts))
            ],
            pa.binary(),
        )

    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    sampled, class_sizes = sample_per_class(doc_labels, max_documents, seed)
    texts = docs.select("doc_id", "text").filter(text_or_empty() != "")
    bags = texts.join(broadcast_if_small(sampled, max_documents), "doc_id").select(
        "lot", "label", build_bags("text")
    )
    examples = (
        bags.toDF("lot", "label", "bag")
        .orderBy("lot", "label", "bag")
        .limit(max_documents)
        .toArrow()
    )

    rng = np.random.default_rng(seed)
    weights = initial_weights(rng, hidden_size)
    if examples.num_rows:
        _fit(weights, examples, class_sizes, steps, rng)
    return QualityModel(weights)


def _sample_passages_evenly(text: pa.Array, max_passages: int) -> bytes:
    symbols = np.concatenate(
        [
            batch.symbols
            for batch in iter_passages(text, _PASSAGE_BYTES, _INFERENCE_BATCH_SIZE)
        ]
    )
    return symbols[
        np.linspace(0, len(symbols) - 1, min(max_passages, len(symbols)))
        .round()
        .astype(int)
    ].tobytes()


def _fit(
    weights: Weights,
    examples: pa.Table,
    class_sizes: dict,
    steps: int,
    rng: np.random.Generator,
) -> None:
    bags = examples["bag"].to_pylist()
    bag_sizes = np.array([len(bag) // _PASSAGE_BYTES for bag in bags])
    offsets = lengths_to_offsets(bag_sizes)
    symbols = np.frombuffer(b"".join(bags), np.uint8).reshape(-1, _PASSAGE_BYTES)
    chunks = np.array_split(symbols, -(-len(symbols) // _INFERENCE_BATCH_SIZE))
    features = np.concatenate([extract_passage_features(chunk) for chunk in chunks])
    feature_means = features.mean(axis=0)
    labels = examples["label"].to_numpy()
    sample_weights = (
        np.array([class_sizes.get(0, 0), class_sizes.get(1, 0)])[labels]
        / np.bincount(labels)[labels]
    )
    batches = iter(
        rng.choice(
            len(bags), (steps, _BAGS_PER_STEP), p=sample_weights / sample_weights.sum()
        )
    )

    def next_gradients() -> Weights:
        batch = next(batches)
        bag_ids = np.repeat(np.arange(len(batch)), bag_sizes[batch])
        centered = features[ranges(offsets[batch], bag_sizes[batch])] - feature_means
        gradients = loss_gradients(
            weights, centered, bag_ids, labels[batch].astype(np.float32)
        )[1]
        for name in ("encoder", "content", "gate"):
            gradients[name] += _WEIGHT_DECAY * weights[name]
        return gradients

    minimize(weights, next_gradients, steps, rate=0.02)
    weights["encoder_bias"] -= weights["encoder"] @ feature_means


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 given only the text, and ``predicted``, 1 if ``score`` >= 0.5.

    Texts are never truncated. A null or empty text scores 0. A model trained on no examples gives all other
    texts 0.5. Every row is scored independently, including duplicates.
    """

    @F.arrow_udf("score double, predicted int")
    def predict(texts: pa.Array) -> pa.Array:
        scores = model.score(texts)
        return pa.StructArray.from_arrays(
            [scores, (scores >= 0.5).astype(np.int32)], ["score", "predicted"]
        )

    return with_struct_fields(docs, predict("text"))
