"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. Similar vectors tend to
pass the same filters, while dissimilar ones rarely do. A code's directions are all concatenations of one random
codeword per block of coordinates, so the few filters a vector passes can be listed without an exhaustive search.
"""

import math
from dataclasses import dataclass

import numpy as np

MAX_DIMENSIONS = 4_096
MAX_CODES = 256

_MAX_WORDS = 128
_MIN_BLOCK_DIMENSIONS = 8
_FILTERS_PER_CODE = 2
_DIRECTIONS_PER_VECTOR = 64
_TRIALS = 2_000


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes, where ``words[code]`` is indexed by coordinate, block and codeword."""

    words: np.ndarray
    threshold: float

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and filter ids for all filters each unit vector passes, sorted by row, then filter."""
        _, num_dims, num_blocks, num_codewords = self.words.shape
        matches = []
        for code_idx, code in enumerate(self.words):
            scores = (vectors.astype(np.float32) @ code.reshape(num_dims, -1)).reshape(
                -1, num_blocks, num_codewords
            )
            rows, filter_ids, _ = list_decode(scores, self.threshold)
            matches.append((rows, filter_ids + code_idx * num_codewords**num_blocks))
        rows, filter_ids = map(np.concatenate, zip(*matches))
        order = np.argsort(rows, kind="stable")
        return rows[order], filter_ids[order]


def list_decode(
    scores: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find all combinations of one codeword per block whose ``scores[row, block, word]`` sum to at least ``threshold``.

    A partial combination is pruned if even the best remaining codewords cannot reach the threshold, so the cost
    scales with the output size. Returns the row indices, the combinations encoded as filter ids, and their score sums.
    """
    num_rows, num_blocks, num_codewords = scores.shape
    max_scores = scores.max(axis=2)
    max_remaining = np.cumsum(max_scores[:, ::-1], axis=1)[:, ::-1] - max_scores
    rows = np.arange(num_rows)
    filter_ids = np.zeros(num_rows, np.int64)
    sums = np.zeros(num_rows, scores.dtype)
    for block in range(num_blocks):
        required_scores = threshold - sums - max_remaining[rows, block]
        candidate_idx, codeword_idx = np.nonzero(
            scores[rows, block] >= required_scores[:, None]
        )
        rows = rows[candidate_idx]
        filter_ids = filter_ids[candidate_idx] * num_codewords + codeword_idx
        sums = sums[candidate_idx] + scores[rows, block, codeword_idx]
    return rows, filter_ids, sums


def design_filters(
    num_dims: int, num_vectors: int, min_cosine: float, recall: float, seed: int
) -> CapFilters:
    """Build filters so that pairs at ``min_cosine`` collide with probability ``recall``, and closer pairs more often.

    Code size grows with ``num_vectors`` to keep random collisions per vector low at any scale. Each code applies
    a random rotation, which makes any pair of vectors equivalent to a random pair at the same angle.
    The threshold and the number of codes can therefore be calibrated on random pairs, without reading the data.
    """
    if num_dims > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have {MAX_DIMENSIONS} components at most.")
    num_directions = _DIRECTIONS_PER_VECTOR * max(num_vectors, 1)
    num_blocks = max(2, math.ceil(math.log(num_directions, _MAX_WORDS)))
    num_codewords = math.ceil(num_directions ** (1 / num_blocks))
    block_dims = max(math.ceil(num_dims / num_blocks), _MIN_BLOCK_DIMENSIONS)
    padded_dims = num_blocks * block_dims
    rng = np.random.default_rng(seed)
    codebook = normalize_rows(
        rng.standard_normal((num_blocks, num_codewords, block_dims))
    ) / math.sqrt(num_blocks)

    def compute_scores(points: np.ndarray) -> np.ndarray:
        return np.einsum(
            "pbd,bwd->pbw", points.reshape(len(points), num_blocks, -1), codebook
        ).astype(np.float32)

    anchors, orthogonal = normalize_rows(rng.standard_normal((2, _TRIALS, padded_dims)))
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    )
    neighbours = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
    threshold = _estimate_threshold(compute_scores(anchors))
    matches = [
        set(zip(*list_decode(compute_scores(points), threshold)[:2]))
        for points in (anchors, neighbours)
    ]
    num_collisions = len({row for row, _ in matches[0] & matches[1]})
    num_codes = math.ceil(
        math.log(1 - recall) / math.log(1 - max(num_collisions, 1) / (_TRIALS + 1))
    )
    if num_codes > MAX_CODES:
        raise ValueError(
            f"A recall of {recall} at a cosine of {min_cosine} would take over {MAX_CODES} codes."
        )
    rotations = (
        np.linalg.qr(rng.standard_normal((padded_dims, num_dims)))[0].T
        for _ in range(num_codes)
    )
    return CapFilters(
        np.stack([compute_scores(rotation) for rotation in rotations]), threshold
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors along the last axis without overflow. All vectors must be nonzero."""
    scaled = vectors / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)


def _estimate_threshold(scores: np.ndarray) -> float:
    """Estimate the inner product threshold at which the scored vectors pass ``_FILTERS_PER_CODE`` filters on average."""
    sums = list_decode(scores, np.median(scores.max(axis=2).sum(axis=1)))[2]
    return float(np.sort(sums)[-_FILTERS_PER_CODE * len(scores) :][0])
