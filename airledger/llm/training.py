"""Training utilities for small neural networks: bounded, deterministic sampling of labelled rows, and the optimizer."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Weights = dict[str, np.ndarray]

MAX_CLASSES = 1_000

_HASH_BUCKETS = 1 << 53
_MAX_GRADIENT_NORM = 1.0


def sample_per_class(df: DataFrame, max_rows: int, seed: int) -> tuple[DataFrame, dict]:
    """Return a sample of at most ``max_rows`` rows, roughly balanced by ``label``, and the input size of each class.

    Rows are sampled by a hash of ``doc_id``, added as ``lot``, so the result does not depend on partitioning.
    """
    class_sizes = dict(sorted(df.groupBy("label").count().take(MAX_CLASSES + 1)))
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"The labels name more than {MAX_CLASSES} classes.")
    hashed = df.withColumn(
        "lot",
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS,
    )
    if not class_sizes:
        return hashed.limit(0), class_sizes
    class_size = F.create_map(
        *[F.lit(value) for entry in class_sizes.items() for value in entry]
    )[F.col("label")]
    sampled = hashed.filter(F.col("lot") * class_size <= max_rows / len(class_sizes))
    return (
        sampled.orderBy(F.col("lot") * class_size, *df.columns).limit(max_rows),
        class_sizes,
    )


def random_weights(rng: np.random.Generator, *shape: int) -> np.ndarray:
    """Initialize Gaussian weights scaled by the fan-in (the last dimension of ``shape``) to preserve input variance."""
    return (rng.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    weights: Weights, compute_gradients: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Optimize ``weights`` in place with Adam (Kingma and Ba, 2015), gradient clipping and learning rate decay."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        gradients = compute_gradients()
        norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5
        )
        clip_factor = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
        step_size = (
            rate
            * min(1.0, 2 * (1 - (step - 1) / steps))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            first_moments[name] += 0.1 * (clip_factor * gradient - first_moments[name])
            second_moments[name] += 0.01 * (
                np.square(clip_factor * gradient) - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
