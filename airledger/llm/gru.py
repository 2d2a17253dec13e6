"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a passage.

Arrays have shape (position, feature, passage), so each time step is a few contiguous operations over the batch.
"""

import numpy as np

from airledger.llm.batches import PADDING
from airledger.llm.training import Weights, random_weights

_DIRECTIONS = (slice(None), slice(None, None, -1))


def initial_weights(
    rng: np.random.Generator, num_classes: int, hidden_size: int, embedding_dim: int = 8
) -> Weights:
    """Initialize the model weights. Forward and backward weights are stacked along the first axis."""
    return {
        "embedding": rng.standard_normal((256, embedding_dim)).astype(np.float32),
        "input": random_weights(rng, 2, 3 * hidden_size, embedding_dim + 1),
        "state": random_weights(rng, 2, 3 * hidden_size, hidden_size),
        "output": random_weights(rng, 2, num_classes, hidden_size),
        "bias": np.zeros((num_classes, 1), np.float32),
    }


def predict_log_probs(
    weights: Weights, byte_ids: np.ndarray, caches: tuple = (None, None)
) -> np.ndarray:
    """Return the log probability of each class at each position of ``byte_ids``, which has one passage per row.

    The hidden state is zero at padded positions. Pass one list per direction as ``caches`` to record the
    activations for backpropagation.
    """
    inputs, mask = _embed(weights, byte_ids)
    hidden_size = weights["state"].shape[-1]
    logits = np.tile(weights["bias"], (len(inputs), 1, len(byte_ids)))
    has_padding = ~mask.all(axis=(1, 2))
    for direction, (time_order, cache) in enumerate(zip(_DIRECTIONS, caches)):
        state = np.zeros((hidden_size, len(byte_ids)), logits.dtype)
        for position in range(len(inputs))[time_order]:
            input_proj = weights["input"][direction] @ inputs[position].T
            state_proj = weights["state"][direction] @ state
            gates = input_proj[: 2 * hidden_size]
            candidate = input_proj[2 * hidden_size :]
            gates += state_proj[: 2 * hidden_size]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[hidden_size:] * state_proj[2 * hidden_size :]
            np.tanh(candidate, out=candidate)
            if cache is not None:
                cache.append(
                    (position, state, gates, candidate, state_proj[2 * hidden_size :])
                )
            state = state - candidate
            state *= gates[:hidden_size]
            state += candidate
            if has_padding[position]:
                state *= mask[position]
            logits[position] += weights["output"][direction] @ state
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return logits


def loss_gradients(
    weights: Weights, byte_ids: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean per-byte cross-entropy loss against each passage's label, and its gradients."""
    caches = ([], [])
    log_probs = predict_log_probs(weights, byte_ids, caches)
    inputs, mask = _embed(weights, byte_ids)
    loss_weights = mask / mask.sum()
    targets = np.eye(len(weights["bias"]), dtype=inputs.dtype)[:, labels]
    grad_logits = (np.exp(log_probs) - targets) * loss_weights
    gradients = {name: np.zeros_like(value) for name, value in weights.items()}
    gradients["bias"][:, 0] = grad_logits.sum(axis=(0, 2))
    grad_inputs = np.zeros_like(inputs)
    for direction, cache in enumerate(caches):
        # Backpropagation through time: propagate the hidden state gradient from each step to the previous one.
        grad_state = 0
        for position, prev_state, gates, candidate, state_proj in reversed(cache):
            update_gate = gates[: len(prev_state)]
            reset_gate = gates[len(prev_state) :]
            state_diff = prev_state - candidate
            grad_state = (
                grad_state + weights["output"][direction].T @ grad_logits[position]
            ) * mask[position]
            grad_candidate = (
                grad_state * (1 - update_gate) * (1 - candidate * candidate)
            )
            grad_gates = np.concatenate(
                [grad_state * state_diff, grad_candidate * state_proj]
            ) * (2 * gates * (1 - gates))
            grad_input_proj = np.concatenate([grad_gates, grad_candidate])
            grad_state_proj = np.concatenate([grad_gates, grad_candidate * reset_gate])
            gradients["output"][direction] += (
                grad_logits[position] @ (candidate + update_gate * state_diff).T
            )
            gradients["input"][direction] += grad_input_proj @ inputs[position]
            gradients["state"][direction] += grad_state_proj @ prev_state.T
            grad_inputs[position] += grad_input_proj.T @ weights["input"][direction]
            grad_state = (
                grad_state * update_gate
                + weights["state"][direction].T @ grad_state_proj
            )
    for feature, column in enumerate(gradients["embedding"].T):
        column[:] = np.bincount(
            byte_ids.T.ravel(), grad_inputs[..., feature].ravel(), 256
        )
    return float(-(log_probs * targets * loss_weights).sum()), gradients


def _embed(weights: Weights, byte_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the embeddings, with a trailing 1 for the gate biases, and a mask (1 for bytes, 0 for padding)."""
    embedding_table = np.pad(weights["embedding"], ((0, 0), (0, 1)), constant_values=1)
    time_major_ids = np.ascontiguousarray(byte_ids.T)
    return embedding_table.take(time_major_ids, axis=0), (time_major_ids != PADDING)[
        :, None, :
    ].astype(embedding_table.dtype)
