"""Check analytical gradients against finite differences."""

import numpy as np
import pytest


def assert_gradients_match(weights, loss_and_gradients):
    """Assert that the gradient of each array in ``weights`` matches a central difference along a random direction."""
    rng = np.random.default_rng(1)
    weights = {
        name: value + 0.1 * rng.standard_normal(value.shape)
        for name, value in weights.items()
    }
    gradients = loss_and_gradients(weights)[1]
    for name, value in weights.items():
        delta = 1e-6 * rng.standard_normal(value.shape)
        loss_plus, loss_minus = (
            loss_and_gradients(weights | {name: value + sign * delta})[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4, abs=1e-14
        ), name
