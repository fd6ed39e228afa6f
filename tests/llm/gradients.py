"""Finite-difference gradient checks for backpropagation."""

from collections.abc import Callable

import numpy as np
import pytest

from candlemill.llm.learning import Weights


def assert_gradients(
    weights: Weights,
    grads: Weights,
    predict: Callable[[Weights], np.ndarray],
    targets: np.ndarray,
) -> None:
    """Assert that each gradient matches the central difference of the mean cross-entropy along a random direction."""
    rng = np.random.default_rng(0)

    def loss(name: str, step: np.ndarray) -> float:
        predicted = predict({**weights, name: weights[name] + step})
        return -np.log(np.where(targets, predicted, 1 - predicted)).mean()

    for name, value in weights.items():
        step = 1e-6 * rng.normal(size=value.shape)
        assert (grads[name] * step).sum() == pytest.approx(
            (loss(name, step) - loss(name, -step)) / 2, rel=1e-4
        ), name
