"""Gradient descent for small models trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam, clipping parameters at `lower_bound`. The learning rate decays to zero over the last 25% of steps."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment = _MEAN_DECAY * first_moment + (1 - _MEAN_DECAY) * gradient
        second_moment = (
            _SQUARE_DECAY * second_moment + (1 - _SQUARE_DECAY) * gradient**2
        )
        direction = (
            first_moment
            / (1 - _MEAN_DECAY**step)
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8)
        )
        params = np.maximum(
            params - learning_rate * min(1, 4 - 4 * step / steps) * direction,
            lower_bound,
        )
    return params
