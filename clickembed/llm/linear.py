"""Helpers for fitting a small linear classifier on a bounded sample."""

from collections.abc import Callable

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    n_parameters: int,
    l2_penalty: float,
    n_steps: int = 400,
) -> np.ndarray:
    """Run Adam from zeros with linear learning rate decay. The last parameter, the bias, is not regularised."""
    parameters, first_moment, second_moment = np.zeros((3, n_parameters))
    for step in range(1, n_steps + 1):
        gradient = gradient_fn(parameters) + l2_penalty * np.append(parameters[:-1], 0)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters = parameters - 0.1 * (1 - step / n_steps) * update
    return parameters
