"""Shared numerical utilities for model training."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with the Adam optimizer (Kingma and Ba, 2015).

    The learning rate decays linearly to zero over the second half of the steps.
    """
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        step_size = rate * min(1, 2 * (steps + 1 - step) / steps)
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            parameters, gradient_fn(), moments, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)


def scatter_add_rows(
    values: np.ndarray, row_indices: np.ndarray, n_rows: int
) -> np.ndarray:
    """Sum the vectors in ``values`` by ``row_indices`` into a matrix with ``n_rows`` rows."""
    n_cols = values.shape[-1]
    sums = np.zeros(n_rows * n_cols, values.dtype)
    flat_indices = row_indices.reshape(-1, 1).astype(np.intp) * n_cols + np.arange(
        n_cols
    )
    np.add.at(sums, flat_indices.ravel(), values.ravel())
    return sums.reshape(n_rows, n_cols)
