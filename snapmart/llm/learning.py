"""Numerical helpers shared by the small neural networks in this package."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]

# Update weights in blocks of this size to keep them and their moment estimates in the CPU cache.
_CACHED_WEIGHTS = 2**15


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to a probability distribution."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def initial_weights(rng: np.random.Generator, **shapes: tuple[int, ...]) -> Weights:
    """Initialize vectors to zero and matrices to variance-preserving (LeCun normal) values."""
    scales = {
        name: (len(shape) > 1) / shape[0] ** 0.5 for name, shape in shapes.items()
    }
    return {
        key: scales[key] * rng.standard_normal(shapes[key], np.float32)
        for key in shapes
    }


def sum_rows_by(rows: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    """Scatter-add `rows` into `size` rows by `index`: the gradient of an embedding lookup."""
    width = rows.shape[-1]
    flat_idx = np.arange(size * width).reshape(size, width).take(index, axis=0)
    sums = np.bincount(flat_idx.ravel(), rows.ravel(), size * width)
    return sums.reshape(size, width).astype(rows.dtype)


def shuffled_batches(
    rng: np.random.Generator, num_examples: int, size: int
) -> Iterator[np.ndarray]:
    """Yield batches of example indices indefinitely, reshuffling every epoch."""
    while True:
        yield from np.array_split(
            rng.permutation(num_examples), max(1, num_examples // size)
        )


def descend(
    weights: Weights, gradients: Callable[[], Weights], steps: int, rate: float
) -> None:
    """Optimize `weights` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in gradients().items():
            block_rows = max(1, _CACHED_WEIGHTS // math.prod(gradient.shape[1:]))
            for start in range(0, len(gradient), block_rows):
                block = slice(start, start + block_rows)
                update = _adam_update(
                    gradient[block],
                    first_moments[name][block],
                    second_moments[name][block],
                    step_size,
                )
                weights[name][block] -= update


def _adam_update(
    gradient: np.ndarray,
    first_moment: np.ndarray,
    second_moment: np.ndarray,
    size: float,
) -> np.ndarray:
    """Update the moment estimates in place and return the step to subtract from the weights."""
    # The epsilon terms keep unused entries from decaying into slow subnormal floats.
    delta = gradient - first_moment
    delta *= 0.1
    delta += 1e-20
    first_moment += delta
    np.multiply(gradient, gradient, out=delta)
    delta -= second_moment
    delta *= 0.01
    delta += 1e-16
    second_moment += delta
    update = size * first_moment
    update /= np.sqrt(second_moment)
    return update
