"""Gradient descent and feature utilities for training small log-linear models."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np


def adam(
    grad_fn: Callable[..., Sequence[np.ndarray]],
    shapes: Sequence[tuple[int, ...]],
    n_steps: int,
    rate: float,
    l2: float,
) -> list[np.ndarray]:
    """Minimise an L2-regularised loss with Adam, starting from zero weights.

    `grad_fn` returns the gradient of the unregularised loss for each weight array.
    """
    weights, first_moments, second_moments = (
        [np.zeros(shape) for shape in shapes] for _ in range(3)
    )
    for step in range(1, n_steps + 1):
        for weight, m, v, grad in zip(
            weights, first_moments, second_moments, grad_fn(*weights)
        ):
            grad = grad + l2 * weight
            m += 0.2 * (grad - m)
            v += 0.1 * (grad**2 - v)
            direction = m / (1 - 0.8**step) / (np.sqrt(v / (1 - 0.9**step)) + 1e-8)
            weight -= rate * (1 - (step - 1) / n_steps) * direction
    return weights


def build_feature_index(item_features: Iterable[Iterable[str]]) -> dict[str, int]:
    """Map each distinct feature name to an index, in sorted order."""
    return {
        name: index for index, name in enumerate(sorted(set().union(*item_features)))
    }


def to_sparse_indices(
    item_features: Iterable[Iterable[str]], feature_index: Mapping[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (item, feature) indices of a sparse binary matrix, skipping unknown features."""
    pairs = [
        (i, feature_index[name])
        for i, names in enumerate(item_features)
        for name in names
        if name in feature_index
    ]
    item_ids, feature_ids = np.array(pairs, np.int64).reshape(-1, 2).T
    return item_ids, feature_ids


def sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of `values` by group."""
    return np.stack(
        [np.bincount(groups, col, n_groups) for col in values.T], axis=1, dtype=float
    )


def normalise_rows(rows: np.ndarray) -> np.ndarray:
    """Scale every row to sum to one."""
    return rows / rows.sum(axis=1, keepdims=True)
