"""Forward-backward over many linear chains at once.

All chains are laid end to end, and each position carries a matrix of transition and
emission potentials; the first position of a chain has equal rows, so nothing passes
from one chain to the next. The long row of matrices is folded into a square whose
columns are multiplied in step, so one very long text costs no more than many short ones.
"""

from __future__ import annotations

import numpy as np


def _running_products(matrices: np.ndarray) -> np.ndarray:
    """For a (steps, columns, K, K) stack: product of each column's matrices so far, scaled."""
    products = np.empty_like(matrices)
    products[0] = matrices[0]
    for step in range(1, len(matrices)):
        grown = products[step - 1] @ matrices[step]
        products[step] = grown / grown.max(axis=(1, 2), keepdims=True)
    return products


def _running_vectors(matrices: np.ndarray) -> np.ndarray:
    """v[t] = v[t - 1] @ matrices[t] for every t, scaled to sum 1, from an even start."""
    count, states = len(matrices), matrices.shape[1]
    columns = max(1, int(np.sqrt(count)))
    steps = -(-count // columns)
    square = np.broadcast_to(np.eye(states), (columns * steps, states, states)).copy()
    square[:count] = matrices
    products = _running_products(square.reshape(columns, steps, states, states).swapaxes(0, 1).copy())
    enter, vector = np.empty((columns, states)), np.full(states, 1 / states)
    for column in range(columns):
        enter[column] = vector
        vector = vector @ products[-1, column]
        vector = vector / vector.sum()
    vectors = np.einsum("cj,scjk->csk", enter, products).reshape(-1, states)[:count]
    return vectors / vectors.sum(axis=1, keepdims=True)


def marginals(emissions: np.ndarray, transitions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities (N, K) of every position, and expected transition counts (K, K).

    emissions: log-potentials (N, K); transitions: log-potentials (K, K); first: whether a
    position starts a chain."""
    if not len(emissions):
        return emissions.copy(), np.zeros_like(transitions)
    local = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    passing = np.where(first[:, None, None], 1.0, np.exp(transitions)[None])
    matrices = passing * local[:, None, :]
    forward = _running_vectors(matrices)
    after = np.ones_like(forward) / forward.shape[1]
    if len(emissions) > 1:
        after[:-1] = _running_vectors(matrices[:0:-1].transpose(0, 2, 1))[::-1]
    states = forward * after
    states /= states.sum(axis=1, keepdims=True)
    pairs = forward[:-1, :, None] * matrices[1:] * after[1:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return states, pairs[~first[1:]].sum(axis=0)
