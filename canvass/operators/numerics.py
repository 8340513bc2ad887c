"""NumPy routines for the small, fixed-size computations that the graph and regression operators run on executors."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def label_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each zero-based node with the smallest node in its component, given edges between ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _project_onto_simplex(matrix: np.ndarray) -> np.ndarray:
    """Return the closest matrix whose rows are non-negative and sum to 1."""
    descending = -np.sort(-matrix, axis=1)
    thresholds = (descending.cumsum(axis=1) - 1) / np.arange(1, matrix.shape[1] + 1)
    return np.maximum(matrix - thresholds.max(axis=1, keepdims=True), 0)


def solve_row_stochastic_least_squares(
    xtx: np.ndarray, xty: np.ndarray, tolerance: float, steps: int = 200_000
) -> np.ndarray:
    """Return the row-stochastic matrix R that minimizes ``||XR - Y||^2``, given X'X and X'Y.

    Runs accelerated projected gradient descent until the duality gap proves that the objective is within
    ``tolerance`` of its minimum. Raises ``ArithmeticError`` if it does not converge in ``steps`` iterations.
    """
    step_size = 1 / max(np.linalg.eigvalsh(xtx)[-1], 1e-12)
    rates = lookahead = np.full(xty.shape, 1 / xty.shape[1])
    for step in range(steps):
        gradient = 2 * (xtx @ rates - xty)
        if (gradient * rates).sum() - gradient.min(axis=1).sum() <= tolerance:
            return rates
        previous_rates = rates
        rates = _project_onto_simplex(lookahead - step_size * (xtx @ lookahead - xty))
        lookahead = rates + step / (step + 3) * (rates - previous_rates)
    raise ArithmeticError(f"the rates did not converge in {steps} steps")
