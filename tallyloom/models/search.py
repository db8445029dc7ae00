"""Derivative-free minimisation of a loss function over two bounded parameters."""

from collections.abc import Callable

import numpy as np

_COARSE_STEP = 0.1
_REFINEMENTS = 3
_SUBDIVISIONS = 5


def grid_search(
    loss: Callable[[np.ndarray, np.ndarray], np.ndarray],
    lower_bound: float,
    upper_bound: float,
) -> tuple[float, float]:
    """Return the parameter pair with the lowest loss from a coarse-to-fine grid search starting at step 0.1.

    ``loss`` is vectorised over the grid, so a recursion over time runs once per grid, not per pair.
    Each grid contains the best pair so far, so refinement never increases the loss.
    """
    best_params, step, radius = (
        (0.0, 0.0),
        _COARSE_STEP,
        int(np.ceil(max(-lower_bound, upper_bound) / _COARSE_STEP)),
    )
    for _ in range(_REFINEMENTS + 1):
        offsets = step * np.arange(-radius, radius + 1)
        axes = [
            np.unique((center + offsets).clip(lower_bound, upper_bound))
            for center in best_params
        ]
        grid_x, grid_y = (grid.ravel() for grid in np.meshgrid(*axes))
        best_index = np.nan_to_num(loss(grid_x, grid_y), nan=np.inf).argmin()
        best_params, step, radius = (
            (float(grid_x[best_index]), float(grid_y[best_index])),
            step / _SUBDIVISIONS,
            _SUBDIVISIONS,
        )
    return best_params
