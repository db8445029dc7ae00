"""Holt's linear exponential smoothing, which updates a level and a slope from each day's prediction error."""

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.models.per_series import map_series
from tallyloom.models.search import grid_search
from tallyloom.operators.series import SeriesSpec

PARAMETERS = ("alpha", "beta", "start_level", "start_slope")


def smooth(
    split_df: DataFrame, spec: SeriesSpec, *, fit_on_training_rows: bool = False
) -> DataFrame:
    """Return each row's one-step-ahead ``prediction``, with the four ``PARAMETERS`` that minimize squared error.

    Parameters are fitted on the whole series, which makes test metrics in-sample, unless
    ``fit_on_training_rows`` is set. The fit is constrained to ``0 <= beta <= alpha <= 1``.
    """
    return map_series(
        split_df,
        spec,
        _fit_holt,
        {
            "values": f"double({spec.target})",
            "is_known": "split_name = 'train'" if fit_on_training_rows else "true",
        },
        ", ".join(f"{name} double" for name in ("prediction", *PARAMETERS)),
        keep=["split_name", spec.target],
    ).withColumnRenamed(spec.target, "actual")


def _fit_holt(values: np.ndarray, is_known: np.ndarray) -> dict:
    # Subtract the first value so that a constant series has errors of exactly zero.
    offsets = values - values[0]

    def squared_error(alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
        responses = _error_responses(offsets[is_known], alpha, beta)
        errors = np.einsum("tkc,kc->tc", responses, _solve_initial_state(responses))
        return np.where(beta <= alpha, (errors**2).sum(axis=0), np.inf)

    alpha, beta = grid_search(squared_error, 0.0, 1.0)
    responses = _error_responses(offsets, np.array([alpha]), np.array([beta]))
    weights = _solve_initial_state(responses[is_known])[:, 0]
    return {
        "prediction": values - responses[:, :, 0] @ weights,
        "alpha": alpha,
        "beta": beta,
        "start_level": values[0] + weights[1],
        "start_slope": weights[2],
    }


def _error_responses(
    values: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Return one-step-ahead errors indexed by (time, component, candidate).

    The components are the responses to the data, a unit initial level and a unit initial slope. The recursion
    is linear, so the errors for any initial state are a weighted sum of these three.
    """
    level, slope = np.zeros((2, 3, len(alpha)))
    level[1] = slope[2] = 1
    slope_gain = alpha * beta
    errors = np.zeros((len(values), 3, len(alpha)))
    errors[:, 0] = values[:, None]
    for error in errors:
        level += slope
        error -= level
        level += alpha * error
        slope += slope_gain * error
    return errors


def _solve_initial_state(responses: np.ndarray) -> np.ndarray:
    """Return each candidate's component weights: 1 for the data, then the least-squares initial level and slope."""
    by_candidate = responses.transpose(2, 1, 0)
    gram_matrices = by_candidate @ by_candidate.mT
    initial_state = -(
        np.linalg.pinv(gram_matrices[:, 1:, 1:]) @ gram_matrices[:, 1:, :1]
    )[:, :, 0]
    return np.vstack([np.ones(len(initial_state)), initial_state.T])
