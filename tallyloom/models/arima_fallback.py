"""Fallback for when no order is selected: ARIMA(1,1,1) without a constant, fitted by exact maximum likelihood."""

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.models.per_series import map_series
from tallyloom.models.search import grid_search
from tallyloom.operators.series import SeriesSpec

FALLBACK_ORDER = {"p": 1, "d": 1, "q": 1}

_MAX_COEFFICIENT = 0.999


def backtest(split_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return each row's ``prediction``, with the ``phi`` and ``theta`` fitted on its series' training rows."""
    return map_series(
        split_df,
        spec,
        fit_fallback,
        {"values": f"double({spec.target})", "is_training": "split_name = 'train'"},
        "prediction double, phi double, theta double",
        keep=["split_name", spec.target],
    ).withColumnRenamed(spec.target, "actual")


def fit_fallback(values: np.ndarray, is_training: np.ndarray) -> dict:
    """Fit the model, predict training rows one step ahead, and forecast later rows from the last training row."""
    y_train = values[is_training]
    diffs = np.diff(y_train)

    def deviance(phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
        predicted_diffs, variances = _innovations(diffs, phi, theta)
        noise_variance = (
            (diffs[:, None] - predicted_diffs[:-1]) ** 2 / variances[:-1]
        ).mean(axis=0)
        return len(diffs) * np.log(noise_variance) + np.log(variances[:-1]).sum(axis=0)

    phi, theta = (
        grid_search(deviance, -_MAX_COEFFICIENT, _MAX_COEFFICIENT)
        if diffs.any()
        else (0.0, 0.0)
    )
    predicted_diffs = _innovations(diffs, np.array([phi]), np.array([theta]))[0][:, 0]
    forecast_diffs = predicted_diffs[-1] * phi ** np.arange(len(values) - len(y_train))
    prediction = np.concatenate(
        [
            [np.nan],
            y_train[:-1] + predicted_diffs[:-1],
            y_train[-1] + forecast_diffs.cumsum(),
        ]
    )
    return {"prediction": prediction, "phi": phi, "theta": theta}


def _innovations(
    diffs: np.ndarray, phi: np.ndarray, theta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-step-ahead predictions of ``diffs`` and their error variances, indexed by (time, candidate).

    Uses the innovations algorithm of Brockwell and Davis, with variances in units of the noise variance.
    Both arrays have ``len(diffs) + 1`` rows.
    """
    predicted_diffs, variances = np.zeros((2, len(diffs) + 1, len(phi)))
    variances[0] = (1 + 2 * phi * theta + theta**2) / (1 - phi**2)
    for t, diff in enumerate(diffs):
        gain = theta / variances[t]
        predicted_diffs[t + 1] = phi * diff + gain * (diff - predicted_diffs[t])
        variances[t + 1] = 1 + theta * (theta - gain)
    return predicted_diffs, variances
