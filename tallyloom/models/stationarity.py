"""Stationarity tests for time series: augmented Dickey-Fuller (ADF) and KPSS."""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame

from tallyloom.models.per_series import map_series
from tallyloom.operators.series import SeriesSpec
from tallyloom.operators.splits import MIN_TRAINING_ROWS

SIGNIFICANCE = 0.05

# MacKinnon's polynomial coefficients for a regression with a constant, lowest power first. They map the
# test statistic to the normal quantile of its p-value (1994), and 1 / rows to the critical values (2010).
_LOWEST_STATISTIC = -18.83
_TAIL_STATISTIC = -1.61
_HIGHEST_STATISTIC = 2.74
_TAIL_QUANTILE = (2.1659, 1.4412, 0.038269)
_BODY_QUANTILE = (1.7339, 0.93202, -0.12745, -0.010368)
_CRITICAL_VALUES = {
    "critical_1": (-3.43035, -6.5393, -16.786, -79.433),
    "critical_5": (-2.86154, -2.8903, -4.234, -40.04),
    "critical_10": (-2.56677, -1.5384, -2.809),
}

# 5% critical value of the KPSS level-stationarity test (Kwiatkowski, Phillips, Schmidt and Shin, 1992).
_KPSS_CRITICAL_VALUE = 0.463

# A column is treated as linearly dependent if it is this close, relative to its norm, to the span of the preceding ones.
_RANK_TOLERANCE = 1e-10


def run_adf_test(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series, with a constant and the lag order selected by AIC.

    ``status`` is ``ok``, ``short`` (too few rows), or ``failed`` (a regression is singular or fits perfectly).
    """
    schema = "status string, used_lag int, adf_statistic double, p_value double, is_stationary boolean, "
    schema += ", ".join(f"{name} double" for name in _CRITICAL_VALUES)
    argument_exprs = {"values": f"double({spec.target})"}
    return map_series(
        series, spec, _compute_adf, argument_exprs, schema, last_row_only=True
    ).drop("cal_date")


def is_level_stationary(values: np.ndarray) -> bool:
    """Return True if the KPSS test does not reject level stationarity."""
    if np.ptp(values) == 0:
        return True
    residuals = values - values.mean()
    n_obs = len(values)
    lags = min(int(4 * (n_obs / 100) ** 0.25), n_obs - 1)
    long_run_sum_squares = residuals @ residuals + 2 * sum(
        (1 - lag / (lags + 1)) * (residuals[lag:] @ residuals[:-lag])
        for lag in range(1, lags + 1)
    )
    return (
        residuals.cumsum() ** 2
    ).sum() <= _KPSS_CRITICAL_VALUE * n_obs * long_run_sum_squares


def _compute_adf(values: np.ndarray) -> dict:
    if len(values) < MIN_TRAINING_ROWS:
        return {"status": "short"}
    max_lags = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) // 2 - 2)

    # In the QR decomposition of [regressors, response], the last column of R holds each regressor's
    # incremental contribution, so one factorisation gives the residual sum of squares for every lag order.
    design = _build_design_matrix(values, max_lags)
    r_factor = np.linalg.qr(design, mode="r")
    if (
        np.abs(r_factor.diagonal()) <= _RANK_TOLERANCE * np.linalg.norm(design, axis=0)
    ).any():
        return {"status": "failed"}
    rss_by_lag = (r_factor[::-1, -1] ** 2).cumsum()[::-1][2:]
    lags = int(
        np.argmin(len(design) * np.log(rss_by_lag) + 2 * np.arange(max_lags + 1))
    )

    # Make the lagged level the last regressor so its t-statistic can be computed from R's bottom-right block.
    design = _build_design_matrix(values, lags)[:, [0, *range(2, lags + 2), 1, -1]]
    (r_xx, r_xy), (_, r_yy) = np.linalg.qr(design, mode="r")[-2:, -2:]
    statistic = np.sign(r_xx) * r_xy / abs(r_yy) * math.sqrt(len(design) - lags - 2)

    p_value = _p_value(statistic)
    return {
        "status": "ok",
        "used_lag": lags,
        "adf_statistic": statistic,
        "p_value": p_value,
        "is_stationary": p_value < SIGNIFICANCE,
    } | {
        name: polyval(1 / len(design), coefficients)
        for name, coefficients in _CRITICAL_VALUES.items()
    }


def _build_design_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Build the ADF matrix: constant, lagged level, ``lags`` lagged differences, and first difference (the response)."""
    lagged_diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    return np.column_stack(
        [
            np.ones(len(lagged_diffs)),
            values[lags:-1],
            lagged_diffs[:, 1:],
            lagged_diffs[:, 0],
        ]
    )


def _p_value(statistic: float) -> float:
    if statistic < _LOWEST_STATISTIC:
        return 0.0
    if statistic > _HIGHEST_STATISTIC:
        return 1.0
    quantile = polyval(
        statistic, _TAIL_QUANTILE if statistic <= _TAIL_STATISTIC else _BODY_QUANTILE
    )
    return math.erfc(-quantile / math.sqrt(2)) / 2
