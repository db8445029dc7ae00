"""Non-seasonal ARIMA models with automatic order selection per series.

The search follows Hyndman and Khandakar (2008): difference until the KPSS test passes, then step
through neighbouring ``(p, q)`` while the AIC improves. Candidates are fitted by conditional least
squares over the full stationary and invertible region. Only undifferenced models include a mean.
"""

from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame

from tallyloom.models.arima_fallback import FALLBACK_ORDER, fit_fallback
from tallyloom.models.per_series import map_series
from tallyloom.models.stationarity import is_level_stationary
from tallyloom.operators.series import SeriesSpec
from tallyloom.operators.splits import MIN_FITTED_ROWS, MIN_TRAINING_ROWS

MAX_LAG_ORDER = 10
MAX_DIFFERENCES = 3

# Minimum observations per coefficient for a candidate order. With fewer, the AIC rewards overfitting.
MIN_VALUES_PER_TERM = 3

# A fit that is still improving after this many iterations is reported as unconverged.
MAX_STEPS = 2000

_INITIAL_ORDERS = ((0, 0), (1, 0), (0, 1), (2, 2))
_CONVERGENCE_TOLERANCE = 1e-6

# The fit has converged if a step fails to reduce the error even with this much damping.
_MAX_DAMPING = 1e10

_RECURSION_BLOCK = 32
_BLOCK_LAGS = np.subtract.outer(
    np.arange(_RECURSION_BLOCK, 2 * _RECURSION_BLOCK), np.arange(2 * _RECURSION_BLOCK)
)


def select_orders(series_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return each series' selected ``p, d, q`` and ``aic``. ``status`` is ``ok``, ``unconverged`` or ``fallback``."""
    arg_exprs = {"values": f"double({spec.target})"}
    result_ddl = "status string, p int, d int, q int, aic double"
    return map_series(
        series_df, spec, _select_order, arg_exprs, result_ddl, last_row_only=True
    ).drop("cal_date")


def backtest(split_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return predictions from a model selected and fitted on the training rows only.

    Training rows get one-step-ahead predictions. Test rows are forecast from the end of the training period.
    ``status`` is ``ok``, ``unconverged``, ``fallback`` (the default order was used), ``short`` or ``failed``.
    """
    return map_series(
        split_df,
        spec,
        _backtest_series,
        {"values": f"double({spec.target})", "is_training": "split_name = 'train'"},
        "prediction double, status string, p int, d int, q int",
        keep=["split_name", spec.target],
    ).withColumnRenamed(spec.target, "actual")


@dataclass(frozen=True)
class _ArmaModel:
    ar: np.ndarray
    ma: np.ndarray
    errors: np.ndarray
    status: str = "ok"

    @property
    def squared_error(self) -> float:
        return self.errors @ self.errors

    @property
    def aic(self) -> float:
        variance = max(self.squared_error / len(self.errors), np.finfo(float).tiny)
        return len(self.errors) * (np.log(2 * np.pi * variance) + 1) + 2 * (
            len(self.ar) + len(self.ma) + 1
        )


def _select_order(values: np.ndarray) -> dict:
    best_fit = _find_best_model(values) if len(values) >= MIN_TRAINING_ROWS else None
    if best_fit is None:
        return {"status": "fallback", **FALLBACK_ORDER}
    diff_order, model = best_fit
    return {
        "status": model.status,
        "p": len(model.ar),
        "d": diff_order,
        "q": len(model.ma),
        "aic": model.aic,
    }


def _backtest_series(values: np.ndarray, is_training: np.ndarray) -> dict:
    if len(values) < MIN_TRAINING_ROWS or is_training.sum() < MIN_FITTED_ROWS:
        return {"status": "short"}
    y_train = values[is_training]
    if best_fit := _find_best_model(y_train):
        diff_order, model = best_fit
        result = {
            "status": model.status,
            "p": len(model.ar),
            "d": diff_order,
            "q": len(model.ma),
        }
        fitted = y_train - np.concatenate([np.full(diff_order, np.nan), model.errors])
        prediction = np.concatenate(
            [fitted, _forecast(y_train, diff_order, model, len(values) - len(y_train))]
        )
    else:
        result = {"status": "fallback", **FALLBACK_ORDER}
        prediction = fit_fallback(values, is_training)["prediction"]
    if not np.isfinite(prediction[~is_training]).all():
        return {"status": "failed"}
    return result | {"prediction": prediction}


def _find_best_model(values: np.ndarray) -> tuple[int, _ArmaModel] | None:
    """Return the differencing order and the best ARMA fit to the differenced series, or None on a numerical error."""
    try:
        with np.errstate(over="raise", invalid="raise", divide="raise"):
            stationary_orders = (
                d
                for d in range(MAX_DIFFERENCES)
                if is_level_stationary(np.diff(values, d))
            )
            diff_order = next(stationary_orders, MAX_DIFFERENCES)
            return diff_order, _stepwise_search(
                _difference_and_center(values, diff_order)
            )
    except (FloatingPointError, np.linalg.LinAlgError):
        return None


def _difference_and_center(values: np.ndarray, diff_order: int) -> np.ndarray:
    if diff_order:
        return np.diff(values, diff_order)
    # Subtract the first value so that a constant series leaves no rounding noise for the model to fit.
    offsets = values - values[0]
    return offsets - offsets.mean()


def _stepwise_search(series: np.ndarray) -> _ArmaModel:
    def is_valid_order(p: int, q: int) -> bool:
        return (
            0 <= p <= MAX_LAG_ORDER
            and 0 <= q <= MAX_LAG_ORDER
            and (p + q) * MIN_VALUES_PER_TERM <= len(series)
        )

    models: dict[tuple[int, int], _ArmaModel] = {}
    candidates = _INITIAL_ORDERS
    while untried := [
        order for order in candidates if order not in models and is_valid_order(*order)
    ]:
        models |= {order: _fit_arma(series, *order) for order in untried}
        p, q = min(models, key=lambda order: models[order].aic)
        candidates = product((p - 1, p, p + 1), (q - 1, q, q + 1))
    return models[p, q]


def _fit_arma(series: np.ndarray, p: int, q: int) -> _ArmaModel:
    """Fit ARMA(p, q) by Levenberg-Marquardt from zero coefficients, rejecting steps that leave the stable region."""
    model = _ArmaModel(np.zeros(p), np.zeros(q), series)
    damping = 1e-3
    if p + q == 0 or not series.any():
        return model
    jacobian = _negative_error_jacobian(series, model)
    for _ in range(MAX_STEPS):
        damped_hessian = jacobian @ jacobian.T + damping * model.squared_error * np.eye(
            p + q
        )
        step = np.linalg.solve(damped_hessian, jacobian @ model.errors)
        ar, ma = model.ar + step[:p], model.ma + step[p:]
        stable = _is_stable(-ar) and _is_stable(ma)
        trial = (
            _ArmaModel(
                ar, ma, _invert_ma(np.convolve(series, [1, *-ar])[: len(series)], ma)
            )
            if stable
            else model
        )
        if trial.squared_error >= model.squared_error:
            if damping > _MAX_DAMPING:
                return model
            damping *= 8
            continue
        if trial.squared_error > (1 - _CONVERGENCE_TOLERANCE) * model.squared_error:
            return trial
        model = trial
        damping = max(damping / 4, 1 / _MAX_DAMPING)
        jacobian = _negative_error_jacobian(series, trial)
    return replace(model, status="unconverged")


def _negative_error_jacobian(series: np.ndarray, model: _ArmaModel) -> np.ndarray:
    """Return the negative Jacobian of the residuals, with one row per coefficient."""
    filtered_signals = _invert_ma(np.stack([series, model.errors]), model.ma)
    return np.array(
        [
            np.concatenate([np.zeros(lag), signal[:-lag]])
            for signal, order in zip(filtered_signals, (len(model.ar), len(model.ma)))
            for lag in range(1, order + 1)
        ]
    )


def _invert_ma(values: np.ndarray, ma: np.ndarray) -> np.ndarray:
    """Apply the inverse MA filter to recover the shocks from ``values``, assuming zero pre-sample shocks.

    Solves the recursion ``shock[t] = value[t] - ma @ earlier shocks`` one block of time steps at a time.
    """
    if not ma.any():
        return values
    weights = np.concatenate(([1], ma, np.zeros(3 * _RECURSION_BLOCK)))[_BLOCK_LAGS]
    inverse_filter = np.linalg.inv(weights[:, _RECURSION_BLOCK:]).T
    prev_block_weights = weights[:, :_RECURSION_BLOCK].T @ inverse_filter

    *batch_shape, length = values.shape
    padded = np.concatenate(
        (values, np.zeros((*batch_shape, -length % _RECURSION_BLOCK))), axis=-1
    )
    shocks = padded.reshape(*batch_shape, -1, _RECURSION_BLOCK) @ inverse_filter
    for prev_block, block in pairwise(np.moveaxis(shocks, -2, 0)):
        block -= prev_block @ prev_block_weights
    return shocks.reshape(*batch_shape, -1)[..., :length]


def _is_stable(coefficients: np.ndarray) -> bool:
    return np.abs(np.roots([1, *coefficients])).max(initial=0) < 1


def _forecast(
    y_train: np.ndarray, diff_order: int, model: _ArmaModel, horizon: int
) -> np.ndarray:
    n_obs = len(model.errors)
    series, errors = (
        np.pad(x, (0, horizon))
        for x in (_difference_and_center(y_train, diff_order), model.errors)
    )
    for t in range(n_obs, n_obs + horizon):
        series[t] = model.ar[::-1] @ series[t - len(model.ar) : t]
        series[t] += model.ma[::-1] @ errors[t - len(model.ma) : t]
    forecast = series[n_obs:] if diff_order else series[n_obs:] + y_train.mean()
    for d in reversed(range(diff_order)):
        forecast = np.diff(y_train, d)[-1] + forecast.cumsum()
    return forecast
