"""Outlier clipping and standardisation of model inputs, per feature and per series."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.models.per_series import map_series
from tallyloom.operators.features import model_inputs
from tallyloom.operators.gaps import INVALID_INPUT_MESSAGE
from tallyloom.operators.series import SeriesSpec
from tallyloom.storage import Workspace

# Values are clipped this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3

# Inputs whose standard deviation relative to the mean is below this are treated as constant (rounding noise only).
CONSTANT_TOLERANCE = 1e-9

CAPPED_SERIES_MESSAGE = (
    "Series with daily values beyond input_cap, which flattens their features"
)

_SCALER_SCHEMA = "lower array<double>, upper array<double>, mean array<double>, deviation array<double>"


@dataclass(frozen=True)
class Scaler:
    """Per-input clipping bounds, with the mean and population standard deviation (0 if constant) after clipping."""

    lower: np.ndarray
    upper: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    @classmethod
    def fit(cls, inputs: np.ndarray, cap: float) -> Self:
        """Fit a scaler. If an input lies entirely beyond ``cap``, its bounds cross and are swapped, flattening it."""
        if not np.isfinite(inputs).all():
            raise ValueError(INVALID_INPUT_MESSAGE)
        sorted_inputs = np.sort(inputs, axis=0)
        q1 = _quartile(sorted_inputs, 1)
        q3 = _quartile(sorted_inputs, 3)
        margin = IQR_MULTIPLIER * (q3 - q1)
        bounds = np.maximum(q1 - margin, -cap), np.minimum(q3 + margin, cap)
        lower = np.minimum(*bounds)
        upper = np.maximum(*bounds)
        clipped = inputs.clip(lower, upper)
        mean = clipped.sum(axis=0) / len(inputs)
        std = np.sqrt(((clipped - mean) ** 2).sum(axis=0) / len(inputs))
        std[std < CONSTANT_TOLERANCE * np.maximum(1, np.abs(mean))] = 0
        return cls(lower, upper, mean, std)

    def clip(self, inputs: np.ndarray) -> np.ndarray:
        return inputs.clip(self.lower, self.upper)

    def standardize(self, inputs: np.ndarray) -> np.ndarray:
        return np.divide(
            inputs - self.mean,
            self.deviation,
            out=np.zeros_like(inputs),
            where=self.deviation > 0,
        )


def input_vector_sql(spec: SeriesSpec) -> str:
    """Return SQL that assembles a row's inputs into an array, in ``model_inputs`` order."""
    return f"array({', '.join(model_inputs(spec))})"


def report_capped_series(
    series: DataFrame, spec: SeriesSpec, workspace: Workspace
) -> None:
    workspace.report(
        series.where(spec.beyond_cap).select(*spec.keys).distinct(),
        "capped_series",
        CAPPED_SERIES_MESSAGE,
    )


def clip_inputs(matrix: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Clip every input in the feature matrix to its bounds. The target is never clipped."""

    def clip(inputs: np.ndarray) -> dict:
        return {"clipped": Scaler.fit(inputs, spec.input_cap).clip(inputs)}

    clipped = map_series(
        matrix,
        spec,
        clip,
        {"inputs": input_vector_sql(spec)},
        "clipped array<double>",
        keep=[spec.target],
    )
    return _vector_to_columns(clipped, "clipped", spec)


def fit_scalers(matrix: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Fit one ``Scaler`` per series and return it as four array columns, each in ``model_inputs`` order."""

    def fit(inputs: np.ndarray) -> dict:
        return vars(Scaler.fit(inputs, spec.input_cap))

    scalers = map_series(
        matrix,
        spec,
        fit,
        {"inputs": input_vector_sql(spec)},
        _SCALER_SCHEMA,
        last_row_only=True,
    )
    return scalers.withColumnRenamed("cal_date", "fitted_up_to")


def apply_scalers(matrix: DataFrame, scalers: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Clip and standardise feature rows (e.g. for later dates) using each series' stored scaler."""
    scale_expr = "coalesce(try_divide(least(greatest(x, lower[n]), upper[n]) - mean[n], deviation[n]), 0D)"
    scaled_vector = expr(f"transform({input_vector_sql(spec)}, (x, n) -> {scale_expr})")
    return _vector_to_columns(
        matrix.join(scalers, list(spec.keys)).withColumn("scaled", scaled_vector),
        "scaled",
        spec,
    )


def _quartile(ordered: np.ndarray, quarters: int) -> np.ndarray:
    """Return a quartile of pre-sorted columns. Matches ``np.quantile``, whose overhead dominates on short series."""
    index, remainder = divmod(quarters * (len(ordered) - 1), 4)
    return ordered[index] + (ordered[index + bool(remainder)] - ordered[index]) * (
        remainder / 4
    )


def _vector_to_columns(
    rows: DataFrame, vector_column: str, spec: SeriesSpec
) -> DataFrame:
    input_exprs = (
        f"{vector_column}[{i}] AS {name}" for i, name in enumerate(model_inputs(spec))
    )
    return rows.selectExpr(*spec.keys, "cal_date", spec.target, *input_exprs)
