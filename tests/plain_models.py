"""Textbook reference models that process one time series at a time in pandas, used to verify the Spark jobs."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.series import METRICS, SeriesSpec
from tallyloom.plans.series_sql import DAILY_SERIES_ALL_SLICES
from tests.support import query_duckdb

NAMED_SERIES_SPEC = SeriesSpec(keys=("name",))


def create_named_series_df(
    spark: SparkSession, revenues: Mapping[str | None, Sequence[float]]
) -> DataFrame:
    """Create time series matching ``NAMED_SERIES_SPEC``, with one observation every two days."""
    rows = [
        (name, date(2020, 1, 1) + timedelta(2 * n), float(revenue), n % 5, 1)
        for name, values in revenues.items()
        for n, revenue in enumerate(values)
    ]
    schema = "name string, cal_date date, daily_revenue double, daily_quantity bigint, nr_orders bigint"
    return spark.createDataFrame(rows, schema)


def iter_series(
    data_dir: str, min_rows: int = 10
) -> Iterator[tuple[dict, pd.DataFrame]]:
    """Yield the keys and daily observations of each series with at least ``min_rows`` rows."""
    daily_pdf = pd.DataFrame(
        query_duckdb(data_dir, DAILY_SERIES_ALL_SLICES)
    ).sort_values("cal_date")
    for (region, category), series_pdf in daily_pdf.groupby(
        ["region_name", "category"]
    ):
        if len(series_pdf) >= min_rows:
            yield {"region_name": region, "category": category}, series_pdf.reset_index(
                drop=True
            )


def training_size(series: Sequence) -> int:
    return len(series) * 4 // 5


def build_features(
    series_pdf: pd.DataFrame,
    metric: str = "daily_revenue",
    lags: Sequence = (7, 14, 30, 60, 90),
) -> np.ndarray:
    """Build the feature matrix. The last seven columns are calendar features."""
    x = series_pdf[metric].astype(float)
    dates = pd.to_datetime(series_pdf.cal_date).dt
    columns = [series_pdf[other] for other in METRICS if other != metric]
    columns += [x.shift(k) for k in lags]
    columns += [x.rolling(k).apply(np.mean, raw=True) for k in (7, 14, 30, 60)]
    columns += [x.ewm(span=k).mean() for k in (7, 30)]
    columns += [
        x.rolling(k).apply(lambda values: values.std(ddof=1), raw=True) for k in (7, 30)
    ]
    columns += [x / x.shift(k) - 1 for k in (7, 30)]
    columns += [
        range(len(x)),
        dates.weekday,
        dates.month,
        dates.quarter,
        dates.day,
        dates.dayofyear,
        dates.weekday > 4,
    ]
    return np.nan_to_num(np.column_stack(columns), posinf=0, neginf=0)


def preprocess_features(inputs: np.ndarray, fit_rows: int | None = None) -> np.ndarray:
    """Clip and standardize the features, appending a standardized but unclipped copy of the last row."""
    q1, q3 = np.percentile(inputs[:fit_rows], [25, 75], axis=0)
    clipped = np.clip(
        inputs,
        np.maximum(q1 - 3 * (q3 - q1), -1e6),
        np.minimum(q3 + 3 * (q3 - q1), 1e6),
    )
    mean = clipped[:fit_rows].mean(axis=0)
    std = clipped[:fit_rows].std(axis=0)
    return (np.vstack([clipped, inputs[-1]]) - mean) / np.where(
        std < 1e-9 * abs(mean).clip(1), np.inf, std
    )


def fit_ridge(inputs: np.ndarray, target: Sequence[float]) -> np.ndarray:
    """Fit ridge regression as least squares with one L2 penalty row per feature weight, and return predictions."""
    design = np.column_stack([np.ones(len(inputs)), inputs])
    penalty_rows = np.sqrt(10) * np.eye(design.shape[1])[1:]
    weights = np.linalg.lstsq(
        np.vstack([design[: len(target)], penalty_rows]),
        [*target, *[0] * len(penalty_rows)],
    )[0]
    return design @ weights


def ridge_forecast(series_pdf: pd.DataFrame, metric: str = "daily_revenue") -> dict:
    x = series_pdf[metric].astype(float)
    raw = fit_ridge(
        preprocess_features(build_features(series_pdf, metric)),
        x.iloc[: training_size(x)],
    )[-1]
    lower = x.mean() - 3 * x.std()
    upper = x.mean() + 3 * x.std()
    return {
        "lower_bound": lower,
        "upper_bound": upper,
        "lr_raw": raw,
        "lr_forecast": np.clip(raw, lower, upper),
    }


def compute_metrics(actual: Sequence[float], predicted: Sequence[float]) -> dict:
    actual = np.asarray(actual)
    errors = actual - predicted
    return {
        "r2": (
            1 - (errors**2).sum() / ((actual - actual.mean()) ** 2).sum()
            if np.ptp(actual)
            else None
        ),
        "mae": abs(errors).mean(),
        "mape": (
            abs(errors[actual != 0] / actual[actual != 0]).mean()
            if actual.any()
            else None
        ),
    }


def fit_predict_boosted_trees(inputs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit gradient-boosted trees with exhaustive split search and return the in-sample predictions."""

    def fit_predict_tree(
        features: np.ndarray, residuals: np.ndarray, depth: int
    ) -> np.ndarray:
        splits = [
            column <= threshold
            for column in features.T
            for threshold in np.unique(column)[:-1]
        ]
        fitted = np.full(len(features), residuals.mean())
        if depth < 5 and len(features) >= 10 and splits:
            left = max(
                splits,
                key=lambda split: sum(
                    residuals[mask].sum() ** 2 / mask.sum() for mask in (split, ~split)
                ),
            )
            for child_mask in (left, ~left):
                fitted[child_mask] = fit_predict_tree(
                    features[child_mask], residuals[child_mask], depth + 1
                )
        return fitted

    predictions = np.full(len(target), target.mean())
    for _ in range(100):
        predictions += 0.05 * fit_predict_tree(inputs, target - predictions, 0)
    return predictions


def holt_fitted_values(
    values: Sequence[float], alpha: float, beta: float, level: float, slope: float
) -> np.ndarray:
    fitted = []
    for value in values:
        fitted.append(level + slope)
        new_level = alpha * value + (1 - alpha) * fitted[-1]
        level, slope = new_level, beta * (new_level - level) + (1 - beta) * slope
    return np.array(fitted)


def dickey_fuller(x: np.ndarray) -> dict:
    diffs = np.diff(x)

    def fit_ols(lags: int, start: int) -> tuple[float, float]:
        design = np.array(
            [[1, x[t], *diffs[t - lags : t]] for t in range(start, len(diffs))]
        )
        weights, (rss,), *_ = np.linalg.lstsq(design, diffs[start:])
        num_obs, num_params = design.shape
        variance = rss / (num_obs - num_params) * np.linalg.inv(design.T @ design)[1, 1]
        return num_obs * np.log(rss / num_obs) + 2 * num_params, weights[1] / np.sqrt(
            variance
        )

    max_lag = min(int(np.ceil(12 * (len(x) / 100) ** 0.25)), len(x) // 2 - 2)
    lags = min(range(max_lag + 1), key=lambda lags: fit_ols(lags, max_lag)[0])
    return {"used_lag": lags, "adf_statistic": fit_ols(lags, lags)[1]}


def arma_covariance(size: int, phi: float, theta: float) -> np.ndarray:
    """Return the covariance matrix of an ARMA(1,1) process with unit noise variance."""
    lags = abs(np.subtract.outer(range(size), range(size)))
    off_diagonal = (1 + phi * theta) * (phi + theta) * phi ** (lags - 1).clip(0)
    return np.where(lags == 0, 1 + 2 * phi * theta + theta**2, off_diagonal) / (
        1 - phi**2
    )


def arma_log_likelihood(diffs: np.ndarray, phi: float, theta: float) -> float:
    covariance = arma_covariance(len(diffs), phi, theta)
    noise_variance = diffs @ np.linalg.solve(covariance, diffs) / len(diffs)
    return -(len(diffs) * np.log(noise_variance) + np.linalg.slogdet(covariance)[1]) / 2
