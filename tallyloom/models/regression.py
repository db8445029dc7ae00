"""Per-series ridge regression and gradient-boosted tree models that predict the target from its features."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, struct

from tallyloom.models.boosting import TreeEnsemble, fit_predict_trees, fit_trees
from tallyloom.models.per_series import map_series
from tallyloom.models.scaling import Scaler, input_vector_sql
from tallyloom.operators.features import model_inputs
from tallyloom.operators.ordering import with_rank
from tallyloom.operators.series import SeriesSpec

# Short model names, used as prefixes for the output columns.
RIDGE = "lr"
GRADIENT_BOOSTING = "gb"
ALL_MODELS = (RIDGE, GRADIENT_BOOSTING)

RIDGE_PENALTY = 10.0

# Schema of the model parameters persisted per series. Tree arrays are flattened, one tree after another.
_MODEL_COLUMN_TYPES = {
    "mean": "array<double>",
    "deviation": "array<double>",
    "intercept": "double",
    "weights": "array<double>",
    "tree_count": "int",
    "split_inputs": "array<int>",
    "thresholds": "array<double>",
    "leaves": "array<double>",
}


def predict(
    matrix: DataFrame,
    spec: SeriesSpec,
    models: Sequence[str],
    *,
    keep: Sequence[str] = (),
    last_row_only: bool = False,
    scale_on_training_rows: bool = False,
) -> DataFrame:
    """Fit each model on the ``train`` split of each series in the feature matrix and return predictions.

    Each model adds two columns. ``<name>`` holds the prediction for every row. ``<name>_raw`` holds the
    prediction for the series' last row from unclipped inputs, and is the basis for forecasts.
    The scaler is fitted on the whole series unless ``scale_on_training_rows`` is set.
    """
    return map_series(
        matrix,
        spec,
        partial(
            _fit_and_predict,
            models=models,
            scale_on_training_rows=scale_on_training_rows,
            cap=spec.input_cap,
        ),
        _model_argument_exprs(spec),
        ", ".join(f"{model} double, {model}_raw double" for model in models),
        keep=["split_name", spec.target, *keep],
        last_row_only=last_row_only,
    ).withColumnRenamed(spec.target, "actual")


def fit_models(matrix: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Fit both ``predict`` models per series and return their parameters and scaler statistics as storable columns."""

    def fit(inputs: np.ndarray, target: np.ndarray, is_training: np.ndarray) -> dict:
        scaler = Scaler.fit(inputs, spec.input_cap)
        train_data = (
            scaler.standardize(scaler.clip(inputs))[is_training],
            target[is_training],
        )
        (intercept, weights), (trees, _) = _fit_ridge(*train_data), fit_trees(
            *train_data
        )
        params = {
            "mean": scaler.mean,
            "deviation": scaler.deviation,
            "intercept": intercept,
            "weights": weights,
        }
        return (
            params
            | {"tree_count": len(trees.leaves)}
            | {name: array.ravel() for name, array in vars(trees).items()}
        )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MODEL_COLUMN_TYPES.items()
    )
    models = map_series(
        matrix,
        spec,
        fit,
        _model_argument_exprs(spec),
        schema,
        keep=["row_count"],
        last_row_only=True,
    )
    return models.withColumnsRenamed(
        {"cal_date": "trained_up_to", "row_count": "trained_rows"}
    )


def apply_models(df: DataFrame) -> DataFrame:
    """Add both models' raw predictions. Requires unclipped ``inputs`` and the columns from ``fit_models``."""

    def score_row(row: dict) -> dict:
        arrays = {name: np.asarray(value) for name, value in row.items()}
        scaled = Scaler(
            -np.inf, np.inf, arrays["mean"], arrays["deviation"]
        ).standardize(arrays["inputs"][None])
        trees = TreeEnsemble(
            *(
                arrays[name].reshape(row["tree_count"], -1)
                for name in ("split_inputs", "thresholds", "leaves")
            )
        )
        return {
            RIDGE: float(arrays["intercept"] + scaled[0] @ arrays["weights"]),
            GRADIENT_BOOSTING: float(trees.predict(scaled)[0]),
        }

    @arrow_udf(f"{RIDGE} double, {GRADIENT_BOOSTING} double")
    def score(batch: pa.Array) -> pa.Array:
        return pa.array(
            [score_row(row.as_py()) for row in batch],
            pa.struct(dict.fromkeys(ALL_MODELS, pa.float64())),
        )

    scored = df.withColumn("scores", score(struct("inputs", *_MODEL_COLUMN_TYPES)))
    return scored.withColumns(
        {f"{model}_raw": col("scores")[model] for model in ALL_MODELS}
    ).drop("scores", *_MODEL_COLUMN_TYPES)


def feature_importance(matrix: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Rank each series' features by their share of the boosted trees' total gain (training error reduction)."""

    def compute_importances(
        inputs: np.ndarray, target: np.ndarray, is_training: np.ndarray
    ) -> dict:
        scaler = Scaler.fit(inputs, spec.input_cap)
        return {
            "shares": fit_predict_trees(
                scaler.standardize(scaler.clip(inputs)), target[is_training]
            )[1]
        }

    fitted = map_series(
        matrix,
        spec,
        compute_importances,
        _model_argument_exprs(spec),
        "shares array<double>",
        last_row_only=True,
    )
    map_entries = ", ".join(
        f"'{name}', shares[{i}]" for i, name in enumerate(model_inputs(spec))
    )
    importances = fitted.selectExpr(
        *spec.keys, f"explode(map({map_entries})) AS (feature, importance)"
    )
    return with_rank(importances, desc("importance"), "feature", within=spec.keys)


def _model_argument_exprs(spec: SeriesSpec) -> dict[str, str]:
    return {
        "inputs": input_vector_sql(spec),
        "target": f"double({spec.target})",
        "is_training": "split_name <=> 'train'",
    }


def _fit_and_predict(
    inputs: np.ndarray,
    target: np.ndarray,
    is_training: np.ndarray,
    *,
    models: Sequence[str],
    scale_on_training_rows: bool,
    cap: float,
) -> dict:
    scaler = Scaler.fit(inputs[is_training] if scale_on_training_rows else inputs, cap)
    scaled = scaler.standardize(np.concatenate([scaler.clip(inputs), inputs[-1:]]))
    train_target, results = target[is_training], {}
    for model in models:
        predictions = (
            _fit_predict_ridge(scaled, train_target)
            if model == RIDGE
            else fit_predict_trees(scaled, train_target)[0]
        )
        results |= {model: predictions[:-1], f"{model}_raw": predictions[-1]}
    return results


def _fit_predict_ridge(inputs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit on the first ``len(target)`` rows and return predictions for all rows."""
    intercept, weights = _fit_ridge(inputs[: len(target)], target)
    return intercept + inputs @ weights


def _fit_ridge(inputs: np.ndarray, target: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the ridge intercept and weights. The data is centred so the intercept is not penalised."""
    input_means = inputs.mean(axis=0)
    target_mean = target.mean()
    centered = inputs - input_means
    weights = np.linalg.solve(
        centered.T @ centered + RIDGE_PENALTY * np.eye(len(input_means)),
        centered.T @ (target - target_mean),
    )
    return target_mean - input_means @ weights, weights
