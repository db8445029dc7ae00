"""Evaluation metrics per model and series. Input series come from ``splits.split_trainable_series``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, greatest, stddev_pop

from tallyloom.functions.scores import mae, mape, r2
from tallyloom.models import arima, holt
from tallyloom.models.regression import ALL_MODELS, predict
from tallyloom.operators.features import build_feature_matrix
from tallyloom.operators.series import SeriesSpec
from tallyloom.operators.splits import expanding_folds

_HOLDOUT_SCORES = {
    "train_r2": (r2, "train"),
    "test_r2": (r2, "test"),
    "train_mae": (mae, "train"),
    "test_mae": (mae, "test"),
    "test_mape": (mape, "test"),
}


def score_splits(predictions_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Compute metrics for the ``prediction`` column per series and split."""
    return predictions_df.groupBy(*spec.keys, "split_name").agg(
        count("*").alias("row_count"),
        r2("prediction").alias("r2"),
        mae("prediction").alias("mae"),
        mape("prediction").alias("mape"),
    )


def cross_validate(split_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return ridge and boosting test R-squared per series and fold, with the cross-fold mean and standard deviation."""
    series_window = Window.partitionBy(*spec.keys)
    columns = []
    for model in ALL_MODELS:
        test_r2 = col(f"{model}_test_r2")
        columns += [
            test_r2.alias(f"{model}_r2"),
            avg(test_r2).over(series_window).alias(f"{model}_cv_mean"),
            stddev_pop(test_r2).over(series_window).alias(f"{model}_cv_std"),
        ]
    fold_scores_df = _fold_scores(split_df, spec, keep_holdout=False)
    return fold_scores_df.select(
        *spec.keys, "fold", "train_size", "test_size", *columns
    )


def regression_scores(split_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return one row per series with the holdout and cross-validation metrics for ridge and gradient boosting."""
    agg_exprs = []
    for model in ALL_MODELS:
        agg_exprs += [
            f"max({model}_{name}) FILTER (WHERE fold IS NULL) AS {model}_{name}"
            for name in _HOLDOUT_SCORES
        ]
        agg_exprs += [
            f"avg({model}_test_r2) FILTER (WHERE fold IS NOT NULL) AS {model}_cv_mean",
            f"stddev_pop({model}_test_r2) FILTER (WHERE fold IS NOT NULL) AS {model}_cv_std",
        ]
    return (
        _fold_scores(split_df, spec, keep_holdout=True)
        .groupBy(*spec.keys)
        .agg(*map(expr, agg_exprs))
    )


def holdout_scores(predictions_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return each series' split sizes and the metrics for both ``regression.predict`` models."""
    metrics = (
        metric_fn(model, split).alias(f"{model}_{name}")
        for model in ALL_MODELS
        for name, (metric_fn, split) in _HOLDOUT_SCORES.items()
    )
    return predictions_df.groupBy(*spec.keys).agg(*_split_sizes(), *metrics)


def arima_scores(split_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return one row per series with its ARIMA order, status and metrics. Also accepts series too short to fit."""
    return (
        arima.backtest(split_df, spec)
        .groupBy(*spec.keys, "status", "p", "d", "q")
        .agg(
            *_split_sizes(),
            r2("prediction", "train").alias("train_r2"),
            r2("prediction", "test").alias("test_r2"),
            mape("prediction", "test").alias("test_mape"),
        )
    )


def holt_scores(
    split_df: DataFrame, spec: SeriesSpec, *, fit_on_training_rows: bool = False
) -> DataFrame:
    """Return one row per series with its smoothing parameters, SSE over all rows and test metrics."""
    metrics = {
        "sse": expr("sum(pow(actual - prediction, 2))"),
        "test_r2": r2("prediction", "test"),
        "test_mape": mape("prediction", "test"),
    }
    return (
        holt.smooth(split_df, spec, fit_on_training_rows=fit_on_training_rows)
        .groupBy(*spec.keys, *holt.PARAMETERS)
        .agg(
            count("*").alias("row_count"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select(*spec.keys, "row_count", *holt.PARAMETERS, *metrics)
    )


def compare_models(
    split_df: DataFrame, sizes_df: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Left-join the metrics of all four models onto ``splits.series_sizes``. Short series get null metrics.

    Holt's metrics are in-sample, so they are excluded from ``best_overall_r2``.
    """

    def select_prefixed_metrics(
        scores_df: DataFrame, model: str, *metric_names: str
    ) -> DataFrame:
        return scores_df.selectExpr(
            *spec.keys, *(f"{name} AS {model}_{name}" for name in metric_names)
        )

    comparison_df = sizes_df
    for scores_df in (
        regression_scores(split_df, spec),
        select_prefixed_metrics(
            arima_scores(split_df, spec), "arima", "train_r2", "test_r2", "test_mape"
        ),
        select_prefixed_metrics(
            holt_scores(split_df, spec), "holt", "test_r2", "test_mape"
        ),
    ):
        comparison_df = comparison_df.join(scores_df, list(spec.keys), "left")
    return comparison_df.withColumn(
        "best_overall_r2", greatest("gb_test_r2", "lr_test_r2", "arima_test_r2")
    )


def _fold_scores(
    split_df: DataFrame, spec: SeriesSpec, *, keep_holdout: bool
) -> DataFrame:
    """Fit and score each fold as a separate series. Each fold retains all rows, so scaling is the same across folds."""
    fold_spec = replace(spec, keys=(*spec.keys, "fold"))
    folds_df = expanding_folds(
        build_feature_matrix(split_df, spec), keep_holdout=keep_holdout
    )
    return holdout_scores(predict(folds_df, fold_spec, ALL_MODELS), fold_spec)


def _split_sizes() -> list[Column]:
    return [
        expr(f"count_if(split_name = '{split}') AS {split}_size")
        for split in ("train", "test")
    ]
