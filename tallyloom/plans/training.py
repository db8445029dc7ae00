"""Train and evaluate models on every series in the warehouse at a given path.

The jobs accept the target ``metric``, ``lags``, ``test_share`` and ``input_cap``; see ``SeriesSpec`` for details.
A series with too few rows never fails a job. It is either flagged in the result, or excluded and reported.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tallyloom.models import arima, arima_fallback, evaluation, regression, stationarity
from tallyloom.models.regression import ALL_MODELS, RIDGE, GRADIENT_BOOSTING
from tallyloom.models.scaling import report_capped_series
from tallyloom.operators import splits
from tallyloom.operators.features import build_feature_matrix, lag_model_inputs
from tallyloom.operators.series import (
    DEFAULT_METRIC,
    INPUT_CAP,
    METRICS,
    TEST_FRACTION,
    ModelSettings,
    SeriesSettings,
    SeriesSpec,
    build_slice_series,
    repartition_by_series,
    with_target_metric,
)
from tallyloom.sources.warehouse import read_star
from tallyloom.storage import Workspace
from tallyloom.tables import Star

SHORT_SERIES_MESSAGE = "Series too short to train on"


class TrainingData:
    """Daily series for all slices, materialized so the fact table is scanned only once for any number of models.

    ``series`` holds every series, and ``rows`` holds those long enough to train on, with a chronological
    train/test split. Shorter series are reported.
    """

    def __init__(self, star: Star, **settings: Unpack[SeriesSettings]):
        self.spec = SeriesSpec.of(**settings)
        self.workspace = Workspace(star.facts.sparkSession, "training")
        self.series = self.workspace.materialize(
            build_slice_series(star), "daily_series"
        )
        self.sizes = splits.series_sizes(self.series, self.spec)
        self.rows = splits.split_trainable_series(
            repartition_by_series(self.series, self.spec, evenly=True), self.spec
        )
        self.workspace.report(
            self.sizes.where("status = 'short'"), "short_series", SHORT_SERIES_MESSAGE
        )

    def rows_per_metric(
        self, metrics: Sequence[str], settings: SeriesSpec
    ) -> tuple[DataFrame, SeriesSpec]:
        """Return the train/test rows for each metric, keyed by ``metric_name``, and the matching spec."""
        metric_names = list(
            dict.fromkeys(SeriesSpec.of(metric).target for metric in metrics)
        )
        per_metric_df, spec = with_target_metric(
            self.series.withColumn("metric_name", explode(lit(metric_names))), settings
        )
        return (
            splits.split_trainable_series(
                repartition_by_series(per_metric_df, spec), spec
            ),
            spec,
        )

    def matrix(self) -> DataFrame:
        return build_feature_matrix(self.rows, self.spec)


def fit_ridge(
    spark: SparkSession, warehouse_dir: str, **settings: Unpack[SeriesSettings]
) -> DataFrame:
    """Fit a ridge regression per series and return predictions for the training and test rows."""
    return _predict_with_model(
        _load_and_report_capped(spark, warehouse_dir, settings), RIDGE
    )


def fit_gradient_boosting(
    spark: SparkSession, warehouse_dir: str, **settings: Unpack[SeriesSettings]
) -> DataFrame:
    """Fit gradient-boosted trees per series and return predictions for the training and test rows."""
    return _predict_with_model(
        _load_and_report_capped(spark, warehouse_dir, settings), GRADIENT_BOOSTING
    )


def regression_metrics(
    spark: SparkSession, warehouse_dir: str, **settings: Unpack[SeriesSettings]
) -> DataFrame:
    """Score ``fit_ridge``. Scores are optimistic due to target leakage: the features include the predicted day."""
    return evaluation.score_splits(
        fit_ridge(spark, warehouse_dir, **settings), SeriesSpec.of(**settings)
    )


def causal_ridge_backtest(
    spark: SparkSession, warehouse_dir: str, **settings: Unpack[SeriesSettings]
) -> DataFrame:
    """Predict each test row with ridge regression, using only data available the previous day."""
    data = _load_and_report_capped(spark, warehouse_dir, settings)
    lagged_df = lag_model_inputs(data.matrix(), data.spec)
    predictions_df = regression.predict(
        lagged_df, data.spec, [RIDGE], scale_on_training_rows=True
    )
    test_df = predictions_df.where("split_name = 'test'")
    return test_df.selectExpr(
        *data.spec.keys, "cal_date", "actual", f"{RIDGE} AS prediction"
    )


def cross_validate_models(
    spark: SparkSession, warehouse_dir: str, **settings: Unpack[SeriesSettings]
) -> DataFrame:
    """Cross-validate ridge and gradient boosting on three expanding-window folds per series."""
    data = _load_and_report_capped(spark, warehouse_dir, settings)
    return evaluation.cross_validate(data.rows, data.spec)


def feature_importance(
    spark: SparkSession, warehouse_dir: str, **settings: Unpack[SeriesSettings]
) -> DataFrame:
    """Rank features by their importance in each series' gradient boosting model."""
    data = _load_and_report_capped(spark, warehouse_dir, settings)
    return regression.feature_importance(data.matrix(), data.spec)


def stationarity_test(
    spark: SparkSession, warehouse_dir: str, *, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Test each series for a unit root with the augmented Dickey-Fuller test."""
    return stationarity.run_adf_test(
        _load_all_series(spark, warehouse_dir), SeriesSpec.of(metric)
    )


def select_arima_order(
    spark: SparkSession, warehouse_dir: str, *, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Select an ARIMA order for each full series by stepwise search, falling back to (1,1,1)."""
    return arima.select_orders(
        _load_all_series(spark, warehouse_dir), SeriesSpec.of(metric)
    )


def arima_backtest(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Select and fit an ARIMA model on each series' training rows, and score its forecast on the test rows."""
    spec = SeriesSpec.of(metric, test_share=test_share)
    return evaluation.arima_scores(
        splits.chronological_split(_load_all_series(spark, warehouse_dir), spec), spec
    )


def arima_fallback_backtest(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Forecast each series' test rows with ARIMA(1,1,1) from the end of its training period."""
    data = TrainingData(
        read_star(spark, warehouse_dir), metric=metric, test_share=test_share
    )
    return (
        arima_fallback.backtest(data.rows, data.spec)
        .where("split_name = 'test'")
        .drop("split_name")
    )


def holt_smoothing(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Return each series' best smoothing parameters and their in-sample scores, by default on the last 20% of rows."""
    data = TrainingData(
        read_star(spark, warehouse_dir), metric=metric, test_share=test_share
    )
    return evaluation.holt_scores(data.rows, data.spec)


def holt_backtest(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Like ``holt_smoothing``, but fit the parameters on the training rows only, so scores are out-of-sample."""
    data = TrainingData(
        read_star(spark, warehouse_dir), metric=metric, test_share=test_share
    )
    return evaluation.holt_scores(data.rows, data.spec, fit_on_training_rows=True)


def model_scoreboard(
    spark: SparkSession, warehouse_dir: str, **settings: Unpack[SeriesSettings]
) -> DataFrame:
    """Fit ridge, gradient boosting, ARIMA and Holt models to every series and compare their scores."""
    data = _load_and_report_capped(spark, warehouse_dir, settings)
    return evaluation.compare_models(data.rows, data.sizes, data.spec)


def compare_training_settings(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metrics: Sequence[str] = METRICS,
    lags: Sequence[int] = (1, 2, 7, 28),
    test_share: float = 0.25,
    input_cap: float = INPUT_CAP,
) -> DataFrame:
    """Compare ridge and gradient boosting holdout scores for every series and metric under three settings.

    Setting 1 uses the default lags and test fraction, setting 2 uses the given ``lags``, and setting 3 uses both the
    given ``lags`` and ``test_share``.
    """
    data = _load_and_report_capped(spark, warehouse_dir, {"input_cap": input_cap})
    score_cols = [
        f"{model}_{score}"
        for model in ALL_MODELS
        for score in ("train_r2", "test_r2", "test_mae", "test_mape")
    ]

    def evaluate_settings(setting_no: int, settings: ModelSettings) -> DataFrame:
        split_df, spec = data.rows_per_metric(
            metrics, SeriesSpec.of(input_cap=input_cap, **settings)
        )
        scores_df = evaluation.holdout_scores(
            regression.predict(build_feature_matrix(split_df, spec), spec, ALL_MODELS),
            spec,
        )
        return scores_df.select(
            *spec.keys,
            lit(setting_no).alias("setting_no"),
            "train_size",
            "test_size",
            *score_cols,
        )

    configs = ({}, {"lags": lags}, {"lags": lags, "test_share": test_share})
    return reduce(
        DataFrame.union,
        (evaluate_settings(*args) for args in enumerate(configs, start=1)),
    )


def _load_and_report_capped(
    spark: SparkSession, warehouse_dir: str, settings: SeriesSettings
) -> TrainingData:
    data = TrainingData(read_star(spark, warehouse_dir), **settings)
    report_capped_series(data.series, data.spec, data.workspace)
    return data


def _load_all_series(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Load every series regardless of length, for jobs that flag short series in their own output."""
    return repartition_by_series(
        build_slice_series(read_star(spark, warehouse_dir)), SeriesSpec()
    )


def _predict_with_model(data: TrainingData, model: str) -> DataFrame:
    predictions_df = regression.predict(data.matrix(), data.spec, [model])
    return predictions_df.selectExpr(
        *data.spec.keys, "cal_date", "split_name", "actual", f"{model} AS prediction"
    )
