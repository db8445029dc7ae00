"""Forecasting jobs that read from a warehouse. See ``SeriesSpec`` for the supported settings.

Series that are too short to train on, or whose model fit fails, are skipped and reported.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit

from tallyloom.models import evaluation, forecasting
from tallyloom.models.regression import ALL_MODELS, RIDGE, fit_models
from tallyloom.models.scaling import report_capped_series
from tallyloom.operators import requests
from tallyloom.operators.requests import DEFAULT_FORECAST_DAYS
from tallyloom.operators.series import (
    DEFAULT_METRIC,
    METRICS,
    SEGMENT,
    ModelSettings,
    SeriesSettings,
    SeriesSpec,
    build_slice_series,
    repartition_by_series,
    build_product_series,
    with_target_metric,
)
from tallyloom.operators.splits import series_sizes, split_trainable_series
from tallyloom.plans.loads import load_sources, target_warehouse
from tallyloom.plans.training import SHORT_SERIES_MESSAGE, TrainingData
from tallyloom.sources.warehouse import read_star
from tallyloom.storage import Workspace, write_table
from tallyloom.tables import FORECAST_REQUESTS, Star

# Default backtest cutoffs, in days before the latest sales date.
REPLAY_DAYS_BACK = (30, 60, 90)


def ensemble_forecast(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    days: int = DEFAULT_FORECAST_DAYS,
    **settings: Unpack[SeriesSettings],
) -> DataFrame:
    """Return daily forecasts for every series from an equally weighted ensemble of boosted trees and ridge."""
    data = TrainingData(read_star(spark, warehouse_dir), **settings)
    return forecasting.forecast_ensemble(data.rows, data.spec, data.workspace, days)


def ridge_forecast(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    days: int = DEFAULT_FORECAST_DAYS,
    **settings: Unpack[ModelSettings],
) -> DataFrame:
    """Return daily ridge regression forecasts of all three metrics for every series."""
    data = TrainingData(read_star(spark, warehouse_dir), **settings)
    rows, spec = data.rows_per_metric(METRICS, data.spec)
    daily_forecast = forecasting.explode_horizon(
        forecasting.forecast_levels(rows, spec, data.workspace, [RIDGE]), days
    )
    return daily_forecast.select(
        *spec.keys, "cal_date", "lower_bound", "upper_bound", "lr_raw", "lr_forecast"
    )


def forecast_summary(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    days: int = DEFAULT_FORECAST_DAYS,
    **settings: Unpack[SeriesSettings],
) -> DataFrame:
    """Summarize the ``ensemble_forecast`` in one row per series, compared with its historical average."""
    data = TrainingData(read_star(spark, warehouse_dir), **settings)
    daily_forecast = forecasting.explode_horizon(
        forecasting.forecast_levels(data.rows, data.spec, data.workspace), days
    )
    return forecasting.summarize_forecast(daily_forecast, data.spec)


def forecast_table(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    days: int = DEFAULT_FORECAST_DAYS,
    **settings: Unpack[ModelSettings],
) -> DataFrame:
    """Format the revenue ``ensemble_forecast`` as display strings for export."""
    return forecasting.format_for_export(
        ensemble_forecast(spark, warehouse_dir, days=days, **settings), SeriesSpec()
    )


def history_with_forecast(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    days: int = DEFAULT_FORECAST_DAYS,
    **settings: Unpack[SeriesSettings],
) -> DataFrame:
    """Union each series' history with its ridge, boosted tree and ensemble forecasts."""
    data = TrainingData(read_star(spark, warehouse_dir), **settings)
    daily_forecast = forecasting.forecast_ensemble(
        data.rows, data.spec, data.workspace, days
    )
    return forecasting.union_with_history(daily_forecast, data.series, data.spec)


def product_demand_forecast(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    days: int = DEFAULT_FORECAST_DAYS,
    **settings: Unpack[ModelSettings],
) -> DataFrame:
    """Fit one ridge model per product and forecast its quantity per day with sales over the horizon."""
    spec = SeriesSpec.of("daily_quantity", keys=("product_id",), **settings)
    rows = split_trainable_series(
        repartition_by_series(
            build_product_series(read_star(spark, warehouse_dir)), spec
        ),
        spec,
    )
    return forecasting.forecast_levels(
        rows, spec, Workspace(spark, "demand"), [RIDGE]
    ).select(
        "product_id",
        col("row_count").alias("history_days"),
        date_add("cal_date", 1).alias("first_date"),
        date_add("cal_date", days).alias("last_date"),
        "lower_bound",
        "upper_bound",
        "lr_forecast",
    )


def extracts_to_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    **settings: Unpack[SeriesSettings],
) -> DataFrame:
    """Load all three sources, then run ``ensemble_forecast`` on the updated warehouse. The job is idempotent."""
    load_result = load_sources(
        target_warehouse(spark, data_dir, warehouse_dir), data_dir
    )
    return ensemble_forecast(spark, load_result.warehouse.location, **settings)


def forecast_accuracy_report(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    cutoff_dates: Sequence[str] | None = None,
    days: int = DEFAULT_FORECAST_DAYS,
    **settings: Unpack[SeriesSettings],
) -> DataFrame:
    """Backtest the ``ensemble_forecast`` against the actual sales after each cutoff date.

    Each backtest uses only data up to and including its cutoff. ``cutoff_dates`` (``YYYY-MM-DD``) default to 30, 60
    and 90 days before the latest sales date. The errors of the historical mean are included as a baseline.
    """
    spec = SeriesSpec.of(**settings)
    workspace = Workspace(spark, "replay")
    series = workspace.materialize(
        build_slice_series(read_star(spark, warehouse_dir)), "daily_series"
    )
    if cutoff_dates is None:
        latest_date = series.agg(F.max("cal_date")).first()[0]
        cutoffs = (
            [latest_date - timedelta(days_back) for days_back in REPLAY_DAYS_BACK]
            if latest_date
            else []
        )
    else:
        cutoffs = sorted(set(map(date.fromisoformat, cutoff_dates)))

    cutoff_col = explode(lit(list(map(str, cutoffs))).cast("array<date>"))
    histories = series.withColumn("cutoff_date", cutoff_col).where(
        "cal_date <= cutoff_date"
    )
    cutoff_spec = replace(spec, keys=(*spec.keys, "cutoff_date"))
    workspace.report(
        series_sizes(histories, cutoff_spec).where("status = 'short'"),
        "short_series",
        SHORT_SERIES_MESSAGE,
    )
    rows = split_trainable_series(
        repartition_by_series(histories, cutoff_spec), cutoff_spec
    )
    return forecasting.compute_forecast_errors(
        forecasting.forecast_levels(rows, cutoff_spec, workspace), series, spec, days
    )


def train_models(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    models_dir: str,
    as_of: str | None = None,
    **settings: Unpack[SeriesSettings],
) -> DataFrame:
    """Train and save both models for every series, and return the successfully trained series.

    Models and scaling parameters are written as Parquet to ``models_dir``, which must not exist yet.
    If ``as_of`` (a UTC date or timestamp) is set, facts loaded at or after that time are excluded.
    """
    star = read_star(spark, warehouse_dir)
    if as_of is not None:
        star = star.where(
            f"created_at IS NULL OR created_at < timestamp_ntz'{datetime.fromisoformat(as_of)}'"
        )
    data = TrainingData(star, **settings)
    report_capped_series(data.series, data.spec, data.workspace)
    metadata_cols = {
        "metric": lit(data.spec.target),
        "lags": lit(list(data.spec.lags)).cast("array<int>"),
    }
    models = write_table(
        fit_models(data.matrix(), data.spec).withColumns(metadata_cols), models_dir
    )
    data.workspace.report(
        models.where("weights IS NULL").select(*SEGMENT),
        "failed_series",
        forecasting.FAILED_SERIES_MESSAGE,
    )
    return models.where("weights IS NOT NULL").select(
        *SEGMENT, "metric", "trained_up_to", "trained_rows"
    )


def forecast_with_models(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    models_dir: str,
    days: int = DEFAULT_FORECAST_DAYS,
) -> DataFrame:
    """Forecast from the current facts with the models saved by ``train_models``. Series with no model are reported."""
    models = spark.read.parquet(models_dir).where("weights IS NOT NULL")
    workspace = Workspace(spark, "scoring")
    training_settings = models.select("metric", "lags").first()
    spec = (
        SeriesSpec.of(**training_settings.asDict())
        if training_settings
        else SeriesSpec()
    )
    series = workspace.materialize(
        build_slice_series(read_star(spark, warehouse_dir)), "daily_series"
    )
    unmatched_series = (
        series.select(*SEGMENT).distinct().join(models, list(SEGMENT), "left_anti")
    )
    workspace.report(
        unmatched_series, "unknown_series", "Series without a stored model"
    )
    daily_forecast = forecasting.explode_horizon(
        forecasting.forecast_from_stored_models(series, models, spec), days
    )
    return daily_forecast.select(
        *SEGMENT, "cal_date", "trained_rows", *forecasting.FORECAST_COLUMNS
    )


def forecast_from_saved_models(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    as_of: str = "2025-07-01",
    **settings: Unpack[SeriesSettings],
) -> DataFrame:
    """Train and save models on the facts loaded before ``as_of``, then forecast from the current facts."""
    models_dir = Workspace(spark, "models").location
    train_models(spark, warehouse_dir, models_dir=models_dir, as_of=as_of, **settings)
    return forecast_with_models(spark, warehouse_dir, models_dir=models_dir)


def forecast_request_status(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return each forecast request with defaults applied, its days of history and its validation status."""
    forecast_requests = requests.with_defaults(
        FORECAST_REQUESTS.read(spark, warehouse_dir)
    )
    request_statuses = requests.with_status(
        requests.build_available_series(read_star(spark, warehouse_dir)),
        forecast_requests,
    )
    return request_statuses.select(*FORECAST_REQUESTS.columns, "history_days", "status")


def sales_forecast_report(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    scores_dir: str | None = None,
    **settings: Unpack[ModelSettings],
) -> DataFrame:
    """Return forecasts for the requests in the warehouse directory's ``forecast_requests`` table."""
    forecast_requests = FORECAST_REQUESTS.read(spark, warehouse_dir)
    return serve_requests(
        read_star(spark, warehouse_dir), forecast_requests, scores_dir, **settings
    )


def single_forecast(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    region: str | None = None,
    category: str | None = None,
    days: int = DEFAULT_FORECAST_DAYS,
    **settings: Unpack[ModelSettings],
) -> DataFrame:
    """Forecast one metric for one slice. Omit ``region`` or ``category`` to aggregate across all its values."""
    request = spark.createDataFrame(
        [(1, metric, region, category, days)], FORECAST_REQUESTS.schema
    )
    return serve_requests(read_star(spark, warehouse_dir), request, **settings)


def serve_requests(
    star: Star,
    forecast_requests: DataFrame,
    scores_dir: str | None = None,
    **settings: Unpack[ModelSettings],
) -> DataFrame:
    """Forecast each request's metric over its horizon, training once per distinct series.

    Requests that are invalid or have too little history are reported and skipped. Both models' holdout scores
    are written to ``scores_dir``, which must not exist yet and defaults to a path under the checkpoint root.
    """
    workspace = Workspace(forecast_requests.sparkSession, "requests")
    series = workspace.materialize(
        requests.build_available_series(star), "daily_series"
    )
    request_statuses = workspace.materialize(
        requests.with_status(series, requests.with_defaults(forecast_requests)),
        "requests",
    )
    workspace.report(
        request_statuses.where("status != 'ok'"),
        "refused",
        "Forecast requests that cannot be served",
    )
    valid_requests = request_statuses.where("status = 'ok'")

    requested_series = series.join(
        valid_requests.select(*SEGMENT, "metric_name").distinct(), list(SEGMENT)
    )
    target_series, spec = with_target_metric(
        requested_series, SeriesSpec.of(**settings)
    )
    rows = split_trainable_series(repartition_by_series(target_series, spec), spec)
    predictions = workspace.materialize(
        forecasting.predict_with_moments(rows, spec, ALL_MODELS, last_row_only=False),
        "predictions",
    )
    write_table(
        evaluation.holdout_scores(predictions, spec),
        scores_dir or workspace.path("scores"),
    )

    levels = forecasting.persist_and_filter_levels(
        forecasting.compute_levels(predictions, ALL_MODELS), spec, workspace
    )
    return forecasting.explode_horizon(
        levels.join(valid_requests, list(spec.keys)), "forecast_days"
    ).select(
        "request_id",
        "cal_date",
        "metric_name",
        "hist_mean",
        "lr_raw",
        "gb_raw",
        "lr_forecast",
        "gb_forecast",
        "forecast",
        forecasting.percent_change_from_history("forecast").alias("change_pct"),
    )
