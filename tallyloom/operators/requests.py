"""Apply defaults to forecast requests, validate them and join them to their time series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from tallyloom.operators.series import (
    DEFAULT_METRIC,
    METRICS,
    SEGMENT,
    build_slice_series,
    with_target_metric,
)
from tallyloom.operators.splits import MIN_TRAINING_ROWS
from tallyloom.tables import Star

DEFAULT_FORECAST_DAYS = 30
MIN_FORECAST_DAYS = 7
MAX_FORECAST_DAYS = 90

# Requests use an empty string as the "no filter" sentinel, so it cannot collide with a real region named ALL.
_NO_FILTER = ""


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null request fields with defaults: revenue, all regions and categories, and a 30-day horizon."""
    defaults = {"metric_name": DEFAULT_METRIC, "forecast_days": DEFAULT_FORECAST_DAYS}
    return requests.fillna(defaults | dict.fromkeys(SEGMENT, _NO_FILTER))


def build_available_series(star: Star) -> DataFrame:
    """Build the daily series for every slice, with join keys that match the output of ``with_defaults``."""
    return build_slice_series(star, _NO_FILTER)


def series_by_request(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's history, with its metric copied to ``metric_value``. Unknown metrics yield no rows."""
    supported_requests = requests.where(col("metric_name").isin(*METRICS))
    history, spec = with_target_metric(series.join(supported_requests, list(SEGMENT)))
    return history.select(
        "request_id", "cal_date", *METRICS, "metric_name", spec.target
    )


def with_status(series: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``history_days`` and a validation ``status``: either ``ok`` or the rejection reason."""
    history_lengths = series.groupBy(*SEGMENT).agg(count("*").alias("history_days"))
    status = (
        when(~col("metric_name").isin(*METRICS), "unknown_metric")
        .when(
            ~col("forecast_days").between(MIN_FORECAST_DAYS, MAX_FORECAST_DAYS),
            "days_out_of_range",
        )
        .when(col("history_days") == 0, "no_sales")
        .when(col("history_days") < MIN_TRAINING_ROWS, "short")
        .otherwise("ok")
    )
    return (
        requests.join(history_lengths, list(SEGMENT), "left")
        .fillna(0, "history_days")
        .withColumn("status", status)
    )
