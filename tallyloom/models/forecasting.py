"""Forecast generation and reporting tables.

A forecast is the models' prediction for a series' last row, clipped to within three standard deviations
of the series mean and repeated for every day of the horizon. It is a flat line: it estimates the current
sales level, not how sales will vary over the coming days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, expr, greatest, least

from tallyloom.functions.money import format_currency, percent
from tallyloom.functions.scores import mae, mape
from tallyloom.models.regression import ALL_MODELS, apply_models, predict
from tallyloom.models.scaling import CAPPED_SERIES_MESSAGE, input_vector_sql
from tallyloom.operators.features import build_feature_matrix
from tallyloom.operators.requests import DEFAULT_FORECAST_DAYS
from tallyloom.operators.series import SeriesSpec
from tallyloom.operators.splits import with_positions
from tallyloom.storage import Workspace

BOUND_DEVIATIONS = 3

FAILED_SERIES_MESSAGE = "Series whose models could not be fitted"

FORECAST_COLUMNS = (
    "lower_bound",
    "upper_bound",
    "lr_raw",
    "gb_raw",
    "lr_forecast",
    "gb_forecast",
    "forecast",
)
_LINE_NAMES = {
    "forecast": "ensemble",
    "gb_forecast": "gradient_boosting",
    "lr_forecast": "ridge",
}


def predict_with_moments(
    df: DataFrame, spec: SeriesSpec, models: Sequence[str], *, last_row_only: bool
) -> DataFrame:
    """Run ``regression.predict`` on series from ``splits.split_trainable_series``, adding their historical moments."""
    passthrough_cols = ["row_no", "row_count", "hist_mean", "hist_deviation", "capped"]
    return predict(
        _with_moments(df, spec),
        spec,
        models,
        keep=passthrough_cols,
        last_row_only=last_row_only,
    )


def compute_levels(predictions_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each series' last row with its bounds, each model's ``<name>_forecast``, and the ensemble ``forecast``.

    ``forecast`` is the mean of the models' raw predictions, clipped only after averaging. It is null
    if any model failed.
    """

    def clip_sql(expression: str) -> str:
        return f"if({expression} IS NULL, NULL, least(greatest({expression}, lower_bound), upper_bound))"

    ensemble_sql = f"({' + '.join(f'{model}_raw' for model in models)}) / {len(models)}"
    return (
        predictions_df.where("row_no = row_count - 1")
        .selectExpr(
            "*",
            f"hist_mean - {BOUND_DEVIATIONS} * hist_deviation AS lower_bound",
            f"hist_mean + {BOUND_DEVIATIONS} * hist_deviation AS upper_bound",
        )
        .selectExpr(
            "*",
            *(f"{clip_sql(f'{model}_raw')} AS {model}_forecast" for model in models),
            f"{clip_sql(ensemble_sql)} AS forecast",
        )
    )


def persist_and_filter_levels(
    levels_df: DataFrame, spec: SeriesSpec, workspace: Workspace
) -> DataFrame:
    """Materialize ``compute_levels`` output, report series that failed or hit the input cap, and drop failed series."""
    materialized_df = workspace.materialize(levels_df, "levels")
    warning_conditions = {
        FAILED_SERIES_MESSAGE: "forecast IS NULL",
        CAPPED_SERIES_MESSAGE: "capped",
    }
    if not materialized_df.where(" OR ".join(warning_conditions.values())).isEmpty():
        for description, condition in warning_conditions.items():
            affected_df = materialized_df.where(condition).select(*spec.keys)
            Workspace(workspace.spark, "report").report(
                affected_df, "series", description
            )
    return materialized_df.where("forecast IS NOT NULL")


def forecast_levels(
    split_df: DataFrame,
    spec: SeriesSpec,
    workspace: Workspace,
    models: Sequence[str] = ALL_MODELS,
) -> DataFrame:
    """Train on series from ``splits.split_trainable_series`` and return levels via ``persist_and_filter_levels``."""
    return persist_and_filter_levels(
        compute_levels(
            predict_with_moments(split_df, spec, models, last_row_only=True), models
        ),
        spec,
        workspace,
    )


def forecast_from_stored_models(
    series_df: DataFrame, models_df: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Run ``compute_levels`` for series with stored models from ``regression.fit_models``, without refitting."""
    latest_df = _with_moments(with_positions(series_df, spec), spec).where(
        "row_no = row_count - 1"
    )
    matched_df = latest_df.withColumn("inputs", expr(input_vector_sql(spec))).join(
        models_df, list(spec.keys)
    )
    return compute_levels(apply_models(matched_df), ALL_MODELS)


def compute_forecast_errors(
    past_levels_df: DataFrame, series_df: DataFrame, spec: SeriesSpec, days: int
) -> DataFrame:
    """Evaluate levels forecast at a ``cutoff_date`` against the actuals for the following ``days`` days.

    Days without a row are not scored. The baseline uses the historical mean as its forecast.
    """
    forecast_cols = {
        "lr": "lr_forecast",
        "gb": "gb_forecast",
        "forecast": "forecast",
        "baseline": "hist_mean",
    }
    actuals_df = series_df.selectExpr(
        *spec.keys, "cal_date", f"double({spec.target}) AS actual"
    )
    joined_df = explode_horizon(past_levels_df.drop("actual"), days).join(
        actuals_df, [*spec.keys, "cal_date"], "left"
    )
    history_cols = ("cutoff_date", col("row_count").alias("history_rows"), "hist_mean")
    return joined_df.groupBy(
        *spec.keys, *history_cols, "lr_forecast", "gb_forecast", "forecast"
    ).agg(
        count("actual").alias("scored_days"),
        avg("actual").alias("actual_mean"),
        *(mae(column).alias(f"{name}_mae") for name, column in forecast_cols.items()),
        mape("forecast").alias("forecast_mape"),
    )


def explode_horizon(
    latest_df: DataFrame, days: int | str = DEFAULT_FORECAST_DAYS
) -> DataFrame:
    """Explode each row into one row per horizon day after its ``cal_date``. ``days`` is a number or a column name."""
    dates_sql = (
        f"sequence(date_add(cal_date, 1), date_add(cal_date, {days}), INTERVAL 1 DAY)"
    )
    return latest_df.withColumn("cal_date", expr(f"explode({dates_sql})"))


def forecast_ensemble(
    split_df: DataFrame,
    spec: SeriesSpec,
    workspace: Workspace,
    days: int = DEFAULT_FORECAST_DAYS,
) -> DataFrame:
    """Return the ensemble forecast of ridge and gradient boosting, with one row per series and horizon day."""
    forecast_df = explode_horizon(forecast_levels(split_df, spec, workspace), days)
    return forecast_df.select(*spec.keys, "cal_date", *FORECAST_COLUMNS)


def summarize_forecast(forecast_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Summarize each series' daily forecast: date range, min, max, mean and its percent change from ``hist_mean``."""
    return (
        forecast_df.groupBy(*spec.keys)
        .agg(
            F.min("cal_date").alias("first_date"),
            F.max("cal_date").alias("last_date"),
            F.max("hist_mean").alias("hist_mean"),
            avg("forecast").alias("forecast_mean"),
            F.min("forecast").alias("forecast_min"),
            F.max("forecast").alias("forecast_max"),
        )
        # Clip the mean, since floating-point error can push it slightly outside the min/max range.
        .withColumn(
            "forecast_mean",
            least(greatest("forecast_mean", "forecast_min"), "forecast_max"),
        )
        .withColumn("change_pct", percent_change_from_history("forecast_mean"))
    )


def percent_change_from_history(forecast_col: str) -> Column:
    return percent(f"{forecast_col} - hist_mean", "hist_mean")


def format_for_export(forecast_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Format dates and amounts as display strings. Amounts are rounded first to avoid ``$-0.00``."""
    aliases = {
        "forecast": "forecast_text",
        "gb_forecast": "gb_text",
        "lr_forecast": "lr_text",
    }
    return forecast_df.select(
        *spec.keys,
        col("cal_date").cast("string").alias("date_text"),
        *(
            format_currency(bround(column, 2)).alias(name)
            for column, name in aliases.items()
        ),
    )


def union_with_history(
    forecast_df: DataFrame, series_df: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Union the history and the three forecast lines into one long-format table for plotting."""
    history_df = series_df.selectExpr(
        *spec.keys,
        "'history' AS line_name",
        "cal_date",
        f"double({spec.target}) AS amount",
    )
    unpivoted_df = forecast_df.withColumnsRenamed(_LINE_NAMES).unpivot(
        [*spec.keys, "cal_date"], list(_LINE_NAMES.values()), "line_name", "amount"
    )
    return history_df.unionByName(unpivoted_df)


def _with_moments(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    return build_feature_matrix(df, spec).selectExpr(
        "*",
        f"avg({spec.target}) {spec.over_all_rows} AS hist_mean",
        f"stddev_samp({spec.target}) {spec.over_all_rows} AS hist_deviation",
        f"max({spec.beyond_cap}) {spec.over_all_rows} AS capped",
    )
