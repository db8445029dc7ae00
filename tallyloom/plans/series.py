"""Jobs that build daily time series from a warehouse directory and transform them into model inputs.

From ``lag_features`` on, every job processes a single ``metric`` (``daily_revenue`` by default) across all region and
category slices. See ``SeriesSpec`` for the other settings.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.models import scaling
from tallyloom.operators import features, gaps, requests, series, splits
from tallyloom.operators.features import CALENDAR_FEATURES, history_features
from tallyloom.operators.series import (
    DEFAULT_METRIC,
    INPUT_CAP,
    LAGS,
    SEGMENT,
    TEST_FRACTION,
    SeriesSpec,
)
from tallyloom.sources.warehouse import read_star
from tallyloom.storage import Workspace, write_table
from tallyloom.tables import FORECAST_REQUESTS

_SERIES_DATE_KEYS = (*SEGMENT, "cal_date")


def daily_segment_totals(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Aggregate revenue, quantity and orders by day, region and category."""
    return series.segment_totals(read_star(spark, warehouse_dir))


def daily_series_by_request(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the daily history for each request in the warehouse's ``forecast_requests`` table."""
    requests_df = requests.with_defaults(FORECAST_REQUESTS.read(spark, warehouse_dir))
    return requests.series_by_request(
        requests.build_available_series(read_star(spark, warehouse_dir)), requests_df
    )


def daily_series_all_slices(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Build daily series at every forecast level: overall, by region, by category and by region-category pair."""
    return series.build_slice_series(read_star(spark, warehouse_dir))


def lag_features(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Add a lag of the metric for each row offset in ``lags`` (7, 14, 30, 60 and 90 by default)."""
    return _apply_to_target(
        features.with_lags, spark, warehouse_dir, SeriesSpec.of(metric, lags=lags)
    )


def moving_averages(
    spark: SparkSession, warehouse_dir: str, *, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Add moving averages over trailing windows of 7, 14, 30 and 60 rows."""
    return _apply_to_target(
        features.with_moving_averages, spark, warehouse_dir, SeriesSpec.of(metric)
    )


def ewma_features(
    spark: SparkSession, warehouse_dir: str, *, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Add exponentially weighted moving averages with spans 7 and 30."""
    return _apply_to_target(
        features.with_weighted_means, spark, warehouse_dir, SeriesSpec.of(metric)
    )


def rolling_std(
    spark: SparkSession, warehouse_dir: str, *, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Add the sample standard deviation over trailing windows of 7 and 30 rows."""
    return _apply_to_target(
        features.with_rolling_deviations, spark, warehouse_dir, SeriesSpec.of(metric)
    )


def rate_of_change(
    spark: SparkSession, warehouse_dir: str, *, metric: str = DEFAULT_METRIC
) -> DataFrame:
    """Add the relative change in the metric over 7 and 30 rows."""
    return _apply_to_target(
        features.with_rates_of_change, spark, warehouse_dir, SeriesSpec.of(metric)
    )


def calendar_features(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return a sequential time index and calendar features for each series and date."""
    calendar_df = _apply_to_target(
        features.with_calendar, spark, warehouse_dir, SeriesSpec()
    )
    return calendar_df.selectExpr(*_SERIES_DATE_KEYS, *CALENDAR_FEATURES)


def feature_matrix(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Return the three daily metrics and all features for ``metric``, filling missing values with 0."""
    return features.build_feature_matrix(
        _load_daily_series(spark, warehouse_dir), SeriesSpec.of(metric, lags=lags)
    )


def missing_value_profile(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Count missing values per feature. The job fails if any model input is not finite after zero-filling."""
    spec = SeriesSpec.of(metric, lags=lags)
    input_exprs = [
        *series.METRICS,
        *map(features.zero_filled, history_features(spec)),
        *CALENDAR_FEATURES,
    ]
    features_df = features.with_features(_load_daily_series(spark, warehouse_dir), spec)
    return gaps.profile_missing_values(
        features_df, spec, history_features(spec), must_be_finite=input_exprs
    )


def interpolate_linear(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Impute missing values in the history features by linear interpolation."""
    return _impute_features(
        gaps.interpolate_linear, spark, warehouse_dir, SeriesSpec.of(metric, lags=lags)
    )


def impute_median(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Impute missing values in each history feature with its median."""
    return _impute_features(
        gaps.impute_median, spark, warehouse_dir, SeriesSpec.of(metric, lags=lags)
    )


def clip_outliers_iqr(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    lags: Sequence[int] = LAGS,
    input_cap: float = INPUT_CAP,
) -> DataFrame:
    """Clip model inputs to wide IQR bounds and to ``input_cap``, reporting any series that reach the cap."""
    spec = SeriesSpec.of(metric, lags=lags, input_cap=input_cap)
    return scaling.clip_inputs(
        _prepare_matrix_for_clipping(Workspace(spark, "scaling"), warehouse_dir, spec),
        spec,
    )


def standardize_features(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    lags: Sequence[int] = LAGS,
    input_cap: float = INPUT_CAP,
    scalers_dir: str | None = None,
) -> DataFrame:
    """Standardize the clipped model inputs from ``clip_outliers_iqr`` to zero mean and unit variance.

    Each series' clipping bounds, means and standard deviations are saved for scoring new rows. They are written to
    ``scalers_dir``, which must not already exist, or under the checkpoint root by default.
    """
    spec = SeriesSpec.of(metric, lags=lags, input_cap=input_cap)
    workspace = Workspace(spark, "scaling")
    matrix_df = _prepare_matrix_for_clipping(workspace, warehouse_dir, spec)
    scalers_df = write_table(
        scaling.fit_scalers(matrix_df, spec), scalers_dir or workspace.path("scalers")
    )
    return scaling.apply_scalers(matrix_df, scalers_df, spec)


def chronological_split(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    metric: str = DEFAULT_METRIC,
    test_share: float = TEST_FRACTION,
) -> DataFrame:
    """Label the last ``test_share`` of each series (20% by default) as test data and the rest as training data."""
    spec = SeriesSpec.of(metric, test_share=test_share)
    return _apply_to_target(
        splits.chronological_split, spark, warehouse_dir, spec
    ).drop("row_count")


def expanding_cv_folds(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Return the training and test rows of three expanding-window cross-validation folds per series."""
    folds_df = splits.expanding_folds(
        _apply_to_target(splits.with_positions, spark, warehouse_dir, SeriesSpec())
    )
    return folds_df.where("split_name IS NOT NULL").select(
        *SEGMENT, "fold", "cal_date", "row_no", "split_name"
    )


def _load_daily_series(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return series.repartition_by_series(
        daily_series_all_slices(spark, warehouse_dir), SeriesSpec()
    )


def _apply_to_target(
    step: Callable[..., DataFrame],
    spark: SparkSession,
    warehouse_dir: str,
    spec: SeriesSpec,
) -> DataFrame:
    """Load the daily series, drop the two non-target metrics and apply ``step``."""
    return step(_load_daily_series(spark, warehouse_dir).drop(*spec.companions), spec)


def _impute_features(
    fill: Callable[..., DataFrame],
    spark: SparkSession,
    warehouse_dir: str,
    spec: SeriesSpec,
) -> DataFrame:
    features_df = _apply_to_target(features.with_features, spark, warehouse_dir, spec)
    return fill(
        features_df.selectExpr(*_SERIES_DATE_KEYS, *history_features(spec)),
        spec,
        history_features(spec),
    )


def _prepare_matrix_for_clipping(
    workspace: Workspace, warehouse_dir: str, spec: SeriesSpec
) -> DataFrame:
    features_df = features.build_feature_matrix(
        _load_daily_series(workspace.spark, warehouse_dir), spec
    )
    matrix_df = workspace.materialize(features_df, "feature_matrix")
    scaling.report_capped_series(matrix_df, spec, workspace)
    return matrix_df
