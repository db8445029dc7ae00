"""Feature engineering for daily series using window functions.

Each ``with_*`` function adds one group of features for the series' target. Window frames are row-based
and include the current row; a feature is null until its frame is full. All windows are partitioned
by series, so together they need only one shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.operators.series import SeriesSpec

# Lookback periods, in rows, for each feature group.
MEAN_WINDOWS = (7, 14, 30, 60)
EWMA_SPANS = (7, 30)
DEVIATION_WINDOWS = (7, 30)
CHANGE_PERIODS = (7, 30)

_WINDOW_FEATURES = (
    *(f"ma_{window_size}" for window_size in MEAN_WINDOWS),
    *(f"ewma_{span}" for span in EWMA_SPANS),
    *(f"std_{window_size}" for window_size in DEVIATION_WINDOWS),
    *(f"roc_{period}" for period in CHANGE_PERIODS),
)
_DATE_FEATURE_EXPRS = {
    "day_of_week": "weekday(cal_date)",
    "cal_month": "month(cal_date)",
    "cal_quarter": "quarter(cal_date)",
    "day_of_month": "dayofmonth(cal_date)",
    "day_of_year": "dayofyear(cal_date)",
    "is_weekend": "int(weekday(cal_date) >= 5)",
}
CALENDAR_FEATURES = ("trend", *_DATE_FEATURE_EXPRS)

# At this block size, span-7 weights still fit in a double (1e256), while span-30 weights decay to
# far below double precision (1e-59).
_EWMA_BLOCK_SIZE = 2048


def history_features(spec: SeriesSpec) -> tuple[str, ...]:
    """Return the names of the target's lag and window features."""
    return (*(f"lag_{lag}" for lag in spec.lags), *_WINDOW_FEATURES)


def model_inputs(spec: SeriesSpec) -> tuple[str, ...]:
    """Return the model input columns: the two non-target metrics and all features (24 with the default lags)."""
    return (*spec.companions, *history_features(spec), *CALENDAR_FEATURES)


def with_lags(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    return series.selectExpr(
        "*",
        *(f"lag({spec.target}, {lag}) {spec.over()} AS lag_{lag}" for lag in spec.lags),
    )


def with_moving_averages(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    return series.selectExpr(
        "*",
        *(
            f"{_rolling_agg_sql('avg', window_size, spec)} AS ma_{window_size}"
            for window_size in MEAN_WINDOWS
        ),
    )


def with_rolling_deviations(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    std_exprs = (
        f"{_rolling_agg_sql('stddev_samp', window_size, spec)} AS std_{window_size}"
        for window_size in DEVIATION_WINDOWS
    )
    return series.selectExpr("*", *std_exprs)


def with_rates_of_change(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add the target's fractional change over each period, or null where the lagged value is 0."""
    roc_exprs = (
        f"try_divide({spec.target}, lag({spec.target}, {period}) {spec.over()}) - 1 AS roc_{period}"
        for period in CHANGE_PERIODS
    )
    return series.selectExpr("*", *roc_exprs)


def with_calendar(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add ``trend`` (the zero-based row index) and the date features, with Monday as day 0."""
    date_exprs = (
        f"{expression} AS {name}" for name, expression in _DATE_FEATURE_EXPRS.items()
    )
    return series.selectExpr(
        "*", f"row_number() {spec.over()} - 1 AS trend", *date_exprs
    )


def with_weighted_means(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add exponentially weighted moving averages (EWMA) with a decay factor of 1 - 2 / (span + 1).

    Growing the weights forwards instead of decaying them backwards turns the EWMA into a running sum,
    which costs one addition per row. To avoid overflow, the weights reset in each block of rows and the
    previous block's total is carried over.
    """
    decays = {span: f"(1D - 2D / {span + 1})" for span in EWMA_SPANS}
    row_index = f"(row_number() {spec.over()} - 1)"
    block_window = f"OVER (PARTITION BY {', '.join(spec.keys)}, _block ORDER BY cal_date ROWS UNBOUNDED PRECEDING)"
    preceding_window = spec.over("ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING")

    sum_exprs, ewma_exprs = [], []
    for span, decay in decays.items():
        sum_exprs.append(
            f"pow({decay}, _step) * sum({spec.target} / pow({decay}, _step)) {block_window} AS _sum_{span}"
        )
        prev_block_sum = f"last(if(_step = {_EWMA_BLOCK_SIZE - 1}, _sum_{span}, NULL), true) {preceding_window}"
        weighted_sum = (
            f"_sum_{span} + coalesce({prev_block_sum}, 0) * pow({decay}, _step + 1)"
        )
        total_weight = f"(1 - pow({decay}, _block * {_EWMA_BLOCK_SIZE} + _step + 1)) / (1 - {decay})"
        ewma_exprs.append(f"({weighted_sum}) / ({total_weight}) AS ewma_{span}")

    blocks = series.selectExpr(
        "*",
        f"{row_index} div {_EWMA_BLOCK_SIZE} AS _block",
        f"{row_index} % {_EWMA_BLOCK_SIZE} AS _step",
    )
    return blocks.selectExpr("*", *sum_exprs).selectExpr(*series.columns, *ewma_exprs)


def with_features(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add all features, leaving nulls where a series has insufficient history."""
    df = series
    for transform in (
        with_weighted_means,
        with_lags,
        with_moving_averages,
        with_rolling_deviations,
        with_rates_of_change,
        with_calendar,
    ):
        df = transform(df, spec)
    return df.selectExpr(*series.columns, *history_features(spec), *CALENDAR_FEATURES)


def build_feature_matrix(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add all features and fill their nulls with 0, so that a series' first rows can also be used for training."""
    fill_exprs = {name: expr(zero_filled(name)) for name in history_features(spec)}
    return with_features(series, spec).withColumns(fill_exprs)


def zero_filled(feature: str) -> str:
    return f"coalesce({feature}, 0D)"


def lag_model_inputs(matrix: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Lag every non-calendar input by one row, using 0 for the first row.

    This prevents target leakage: the unlagged moving averages and metrics include the current day.
    """
    columns_to_lag = (*spec.companions, *history_features(spec))
    return matrix.withColumns(
        {name: expr(f"lag({name}, 1, 0) {spec.over()}") for name in columns_to_lag}
    )


def _rolling_agg_sql(aggregate: str, window_size: int, spec: SeriesSpec) -> str:
    window = spec.over(f"ROWS {window_size - 1} PRECEDING")
    return f"if(row_number() {spec.over()} >= {window_size}, {aggregate}({spec.target}) {window}, NULL)"
