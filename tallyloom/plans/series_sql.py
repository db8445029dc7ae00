"""Expected results of the ``series`` jobs, in DuckDB SQL over views named after the tables."""

from tallyloom.plans.reports_sql import SALES, sum_money, sum_units

DAILY_SEGMENT_TOTALS = f"""
    SELECT date_id AS date_key, cal_date, region_name, category, sum(revenue)::DECIMAL(28,4) AS daily_revenue,
           sum(quantity)::BIGINT AS daily_quantity, count(DISTINCT source_order_id) AS nr_orders
    FROM {SALES} GROUP BY ALL"""

_METRICS = f"""
    {sum_money("revenue")}::DOUBLE AS daily_revenue, {sum_units("quantity")} AS daily_quantity, count(*) AS nr_orders"""

DAILY_SERIES_BY_REQUEST = f"""
    SELECT request_id, cal_date, {_METRICS}, coalesce(r.metric_name, 'daily_revenue') AS metric_name,
           CASE r.metric_name WHEN 'daily_quantity' THEN daily_quantity WHEN 'nr_orders' THEN nr_orders
                              ELSE daily_revenue END AS metric_value
    FROM forecast_requests AS r JOIN {SALES} AS s
      ON (coalesce(r.region_name, '') = '' OR r.region_name = s.region_name)
     AND (coalesce(r.category, '') = '' OR r.category = s.category)
    WHERE cal_date IS NOT NULL
      AND coalesce(r.metric_name, 'daily_revenue') IN ('daily_revenue', 'daily_quantity', 'nr_orders')
    GROUP BY request_id, cal_date, r.metric_name"""

DAILY_SERIES_ALL_SLICES = f"""
    SELECT coalesce(s.region_name, 'ALL') AS region_name, coalesce(s.category, 'ALL') AS category, cal_date, {_METRICS}
    FROM {SALES} AS s WHERE cal_date IS NOT NULL
    GROUP BY cal_date, CUBE (s.region_name, s.category)
    HAVING (grouping(s.region_name) = 1 OR s.region_name NOT IN ('', 'ALL'))
       AND (grouping(s.category) = 1 OR s.category NOT IN ('', 'ALL'))"""

_SERIES_DATE_KEYS = "region_name, category, cal_date"
_SERIES_PARTITION = "PARTITION BY region_name, category"
_ORDERED_WINDOW = f"{_SERIES_PARTITION} ORDER BY cal_date"
_NUMBERED_ROWS = f"""(
    SELECT *, (row_number() OVER ({_ORDERED_WINDOW}) - 1)::INTEGER AS row_no, count(*) OVER ({_SERIES_PARTITION}) AS row_count
    FROM ({DAILY_SERIES_ALL_SLICES}))"""


def _rolling_agg_sql(agg_func: str, window_size: int) -> str:
    return f"if(row_no >= {window_size - 1}, {agg_func}(daily_revenue) OVER ({_ORDERED_WINDOW} ROWS {window_size - 1} PRECEDING), NULL)"


def _ewma_sql(span: int) -> str:
    history = f"(list(daily_revenue) OVER ({_ORDERED_WINDOW} ROWS UNBOUNDED PRECEDING))"
    weights = f"[pow(1 - 2 / {span + 1}, age) FOR age IN range(row_no, -1, -1)]"
    return f"list_dot_product({history}, {weights}) / list_sum({weights})"


_LAGS = {
    f"lag_{lag}": f"lag(daily_revenue, {lag}) OVER ({_ORDERED_WINDOW})"
    for lag in (7, 14, 30, 60, 90)
}
_ROLLING_MEANS = {
    f"ma_{window_size}": _rolling_agg_sql("avg", window_size)
    for window_size in (7, 14, 30, 60)
}
_EWMAS = {f"ewma_{span}": _ewma_sql(span) for span in (7, 30)}
_ROLLING_STDDEVS = {
    f"std_{window_size}": _rolling_agg_sql("stddev_samp", window_size)
    for window_size in (7, 30)
}
_PCT_CHANGES = {
    f"roc_{lag}": f"daily_revenue / nullif({_LAGS[f'lag_{lag}']}, 0) - 1"
    for lag in (7, 30)
}
_HISTORY_EXPRS = _LAGS | _ROLLING_MEANS | _EWMAS | _ROLLING_STDDEVS | _PCT_CHANGES
_CALENDAR_EXPRS = {
    "trend": "row_no",
    "day_of_week": "(isodow(cal_date) - 1)::INTEGER",
    "cal_month": "month(cal_date)::INTEGER",
    "cal_quarter": "quarter(cal_date)::INTEGER",
    "day_of_month": "day(cal_date)::INTEGER",
    "day_of_year": "dayofyear(cal_date)::INTEGER",
    "is_weekend": "(isodow(cal_date) >= 6)::INTEGER",
}
_INPUTS = ["daily_quantity", "nr_orders", *_HISTORY_EXPRS, *_CALENDAR_EXPRS]


def _select(
    passthrough_columns: str, exprs: dict[str, str], source: str = _NUMBERED_ROWS
) -> str:
    return f"SELECT {passthrough_columns}, {', '.join(f'{sql} AS {name}' for name, sql in exprs.items())} FROM {source}"


LAG_FEATURES = _select(f"{_SERIES_DATE_KEYS}, daily_revenue", _LAGS)
MOVING_AVERAGES = _select(f"{_SERIES_DATE_KEYS}, daily_revenue", _ROLLING_MEANS)
EWMA_FEATURES = _select(f"{_SERIES_DATE_KEYS}, daily_revenue", _EWMAS)
ROLLING_STD = _select(f"{_SERIES_DATE_KEYS}, daily_revenue", _ROLLING_STDDEVS)
RATE_OF_CHANGE = _select(f"{_SERIES_DATE_KEYS}, daily_revenue", _PCT_CHANGES)
CALENDAR_FEATURES = _select(_SERIES_DATE_KEYS, _CALENDAR_EXPRS)
FEATURE_MATRIX = _select(
    f"{_SERIES_DATE_KEYS}, daily_revenue, daily_quantity, nr_orders",
    {name: f"coalesce({sql}, 0)" for name, sql in _HISTORY_EXPRS.items()}
    | _CALENDAR_EXPRS,
)

_UNFILLED = f"({_select(f'{_SERIES_DATE_KEYS}, row_no', _HISTORY_EXPRS)})"
_PRECEDING_WINDOW = (
    f"OVER ({_SERIES_PARTITION}, feature ORDER BY cal_date ROWS UNBOUNDED PRECEDING)"
)
_FOLLOWING_WINDOW = f"OVER ({_SERIES_PARTITION}, feature ORDER BY cal_date DESC ROWS UNBOUNDED PRECEDING)"
_VALUES_WITH_NEIGHBOURS = f"""(
    SELECT *, last_value(if(x IS NULL, NULL, [row_no, x]) IGNORE NULLS) {_PRECEDING_WINDOW} AS earlier,
              last_value(if(x IS NULL, NULL, [row_no, x]) IGNORE NULLS) {_FOLLOWING_WINDOW} AS later
    FROM {_UNFILLED} UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(_HISTORY_EXPRS)})))"""

MISSING_VALUE_PROFILE = f"""
    SELECT region_name, category, feature, count(*) AS row_count, count(*) - count(x) AS missing_count,
           count(*) FILTER (x IS NULL AND earlier IS NOT NULL AND later IS NOT NULL) AS inner_missing
    FROM {_VALUES_WITH_NEIGHBOURS} GROUP BY ALL"""

_LINEAR_INTERPOLATION = "earlier[2] + (later[2] - earlier[2]) * (row_no - earlier[1]) / (later[1] - earlier[1])"
INTERPOLATED_FEATURES = _select(
    _SERIES_DATE_KEYS,
    {
        name: f"max(coalesce(x, {_LINEAR_INTERPOLATION}, earlier[2], later[2])) FILTER (feature = '{name}')"
        for name in _HISTORY_EXPRS
    },
    f"{_VALUES_WITH_NEIGHBOURS} GROUP BY ALL",
)

MEDIAN_FILLED_FEATURES = _select(
    _SERIES_DATE_KEYS,
    {
        name: f"coalesce({name}, median({name}) OVER ({_SERIES_PARTITION}), 0)"
        for name in _HISTORY_EXPRS
    },
    _UNFILLED,
)


def _clip_sql(column: str) -> str:
    q1, q3 = (
        f"quantile_cont({column}::DOUBLE, {quantile}) OVER ({_SERIES_PARTITION})"
        for quantile in (0.25, 0.75)
    )
    lower = f"greatest({q1} - 3 * ({q3} - {q1}), -1e6)"
    upper = f"least({q3} + 3 * ({q3} - {q1}), 1e6)"
    return f"list_sort([{lower}, {column}, {upper}])[2]"


def _standardize_sql(column: str) -> str:
    mean = f"avg({column}) OVER ({_SERIES_PARTITION})"
    stddev = f"stddev_pop({column}) OVER ({_SERIES_PARTITION})"
    return f"if({stddev} < 1e-9 * greatest(1, abs({mean})), 0, ({column} - {mean}) / {stddev})"


CLIPPED_INPUTS = _select(
    f"{_SERIES_DATE_KEYS}, daily_revenue",
    {name: _clip_sql(name) for name in _INPUTS},
    f"({FEATURE_MATRIX})",
)
STANDARDIZED_INPUTS = _select(
    f"{_SERIES_DATE_KEYS}, daily_revenue",
    {name: _standardize_sql(name) for name in _INPUTS},
    f"({CLIPPED_INPUTS})",
)

CHRONOLOGICAL_SPLIT = f"""
    SELECT {_SERIES_DATE_KEYS}, daily_revenue, row_no, if(row_no < 4 * row_count // 5, 'train', 'test') AS split_name FROM {_NUMBERED_ROWS}"""

EXPANDING_FOLDS = f"""
    SELECT region_name, category, fold, cal_date, row_no,
           if(row_no < row_count - (3 - fold) * (row_count // 4), 'train', 'test') AS split_name
    FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM {_NUMBERED_ROWS})
    WHERE row_count >= 4 AND row_no < row_count - (2 - fold) * (row_count // 4)"""
