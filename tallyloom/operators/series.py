"""Aggregate sales into any number of daily time series, with one row per series and day.

Days without sales are not zero-filled, and downstream offsets count rows, not days. A series has at
most one row per calendar day regardless of sales volume, so it fits in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Self, TypedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from tallyloom.functions.money import count_sum, money_sum
from tallyloom.operators.sales import enrich_sales, compute_totals
from tallyloom.session import estimate_size_bytes, get_shuffle_partitions
from tallyloom.tables import Star

# Sentinel for "no filter" in a series' region or category.
ALL = "ALL"
METRICS = ("daily_revenue", "daily_quantity", "nr_orders")
DEFAULT_METRIC = METRICS[0]
SEGMENT = ("region_name", "category")
INPUT_CAP = 1e6
LAGS = (7, 14, 30, 60, 90)
TEST_FRACTION = Fraction(1, 5)

_BYTES_PER_TASK = 256 * 1024


class ModelSettings(TypedDict, total=False):
    """Options accepted by every model training job. See ``SeriesSpec`` for descriptions and defaults."""

    input_cap: float
    lags: Sequence[int]
    test_share: float


class SeriesSettings(ModelSettings, total=False):
    """Options for jobs that model a single metric: ``daily_revenue``, ``daily_quantity`` or ``nr_orders``."""

    metric: str


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns that identify a series, its target metric, and the two metrics used as covariates.

    Model inputs are clipped to ``[-input_cap, input_cap]``. Use an infinite cap for series with daily
    values in the millions, or their features will saturate. ``lags`` are row offsets, and the last
    ``test_share`` of each series is held out from training.
    """

    keys: tuple[str, ...] = SEGMENT
    target: str = DEFAULT_METRIC
    companions: tuple[str, ...] = METRICS[1:]
    input_cap: float = INPUT_CAP
    lags: tuple[int, ...] = LAGS
    test_share: Fraction = TEST_FRACTION

    @classmethod
    def of(
        cls,
        metric: str = DEFAULT_METRIC,
        keys: tuple[str, ...] = SEGMENT,
        input_cap: float = INPUT_CAP,
        lags: Sequence[int] = LAGS,
        test_share: float | Fraction = TEST_FRACTION,
    ) -> Self:
        if metric not in METRICS:
            raise ValueError(
                f"Unknown metric {metric!r}; choose one of {', '.join(METRICS)}"
            )
        if not (input_cap > 0 and min(lags, default=1) > 0 and 0 < test_share < 1):
            raise ValueError(
                "The input cap and all lags must be positive, and the test share between 0 and 1"
            )
        covariates = tuple(other for other in METRICS if other != metric)
        test_fraction = Fraction(test_share).limit_denominator()
        return cls(
            keys,
            metric,
            covariates,
            input_cap,
            tuple(dict.fromkeys(lags)),
            test_fraction,
        )

    @property
    def beyond_cap(self) -> str:
        """SQL predicate for rows where the absolute value of any metric exceeds ``input_cap``."""
        abs_values = ", ".join(
            f"abs({metric})" for metric in (self.target, *self.companions)
        )
        return f"greatest({abs_values}) > double('{self.input_cap}')"

    def over(self, frame: str = "") -> str:
        """Return a SQL window clause partitioned by series and ordered by date."""
        return f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY cal_date {frame})"

    @property
    def over_all_rows(self) -> str:
        """SQL window clause spanning the whole series. Ordering keeps floating-point sums deterministic."""
        return self.over("ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")


def repartition_by_series(
    series: DataFrame, spec: SeriesSpec, *, evenly: bool = False
) -> DataFrame:
    """Repartition by series key so that downstream windows and model fits share one shuffle.

    The partition count is set explicitly because the data is small but compute-intensive. Adaptive
    query execution sizes partitions by bytes alone and would leave most cores idle.

    Hash partitioning a few dozen series can give one task twice the average load. ``evenly`` uses range
    partitioning to balance row counts. That costs an extra pass over ``series``, so it suits materialized input.
    """
    spark = series.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(series) // _BYTES_PER_TASK,
    )
    repartition = series.repartitionByRange if evenly else series.repartition
    return repartition(
        min(target_partitions, get_shuffle_partitions(spark)), *spec.keys
    )


def segment_totals(star: Star) -> DataFrame:
    """Aggregate sales by date key, region and category. Null groups are kept, and a sum of only nulls is null."""
    return (
        enrich_sales(star)
        .groupBy(col("date_id").alias("date_key"), "cal_date", *SEGMENT)
        .agg(
            F.sum("revenue").alias("daily_revenue"),
            F.sum("quantity").alias("daily_quantity"),
            _order_count(star),
        )
    )


def merge_segment_totals(existing_totals: DataFrame, new_sales: Star) -> DataFrame:
    """Merge new sales into existing totals by date, region and category. ``row_state`` records the change type.

    Distinct order counts are additive because a load never inserts an order id that is already stored.
    """
    new_totals = (
        enrich_sales(new_sales)
        .groupBy("cal_date", *SEGMENT)
        .agg(
            F.sum("revenue").alias("daily_revenue"),
            F.sum("quantity").alias("daily_quantity"),
            _order_count(new_sales),
            lit("added").alias("row_state"),
        )
    )
    return (
        new_totals.unionByName(
            existing_totals.withColumn("row_state", lit("unchanged"))
        )
        .groupBy("cal_date", *SEGMENT)
        .agg(
            money_sum("daily_revenue").alias("daily_revenue"),
            count_sum("daily_quantity").alias("daily_quantity"),
            count_sum("nr_orders").alias("nr_orders"),
            expr("if(count(*) > 1, 'updated', max(row_state))").alias("row_state"),
        )
    )


def explode_slices(df: DataFrame, all_label: str = ALL) -> DataFrame:
    """Explode each row into its cube slices: region and category, region only, category only, and grand total.

    ``all_label`` marks an unfiltered column. Values that are null, empty or equal to ``all_label`` get
    no slice of their own. Apply this after aggregation, since it emits up to four rows per input row.
    """
    for column in SEGMENT:
        labels = f"if({column} NOT IN ('', '{all_label}'), array('{all_label}', {column}), array('{all_label}'))"
        df = df.withColumn(column, expr(f"explode({labels})"))
    return df


def build_slice_series(star: Star, all_label: str = ALL) -> DataFrame:
    """Build daily series for total sales and for each region, category and region-category pair."""
    return daily_metrics(
        explode_slices(compute_totals(star, "cal_date", *SEGMENT), all_label), *SEGMENT
    )


def build_product_series(star: Star) -> DataFrame:
    """Build a daily series for each ``product_id``."""
    return daily_metrics(compute_totals(star, "product_id", "cal_date"), "product_id")


def with_target_metric(
    series: DataFrame, base_spec: SeriesSpec = SeriesSpec()
) -> tuple[DataFrame, SeriesSpec]:
    """Select each row's target and covariates by ``metric_name``, so one job can model multiple metrics."""
    keys = (*base_spec.keys, "metric_name")
    spec = replace(
        base_spec,
        keys=keys,
        target="metric_value",
        companions=("companion_1", "companion_2"),
    )
    source_columns = {
        metric: (metric, *SeriesSpec.of(metric).companions) for metric in METRICS
    }
    case_exprs = []
    for i, column in enumerate((spec.target, *spec.companions)):
        cases = " ".join(
            f"WHEN '{metric}' THEN double({sources[i]})"
            for metric, sources in source_columns.items()
        )
        case_exprs.append(f"CASE metric_name {cases} END AS {column}")
    return series.selectExpr("*", *case_exprs), spec


def daily_metrics(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up ``sales.aggregate_sales`` output into one daily series per key.

    Revenue is cast to double only after the final sum.
    """
    return (
        totals.where("cal_date IS NOT NULL")
        .groupBy(*keys, "cal_date")
        .agg(
            money_sum("revenue").cast("double").alias("daily_revenue"),
            count_sum("quantity").alias("daily_quantity"),
            count_sum("orders").alias("nr_orders"),
        )
    )


def _order_count(star: Star) -> Column:
    """Count orders. A distinct count shuffles every order id, so it is used only when ids can repeat."""
    count_fn = count if star.one_fact_per_order else count_distinct
    return count_fn("source_order_id").alias("nr_orders")
