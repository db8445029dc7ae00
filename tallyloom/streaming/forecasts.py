"""Update forecasts incrementally from the fact table, retraining only the series affected by new facts."""

from pyspark.sql import DataFrame

from tallyloom.models.forecasting import FORECAST_COLUMNS, forecast_ensemble
from tallyloom.operators.sales import aggregate_sales, compute_totals
from tallyloom.operators.series import (
    SEGMENT,
    SeriesSpec,
    daily_metrics,
    repartition_by_series,
    explode_slices,
)
from tallyloom.operators.splits import split_trainable_series
from tallyloom.sources.snapshots import SnapshotTable
from tallyloom.sources.warehouse import Warehouse
from tallyloom.storage import Workspace
from tallyloom.streaming.reports import SALE_COLUMNS, LiveTable, start_live_table
from tallyloom.tables import MONEY_TOTAL

_SERIES_DAY_SCHEMA = "region_name string, category string, cal_date date"
_DAILY_SERIES_SCHEMA = f"{_SERIES_DAY_SCHEMA}, orders bigint, revenue {MONEY_TOTAL}, profit {MONEY_TOTAL}, quantity bigint"
_FORECASTS_SCHEMA = ", ".join(
    [_SERIES_DAY_SCHEMA, *(f"{column} double" for column in FORECAST_COLUMNS)]
)


def live_forecasts(
    facts: DataFrame,
    warehouse: Warehouse,
    location: str,
    interval: str | None = None,
    spec: SeriesSpec = SeriesSpec(),
) -> LiveTable:
    """Maintain the ``daily_series`` and ``forecasts`` tables under ``location``, and return ``forecasts``.

    The series store exact decimal sums, so the forecasts do not depend on micro-batch boundaries.
    """
    spark = warehouse.spark
    series_table = SnapshotTable(
        spark, f"{location}/daily_series", _DAILY_SERIES_SCHEMA
    )
    forecasts_table = SnapshotTable(
        spark, f"{location}/forecasts", _FORECASTS_SCHEMA, keys=SEGMENT
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(spark, "changes") as workspace:
            totals_df = compute_totals(
                warehouse.star_of(batch_df), "cal_date", *SEGMENT
            ).where("cal_date IS NOT NULL")
            incoming_df = explode_slices(workspace.materialize(totals_df, "segments"))
            series_table.publish(
                aggregate_sales(
                    series_table.read().unionByName(incoming_df), *SEGMENT, "cal_date"
                ),
                version=batch_id,
            )

            affected_df = series_table.read().join(
                incoming_df.select(*SEGMENT).distinct(), list(SEGMENT), "left_semi"
            )
            trainable_df = split_trainable_series(
                daily_metrics(repartition_by_series(affected_df, spec), *SEGMENT), spec
            )
            forecasts_table.upsert(forecast_ensemble(trainable_df, spec, workspace))

    return start_live_table(
        forecasts_table, facts.select(*SALE_COLUMNS), process_batch, interval
    )
