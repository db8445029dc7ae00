"""Structured Streaming jobs that read files from a directory of tables.

A job processes all available data and stops, or runs indefinitely if given a trigger ``interval`` such as
``"30 seconds"``. When rerun with the same ``warehouse_dir`` or ``result_dir``, it resumes from its checkpoint
and reads only new files. Without one, it starts from scratch under the checkpoint root. ``max_files``
limits the number of files per micro-batch.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyloom.operators.facts import denormalize_facts
from tallyloom.operators.series import SeriesSettings, SeriesSpec
from tallyloom.plans.loads import target_warehouse
from tallyloom.sources import bucket, uploads
from tallyloom.sources.extract import Layout, LayoutSettings
from tallyloom.sources.warehouse import Warehouse
from tallyloom.storage import Workspace
from tallyloom.streaming import forecasts, reports
from tallyloom.streaming.batches import read_table_stream
from tallyloom.streaming.ingest import ingest, ingest_folder
from tallyloom.tables import BUCKET_OBJECTS, FACT_SALES, ORDER_LINES


def stream_ingest_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest the ``order_lines`` table as a stream and return the facts inserted by this run."""
    warehouse = target_warehouse(spark, data_dir, warehouse_dir)
    lines = read_table_stream(spark, ORDER_LINES, data_dir, max_files)
    extract_fn = partial(uploads.extract, layout=Layout(date_formats=date_formats))
    return _ingest_and_get_new_facts(
        warehouse,
        lambda: ingest(warehouse, lines, extract_fn, ORDER_LINES.name, interval),
    )


def stream_ingest_bucket(
    spark: SparkSession,
    data_dir: str,
    *,
    address: str | None = None,
    warehouse_dir: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
    **layout: Unpack[LayoutSettings],
) -> DataFrame:
    """Ingest the ``bucket_objects`` table, or the files under ``address``, as a stream and return the new facts."""
    warehouse = target_warehouse(spark, data_dir, warehouse_dir)
    if address is not None:
        return _ingest_and_get_new_facts(
            warehouse,
            lambda: ingest_folder(
                warehouse, address, Layout(**layout), max_files, interval
            ),
        )
    objects = read_table_stream(spark, BUCKET_OBJECTS, data_dir, max_files)
    extract_fn = partial(bucket.extract, layout=Layout(**layout))
    return _ingest_and_get_new_facts(
        warehouse,
        lambda: ingest(warehouse, objects, extract_fn, BUCKET_OBJECTS.name, interval),
    )


def stream_sales_kpis(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    result_dir: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the yearly sales KPIs from the fact stream and return them."""
    return _run_fact_stream(
        reports.yearly_kpis,
        Warehouse(spark, warehouse_dir),
        result_dir,
        max_files,
        interval,
    )


def stream_daily_trend(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    result_dir: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the daily revenue and profit trend from the fact stream and return it."""
    return _run_fact_stream(
        reports.daily_trend,
        Warehouse(spark, warehouse_dir),
        result_dir,
        max_files,
        interval,
    )


def stream_product_totals(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    result_dir: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each product's lifetime totals from the fact stream and return them."""
    return _run_fact_stream(
        reports.product_totals,
        Warehouse(spark, warehouse_dir),
        result_dir,
        max_files,
        interval,
    )


def stream_forecast_refresh(
    spark: SparkSession,
    warehouse_dir: str,
    *,
    result_dir: str | None = None,
    max_files: int | None = None,
    interval: str | None = None,
    **settings: Unpack[SeriesSettings],
) -> DataFrame:
    """Retrain the series affected by new facts and return all forecasts. The metric defaults to revenue."""
    start_stream = partial(forecasts.live_forecasts, spec=SeriesSpec.of(**settings))
    return _run_fact_stream(
        start_stream, Warehouse(spark, warehouse_dir), result_dir, max_files, interval
    )


def _ingest_and_get_new_facts(
    warehouse: Warehouse, start: Callable[[], StreamingQuery]
) -> DataFrame:
    warehouse.create_missing_tables()
    previous_max_id = warehouse.highest_id(FACT_SALES)
    start().awaitTermination()
    star = warehouse.star()
    return denormalize_facts(star.facts.where(col("id") > previous_max_id), star)


def _run_fact_stream(
    start_stream: Callable[..., reports.LiveTable],
    warehouse: Warehouse,
    result_dir: str | None,
    max_files: int | None,
    interval: str | None,
) -> DataFrame:
    fact_streams = (
        read_table_stream(warehouse.spark, FACT_SALES, folder, max_files)
        for folder in warehouse.folders
    )
    facts = reduce(DataFrame.union, fact_streams)
    return start_stream(
        facts,
        warehouse,
        result_dir or Workspace(warehouse.spark, "stream").location,
        interval,
    ).final_rows()
