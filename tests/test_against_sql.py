"""Compare each job that has a SQL equivalent with the result of that query in DuckDB."""

import pytest

from tallyloom import tables
from tallyloom.plans import (
    extracts,
    extracts_sql,
    forecasts,
    forecasts_sql,
    loads,
    loads_sql,
    reports,
    reports_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from tests.support import add_file, assert_same_rows, query_duckdb

SQL_BY_JOB = {
    extracts.clean_order_lines: extracts_sql.CLEAN_ORDER_LINES,
    extracts.rejected_order_lines: extracts_sql.REJECTED_ORDER_LINES,
    extracts.extract_brand: extracts_sql.NEW_PRODUCT_BRANDS,
    extracts.dedup_orders: extracts_sql.FIRST_ORDER_LINES,
    extracts.skip_loaded_orders: extracts_sql.UNLOADED_ORDER_LINES,
    extracts.resolve_fact_keys: extracts_sql.RESOLVED_FACT_KEYS,
    extracts.load_stats: extracts_sql.UPLOAD_OUTCOMES,
    extracts.reconcile_load_revenue: extracts_sql.REVENUE_OUTCOMES,
    extracts.audit_extract_lengths: extracts_sql.OVERLONG_VALUES,
    loads.load_csv_uploads: loads_sql.FACTS_ADDED_BY_UPLOADS,
    loads.first_warehouse_load: loads_sql.FACTS_OF_FIRST_LOAD,
    loads.load_order_line_facts: loads_sql.FACTS_PER_ORDER_AND_PRODUCT,
    loads.upsert_dim_date: loads_sql.DATES_AFTER_LOAD,
    loads.upsert_dim_product: loads_sql.PRODUCTS_AFTER_LOAD,
    loads.upsert_dim_customer: loads_sql.CUSTOMERS_AFTER_LOAD,
    loads.upsert_dim_region: loads_sql.REGIONS_AFTER_LOAD,
    reports.sales_overview_report: reports_sql.SALES_OVERVIEW,
    reports.executive_totals: reports_sql.EXECUTIVE_TOTALS,
    reports.sales_detail: reports_sql.SALES_DETAIL,
    reports.sales_kpis: reports_sql.SALES_KPIS,
    reports.sales_kpis_by_selection: reports_sql.SALES_KPIS_BY_SELECTION,
    reports.daily_trend: reports_sql.DAILY_TREND,
    reports.regional_performance: reports_sql.REGIONAL_PERFORMANCE,
    reports.category_performance: reports_sql.CATEGORY_PERFORMANCE,
    reports.profit_status_counts: reports_sql.PROFIT_STATUS_COUNTS,
    reports.filter_options: reports_sql.FILTER_OPTIONS,
    reports.product_analysis_report: reports_sql.PRODUCT_ANALYSIS,
    reports.product_totals: reports_sql.PRODUCT_TOTALS,
    reports.product_kpis: reports_sql.PRODUCT_KPIS,
    reports.category_summary: reports_sql.CATEGORY_SUMMARY,
    reports.top_brands: reports_sql.TOP_BRANDS,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.loss_making_products: reports_sql.LOSS_MAKING_PRODUCTS,
    series.daily_segment_totals: series_sql.DAILY_SEGMENT_TOTALS,
    series.daily_series_by_request: series_sql.DAILY_SERIES_BY_REQUEST,
    series.daily_series_all_slices: series_sql.DAILY_SERIES_ALL_SLICES,
    series.lag_features: series_sql.LAG_FEATURES,
    series.moving_averages: series_sql.MOVING_AVERAGES,
    series.ewma_features: series_sql.EWMA_FEATURES,
    series.rolling_std: series_sql.ROLLING_STD,
    series.rate_of_change: series_sql.RATE_OF_CHANGE,
    series.calendar_features: series_sql.CALENDAR_FEATURES,
    series.feature_matrix: series_sql.FEATURE_MATRIX,
    series.missing_value_profile: series_sql.MISSING_VALUE_PROFILE,
    series.interpolate_linear: series_sql.INTERPOLATED_FEATURES,
    series.impute_median: series_sql.MEDIAN_FILLED_FEATURES,
    series.clip_outliers_iqr: series_sql.CLIPPED_INPUTS,
    series.standardize_features: series_sql.STANDARDIZED_INPUTS,
    series.chronological_split: series_sql.CHRONOLOGICAL_SPLIT,
    series.expanding_cv_folds: series_sql.EXPANDING_FOLDS,
    forecasts.forecast_request_status: forecasts_sql.FORECAST_REQUEST_STATUS,
    streams.stream_ingest_orders: loads_sql.FACTS_ADDED_BY_UPLOADS,
    streams.stream_sales_kpis: streams_sql.YEARLY_KPIS,
    streams.stream_daily_trend: reports_sql.DAILY_TREND,
    streams.stream_product_totals: reports_sql.PRODUCT_TOTALS,
}

# One job for each join that switches strategy when its tables are large.
JOBS_WITH_LARGE_JOINS = [
    extracts.skip_loaded_orders,
    loads.load_csv_uploads,
    reports.sales_detail,
    reports.sales_kpis,
    reports.sales_overview_report,
    series.daily_series_all_slices,
    streams.stream_sales_kpis,
]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty_tables")
    for table in (
        *tables.STAR_TABLES,
        tables.ORDER_LINES,
        tables.REPORT_SELECTIONS,
        tables.FORECAST_REQUESTS,
    ):
        add_file(tables_dir, table, [])
    return str(tables_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), query_duckdb(data_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql_on_empty_tables(spark, empty_dir, job):
    assert_same_rows(job(spark, empty_dir), query_duckdb(empty_dir, SQL_BY_JOB[job]))


@pytest.mark.parametrize("job", JOBS_WITH_LARGE_JOINS)
def test_job_matches_reference_sql_without_broadcast_joins(
    spark, odd_dir, no_broadcasts, job
):
    assert_same_rows(job(spark, odd_dir), query_duckdb(odd_dir, SQL_BY_JOB[job]))
