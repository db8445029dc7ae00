"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from tallyloom.operators.lookup import Lookup, join_lookups, prefilter_by_keys
from tallyloom.operators.ordering import first_per_new_key
from tallyloom.plans import extracts, forecasts, loads, reports, series, training
from tallyloom.session import estimate_size_bytes
from tallyloom.tables import DIM_PRODUCT, FACT_SALES, STAR_TABLES
from tests.support import add_file, assert_same_rows, copy_tables, collect_rows


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job, input_dir: str = sample_dir, **options) -> str:
        job(spark, input_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "job",
    [
        extracts.extract_brand,
        extracts.load_stats,
        reports.sales_kpis_by_selection,
        reports.sales_overview_report,
        series.daily_series_by_request,
        series.interpolate_linear,
    ],
)
def test_cleaning_report_and_feature_jobs_avoid_python_udfs_and_non_equi_joins(
    plan_of, job
):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        " ".join(parse_plan_operators(plan_of(job))),
    )


def test_reports_use_column_pruning_and_predicate_pushdown(plan_of):
    expected_schema = "struct<date_id:bigint,product_id:bigint,region_id:bigint,revenue:decimal(18,4),profit:decimal(18,4)>"
    assert f"ReadSchema: {expected_schema}" in plan_of(reports.regional_performance)
    assert re.search(
        r"PushedFilters: .*EqualTo\(cal_year,2024\)",
        plan_of(reports.sales_overview_report, years=[2024]),
    )


@pytest.mark.parametrize(
    "job", [reports.sales_detail, reports.sales_kpis, extracts.skip_loaded_orders]
)
def test_jobs_respect_session_broadcast_threshold(plan_of, no_broadcasts, job):
    assert "BroadcastExchange" not in parse_plan_operators(plan_of(job))


def test_top_products_avoids_full_sort(plan_of):
    assert "TakeOrderedAndProject" in parse_plan_operators(
        plan_of(reports.top_products)
    )


def test_dedup_orders_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(extracts.dedup_orders)
    assert "partial_min" in plan and "Window" not in parse_plan_operators(plan)


def test_features_and_fitting_share_one_shuffle(plan_of):
    assert parse_plan_operators(plan_of(training.fit_ridge)).count("Exchange") == 1


def parse_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in a formatted plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)


def test_sales_overview_pushes_down_year_filter_and_shuffles_facts_once(
    plan_of, configure, odd_dir, tmp_path
):
    location = copy_tables(odd_dir, tmp_path, *STAR_TABLES)
    add_file(location, DIM_PRODUCT, [{"id": 10**6 + n} for n in range(100_000)])
    add_file(
        location,
        FACT_SALES,
        [{"id": 10**6 + n, "product_id": n} for n in range(100_000)],
    )
    configure("spark.sql.autoBroadcastJoinThreshold", 50_000)
    plan = plan_of(reports.sales_overview_report, location)
    assert re.search(
        r"PushedFilters: \[.*In\(date_id,", plan
    ) and "SortMergeJoin" in parse_plan_operators(plan)
    assert (
        sum(
            "product_id" in columns and "profit" in columns
            for columns in parse_shuffle_columns(plan)
        )
        == 1
    )


def test_order_count_does_not_shuffle_order_ids(plan_of):
    (columns,) = parse_shuffle_columns(plan_of(series.daily_segment_totals))
    assert "source_order_id" not in columns


def test_prefilter_drops_most_unmatched_keys_when_batch_is_too_large_to_broadcast(
    spark, no_broadcasts
):
    existing_df = spark.range(300_000).selectExpr(
        "nullif(concat('A-', id), 'A-7') AS order_id"
    )
    batch_df = spark.range(-5_000, 5_000).selectExpr(
        "nullif(concat('A-', id), 'A-7') AS order_id"
    )
    filtered_df = prefilter_by_keys(existing_df, batch_df, null_matches=True)
    assert (
        filtered_df.intersect(batch_df).count() == 5_000 and filtered_df.count() < 5_100
    )


def test_string_keys_are_not_broadcast_when_uncompressed_size_exceeds_threshold(
    spark, configure, tmp_path, capsys
):
    def create_names_table(start: int, end: int, subdir: str):
        names_df = spark.range(start, end).selectExpr(
            "id", "nullif(concat('Customer ', id), 'Customer 7') AS name"
        )
        names_df.write.parquet(str(tmp_path / subdir))
        return spark.read.parquet(str(tmp_path / subdir))

    existing_df = create_names_table(0, 20_000, "known")
    batch_df = create_names_table(-30_000, 10_000, "batch")
    configure(
        "spark.sql.autoBroadcastJoinThreshold", 2 * estimate_size_bytes(existing_df)
    )
    id_lookup = Lookup(
        existing_df.withColumnRenamed("id", "member_id"), ["name"], null_matches=True
    )
    new_df = first_per_new_key(
        batch_df, existing_df.select("name"), "id", [], null_matches=True
    )
    resolved_df = join_lookups(batch_df, id_lookup, how="left", unique_column="id")
    for result_df in (new_df, resolved_df):
        result_df.explain()
        assert "BroadcastExchange" not in capsys.readouterr().out
    assert sorted(row.id for row in new_df.collect()) == list(range(-30_000, 0))
    actual = sorted((row.id, row.member_id) for row in resolved_df.collect())
    assert actual == [(n, n if n >= 0 else None) for n in range(-30_000, 10_000)]


@pytest.mark.parametrize(
    "job",
    [
        extracts.resolve_fact_keys,
        loads.load_order_line_facts,
        reports.approx_outlier_fences,
        forecasts.product_demand_forecast,
    ],
)
def test_results_are_unchanged_with_broadcast_joins_disabled(
    spark, odd_dir, configure, job
):
    expected = collect_rows(job(spark, odd_dir))
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert expected
    assert_same_rows(job(spark, odd_dir), expected)
