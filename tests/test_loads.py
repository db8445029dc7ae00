import json
import re
from dataclasses import astuple
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest

from tallyloom.operators.facts import Grain
from tallyloom.plans import extracts, loads, reports, series, streams
from tallyloom.plans.loader import LoadResult, load
from tallyloom.plans.reports_sql import SALES
from tallyloom.sources import uploads
from tallyloom.sources.extract import Extract, IncompleteExtract, Layout
from tallyloom.sources.warehouse import Warehouse
from tallyloom.tables import (
    DIM_PRODUCT,
    FACT_SALES,
    LOAD_LOG,
    LOAD_PROBLEMS,
    ORDER_LINES,
    SHEET_RECORDS,
    STAR_TABLES,
)
from tests import plain_loader
from tests.odd_tables import HEADERS, order_lines_to_csv, sheet_xml, workbook_bytes
from tests.support import (
    add_file,
    assert_same_rows,
    copy_tables,
    make_order_line,
    query_duckdb,
    collect_rows,
)

SMALL_EXTRACT = f"""{",".join(HEADERS.values())}
A-1,1/1/2017,Desk Lamp by LUMO,Furniture,Lighting,Cust A,Springfield,US,East,Consumer,2,100,0,20
A-1,1/1/2017,Acme Stapler,Office,Tools,Cust A,Springfield,US,East,Consumer,1,10,0,2
" A-2 ",1/2/2017,"Stone & WOOD, 12"" Shelf",Furniture,Shelves,Cust B,Springfield,US,West,Corporate,4,200,0.2,-50
A-3,not a date,Acme Stapler,Office,Tools,Cust C,Dover,US,East,Consumer,1,10,0,2
A-4,1/4/2017,Acme Stapler,Office,Tools,Cust C,Dover,US,East,Consumer,many,10,0,2
A-5,1/5/2017,Desk Lamp by LUMO,Office,Lighting,Cust A,Reno,US,West,Home,1,50,0,0
A-2,1/6/2017,Acme Stapler,Office,Tools,Cust B,Reno,US,West,Corporate,3,30,0,6
A-6,12/31/2016,#1234,Office,Paper,Cust B,Reno,US,West,Corporate,0,40,0,10
"""


def load_lines(
    warehouse: Warehouse, *lines: dict, grain: Grain = Grain.ORDER
) -> LoadResult:
    return load(
        warehouse,
        uploads.extract(warehouse.spark.createDataFrame(lines, ORDER_LINES.schema)),
        grain=grain,
    )


def assert_same_content(actual: Warehouse, expected: Warehouse) -> None:
    for table in STAR_TABLES:
        assert_same_rows(
            actual.read(table).drop("created_at"),
            expected.read(table).drop("created_at"),
        )


@pytest.fixture(scope="module")
def all_sources(spark, data_dir) -> LoadResult:
    return loads.load_sources(Warehouse.trial(spark, copy_of=data_dir), data_dir)


@pytest.mark.parametrize(
    ("job", "sources"),
    [
        (loads.load_bucket_objects, ["bucket"]),
        (loads.load_sheet_records, ["sheets"]),
        (loads.load_all_sources, ["uploads", "bucket", "sheets"]),
    ],
)
def test_load_matches_reference_loader(spark, data_dir, job, sources):
    assert_same_rows(
        job(spark, data_dir), plain_loader.expected_load(data_dir, *sources)[0]
    )


def test_combined_load_matches_sequential_source_loads(all_sources, data_dir):
    facts, counts = plain_loader.expected_load(data_dir, "uploads", "bucket", "sheets")
    assert_same_rows(all_sources.added_facts(), facts)
    log_df = all_sources.warehouse.read(LOAD_LOG).where("status = 'finished'")
    assert_same_rows(log_df.select(*counts[0]), counts)


def test_all_invalid_files_and_records_are_reported(all_sources, data_dir):
    expected = [
        (file_info["object_seq"], file_info["status"])
        for _, file_info, _, _ in plain_loader.read_bucket_files(data_dir)
    ]
    expected += [
        (line["record_seq"], line["status"])
        for line in plain_loader.read_sheet_lines(data_dir)
    ]
    reported = [
        (row.seq, row.problem.partition(":")[0])
        for row in all_sources.warehouse.read(LOAD_PROBLEMS).collect()
    ]
    assert sorted(reported) == sorted(
        problem for problem in expected if problem[1] != "ok"
    )
    assert sum(counts.unusable for counts in all_sources.counts) == len(reported)


def test_new_facts_get_sequential_ids_and_utc_timestamp(all_sources):
    previous_max_id = all_sources.highest_earlier_fact_id
    new_facts = (
        all_sources.warehouse.read(FACT_SALES)
        .where(f"id > {previous_max_id}")
        .orderBy("id")
        .collect()
    )
    assert [fact.id for fact in new_facts] == list(
        range(previous_max_id + 1, previous_max_id + 1 + len(new_facts))
    )
    (loaded_at,) = {fact.created_at for fact in new_facts}
    assert abs(datetime.now(UTC) - loaded_at.replace(tzinfo=UTC)) < timedelta(hours=1)


def test_regional_report_includes_newly_loaded_facts(spark, odd_dir):
    new_facts = plain_loader.expected_load(odd_dir, "uploads", "bucket", "sheets")[0]
    sales = query_duckdb(odd_dir, f"SELECT *, 0 AS added_orders FROM {SALES}")
    sales += [
        f
        | {
            "cal_year": f["cal_date"].year,
            "added_orders": 1,
            "added_revenue": f["revenue"],
        }
        for f in new_facts
    ]
    measures = ["revenue", "profit", "orders", "added_orders", "added_revenue"]
    expected = (
        pd.DataFrame(sales)
        .assign(orders=1)
        .groupby(["cal_year", "region_name"])[measures]
        .sum()
        .reset_index()
    )
    expected["rank_no"] = (
        expected.sort_values("revenue", ascending=False).groupby("cal_year").cumcount()
        + 1
    )

    actual_df = loads.load_then_regional_report(spark, odd_dir).orderBy(
        "cal_year", "region_name"
    )
    assert collect_rows(actual_df) == expected.to_dict("records")


def test_dry_run_does_not_modify_input_tables(spark, odd_dir):
    paths_before = sorted(Path(odd_dir).rglob("*"))
    facts_df = loads.load_sheet_records(
        spark, odd_dir, spreadsheet_id="book 1", sheet_name="tab 2"
    )
    assert {fact.source_name for fact in facts_df.collect()} == {"Google Sheets: tab 2"}
    assert sorted(Path(odd_dir).rglob("*")) == paths_before


def test_csv_to_reports_end_to_end(spark, tmp_path):
    (tmp_path / "extract.csv").write_text(SMALL_EXTRACT)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    first_load, second_load = (
        loads.load_csv_files(warehouse, str(tmp_path / "extract.csv")) for _ in range(2)
    )

    assert astuple(first_load.counts[0]) == ("uploads", 8, 6, 4, 2, 0, 0)
    assert astuple(second_load.counts[0]) == ("uploads", 8, 6, 0, 6, 0, 0)
    assert [warehouse.read(table).count() for table in STAR_TABLES] == [5, 4, 2, 2, 4]
    assert tuple(reports.sales_kpis(spark, warehouse.location).first()) == (
        4,
        390,
        -20,
        pytest.approx(-200 / 39),
        97.5,
    )
    brands = [
        (row.brand, row.revenue)
        for row in reports.top_brands(spark, warehouse.location).collect()
    ]
    assert brands == [("Stone & Wood", 200), ("Lumo", 150), ("Brand Necunoscut", 40)]

    def run_report(job, *columns: str, **options) -> list[tuple]:
        return sorted(
            map(
                tuple,
                job(spark, warehouse.location, **options).select(*columns).collect(),
            )
        )

    overview_columns = ("section", "orders", "revenue", "profit")
    assert run_report(reports.sales_overview_report, *overview_columns)[-1] == (
        "total",
        3,
        350,
        -30,
    )
    assert run_report(reports.sales_overview_report, *overview_columns, regions=[]) == [
        ("total", 0, 0, 0)
    ]
    regions = run_report(
        reports.regional_performance,
        "rank_no",
        "region_name",
        "revenue",
        "profit",
        "orders",
    )
    assert regions == [(1, "East", 300, -30, 2), (2, "West", 90, 10, 2)]
    categories = run_report(
        reports.category_performance,
        "category",
        "revenue",
        "profit",
        "quantity",
        "profit_rate",
    )
    assert categories == [
        ("Furniture", 350, -30, 7, -8.57),
        ("Office", 40, 10, 0, 25.0),
    ]
    statuses = run_report(reports.profit_status_counts, "profit_status", "nr_comenzi")
    assert statuses == [("Neprofitabil", 2), ("Profitabil", 2)]
    products = run_report(
        reports.product_kpis,
        "total_products",
        "total_brands",
        "total_categories",
        "avg_profit_margin",
    )
    assert products == [(3, 3, 2, pytest.approx(40 / 9))]
    losses = run_report(
        reports.loss_making_products, "brand", "total_profit", "profit_margin"
    )
    assert losses == [("Stone & Wood", -50, -25)]


def test_load_raises_on_missing_path_or_column(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    (tmp_path / "in").mkdir()
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        loads.load_csv_files(warehouse, str(tmp_path / "absent.csv"))
    with pytest.raises(FileNotFoundError):
        loads.load_csv_files(warehouse, str(tmp_path / "in"))
    (tmp_path / "in" / "good.csv").write_text(SMALL_EXTRACT)
    (tmp_path / "in" / "bad.csv").write_text(SMALL_EXTRACT.replace("Quantity", "Qty"))
    with pytest.raises(
        IncompleteExtract, match=r"bad\.csv lacks the required columns: Quantity"
    ):
        loads.load_csv_files(warehouse, str(tmp_path / "in"))
    assert not warehouse.has(FACT_SALES)


def test_folder_load_reads_supported_formats_and_skips_others(spark, tmp_path):
    line = make_order_line(0, "X-2", sales_amount="7")
    (tmp_path / "in" / "deep er").mkdir(parents=True)
    (tmp_path / "in" / "a.csv").write_bytes(
        order_lines_to_csv(make_order_line(0, "X-1"))
    )
    (tmp_path / "in" / "notes.txt").write_text("no orders here")
    workbook = workbook_bytes(
        sheet_xml([list(HEADERS.values()), [line[column] for column in HEADERS]])
    )
    (tmp_path / "in" / "deep er" / "b.XLSX").write_bytes(workbook)

    result = loads.load_bucket_folder(Warehouse.trial(spark), str(tmp_path / "in"))
    actual = {
        fact.source_order_id: fact.source_name.partition("/in/")[2]
        for fact in result.added_facts().collect()
    }
    assert actual == {"X-1": "a.csv", "X-2": "deep er/b.XLSX"}
    assert result.counts[0].unusable == 1


@pytest.mark.parametrize(
    "load_address", [loads.load_csv_files, loads.load_bucket_folder]
)
def test_loads_hidden_files_and_reports_empty_files(spark, tmp_path, load_address):
    for name in ("a.csv", "_june.csv", ".x.csv", "_old/b.csv", "_temporary/c.csv"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(order_lines_to_csv(make_order_line(0, name)))
    for name in ("empty.csv", "_SUCCESS"):
        (tmp_path / name).touch()

    result = load_address(Warehouse.trial(spark), str(tmp_path))
    facts = result.added_facts().collect()
    assert {fact.source_order_id for fact in facts} == {
        "a.csv",
        "_june.csv",
        ".x.csv",
        "_old/b.csv",
    }
    assert all(
        re.split("[ /]", fact.source_name)[-1] == Path(fact.source_order_id).name
        for fact in facts
    )
    (problem,) = result.warehouse.read(LOAD_PROBLEMS).collect()
    assert (
        problem.source_name.endswith("empty.csv")
        and problem.problem == "unreadable: no header"
    )
    assert astuple(result.counts[0])[1:] == (4, 4, 4, 0, 0, 1)


def test_folder_load_returns_per_file_stats(spark, tmp_path):
    lines = [
        make_order_line(0, "A-1"),
        make_order_line(0, "A-1"),
        make_order_line(0, " "),
        make_order_line(0, "A-2", quantity="x"),
    ]
    files = {
        "a.csv": order_lines_to_csv(*lines),
        "b.csv": order_lines_to_csv(),
        "c.xlsx": b"",
        "d.txt": b"notes",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    stats_df = loads.load_folder(
        spark,
        "unused",
        address=str(tmp_path),
        warehouse_dir=Warehouse.trial(spark).location,
    )
    assert sorted(map(tuple, stats_df.collect())) == [
        ("a.csv", "ok", 4, 3, 1, 1, 1, 10),
        ("b.csv", "ok", 0, 0, 0, 0, 0, 0),
        ("c.xlsx", "unreadable", 0, 0, 0, 0, 0, 0),
        ("d.txt", "unsupported", 0, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("source", ["csv", "bucket", "sheets", "table"])
def test_all_sources_support_custom_headers_and_date_formats(spark, tmp_path, source):
    line = make_order_line(
        1, "A-1", order_date="05.01.2026", sales_amount="7", profit="2"
    )
    record = {
        header: line[column]
        for column, header in (
            HEADERS | {"sales_amount": "Net", "profit": "Sales"}
        ).items()
    }
    (tmp_path / "a.csv").write_text(f"{','.join(record)}\n{','.join(record.values())}")
    add_file(
        tmp_path,
        SHEET_RECORDS,
        [{"record_seq": 1, "sheet_name": "tab", "record_json": json.dumps(record)}],
    )
    source_df = spark.createDataFrame([record | {"line_no": 1}])
    job, options = {
        "csv": (loads.load_csv_uploads, {"csv_path": f"{tmp_path}/a.csv"}),
        "bucket": (loads.load_bucket_objects, {"address": f"{tmp_path}/*.csv"}),
        "sheets": (loads.load_sheet_records, {}),
        "table": (
            loads.load_table,
            {"source": source_df, "label": "partner", "order_column": "line_no"},
        ),
    }[source]
    layout = {
        "headers": {"revenue": "Net", "profit": "Sales"},
        "date_formats": ["d.M.yyyy"],
    }
    (fact,) = job(spark, str(tmp_path), **options, **layout).collect()
    assert (fact.cal_date, fact.revenue, fact.profit) == (date(2026, 1, 5), 7, 2)


def test_header_mapping_rejects_unknown_fields_and_missing_columns(spark):
    with pytest.raises(ValueError, match="Unknown fields turnover"):
        Layout({"turnover": "Net"})
    source_df = spark.createDataFrame(
        [make_order_line(1, "A-1")], ORDER_LINES.schema
    ).withColumnsRenamed(HEADERS)
    with pytest.raises(IncompleteExtract, match="required columns: Ref"):
        Extract.from_table("partner", source_df, "row_seq", Layout({"order_id": "Ref"}))


def test_dry_run_warehouse_matches_physical_copy(spark, odd_dir, tmp_path):
    dry_run_dir = Warehouse.trial(spark, copy_of=odd_dir).location
    physical_dir = copy_tables(odd_dir, tmp_path, *STAR_TABLES)
    for location in (dry_run_dir, physical_dir):
        loads.load_csv_uploads(spark, odd_dir, warehouse_dir=location)
    dry_run_copy_dir = Warehouse.trial(spark, copy_of=dry_run_dir).location
    for location in (dry_run_dir, dry_run_copy_dir):
        assert_same_rows(
            reports.sales_kpis(spark, location), reports.sales_kpis(spark, physical_dir)
        )
    assert_same_rows(
        streams.stream_daily_trend(spark, dry_run_dir),
        reports.daily_trend(spark, physical_dir),
    )


def test_loads_dataframe_with_default_headers(spark):
    lines_df = spark.createDataFrame(
        [make_order_line(9, "A-1"), make_order_line(4, "A-1", sales_amount="3")],
        ORDER_LINES.schema,
    )
    typed_df = lines_df.selectExpr(
        "* EXCEPT (order_date, profit)",
        "date'2026-03-01' AS order_date",
        "1e-7 AS unit_price",
    )
    extract = Extract.from_table(
        "Bob's tills", typed_df.withColumnsRenamed(HEADERS), order_column="row_seq"
    )
    (fact,) = load(Warehouse.trial(spark), extract).added_facts().collect()
    assert (fact.revenue, fact.unit_price, fact.profit, fact.source_name) == (
        3,
        1e-7,
        0,
        "Bob's tills",
    )


def test_incremental_loads_with_replay_match_full_load(spark, odd_dir):
    lines_df = ORDER_LINES.read(spark, odd_dir)
    full_warehouse = Warehouse.trial(spark)
    incremental_warehouse = Warehouse.trial(spark)
    load(full_warehouse, uploads.extract(lines_df))
    for batch_df in (
        lines_df.where("row_seq < 100"),
        lines_df.where("row_seq >= 100"),
        lines_df,
    ):
        load(incremental_warehouse, uploads.extract(batch_df))
    assert_same_content(incremental_warehouse, full_warehouse)


@pytest.mark.parametrize(
    "failing_table", [DIM_PRODUCT, FACT_SALES], ids=lambda table: table.name
)
def test_failed_load_is_logged_and_completes_on_retry(
    spark, monkeypatch, failing_table
):
    lines = [
        make_order_line(1, "A-1"),
        make_order_line(2, "A-2", product_name="Lamp", customer_name=None),
    ]
    expected_warehouse = Warehouse.trial(spark)
    warehouse = Warehouse.trial(spark)
    load_lines(expected_warehouse, *lines)
    warehouse.create_missing_tables()

    def append_or_fail(table, rows):
        if table is failing_table:
            raise OSError("disk full")
        Warehouse.append(warehouse, table, rows)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(warehouse, "append", append_or_fail)
        load_lines(warehouse, *lines)
    assert [
        (row.status, row.failure) for row in warehouse.read(LOAD_LOG).collect()
    ] == [("failed", "OSError: disk full")]
    assert warehouse.read(FACT_SALES).isEmpty()

    load_lines(Warehouse(spark, warehouse.location), *lines)
    assert_same_content(warehouse, expected_warehouse)


def test_order_product_grain_inserts_only_new_products_for_existing_order(spark):
    warehouse = Warehouse.trial(spark)
    lines = [
        make_order_line(1, "A-1"),
        make_order_line(2, "A-1", product_name=None),
        make_order_line(3, "A-1", product_name=None),
    ]
    assert (
        load_lines(warehouse, *lines, grain=Grain.ORDER_PRODUCT).counts[0].inserted == 2
    )
    second_load = load_lines(
        warehouse,
        *lines,
        make_order_line(4, "A-1", product_name="Lamp"),
        grain=Grain.ORDER_PRODUCT,
    )
    assert [fact.product_name for fact in second_load.added_facts().collect()] == [
        "Lamp"
    ]
    assert series.daily_segment_totals(spark, warehouse.location).first().nr_orders == 1


def test_rejected_lines_are_written_with_all_source_columns(spark, odd_dir, tmp_path):
    reject_dir = str(tmp_path / "rejects")
    rejected_df = extracts.rejected_order_lines(spark, odd_dir, reject_dir=reject_dir)
    expected_df = ORDER_LINES.read(spark, odd_dir).join(
        rejected_df, "row_seq", "left_semi"
    )
    assert_same_rows(
        spark.read.parquet(reject_dir).drop("reason", "raw_value"), expected_df
    )


def test_unresolved_orders_are_counted_and_quarantined(spark, odd_dir, caplog):
    unresolved_df = extracts.resolve_fact_keys(spark, odd_dir).where(
        "unresolved IS NOT NULL"
    )
    count, location = caplog.records[-1].args
    assert count == unresolved_df.count()
    assert_same_rows(spark.read.parquet(location), unresolved_df)
