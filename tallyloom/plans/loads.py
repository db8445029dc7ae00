"""Jobs that load the extracts in a data directory into a warehouse.

If ``warehouse_dir`` is set, a job updates that warehouse in place. Otherwise it performs a dry run
against a copy of the warehouse in ``data_dir``, stored under the checkpoint root. For sources with
custom ``headers`` or ``date_formats``, pass the settings described in ``sources.extract.Layout``.
"""

from collections.abc import Sequence
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.operators.accounting import reconcile_files
from tallyloom.operators.dimensions import (
    CUSTOMER,
    DATE,
    DIMENSION_ID_COLUMNS,
    PRODUCT,
    REGION,
    Dimension,
)
from tallyloom.operators.facts import Grain
from tallyloom.operators.sales import rank_yearly_regions_with_delta
from tallyloom.plans.extracts import clean_order_lines
from tallyloom.plans.loader import LoadResult, add_members, load
from tallyloom.sources import bucket, sheets, uploads
from tallyloom.sources.extract import DEFAULT_LAYOUT, Extract, Layout, LayoutSettings
from tallyloom.sources.files import StoredFile, list_files, create_listing_df
from tallyloom.sources.warehouse import Warehouse
from tallyloom.storage import Workspace
from tallyloom.tables import (
    BUCKET_OBJECTS,
    FACT_SALES,
    LOAD_FILES,
    ORDER_LINES,
    SHEET_RECORDS,
)


def target_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Warehouse:
    return (
        Warehouse(spark, warehouse_dir)
        if warehouse_dir
        else Warehouse.trial(spark, copy_of=data_dir)
    )


def load_csv_files(
    warehouse: Warehouse, path: str, layout: Layout = DEFAULT_LAYOUT
) -> LoadResult:
    """Load CSV files of any size with header rows. Empty files are reported; any other file error fails the run."""
    with Workspace(warehouse.spark, "uploads") as workspace:
        return load(
            warehouse,
            uploads.extract_files(list_files(warehouse.spark, path), workspace, layout),
        )


def load_bucket_folder(
    warehouse: Warehouse, address: str, layout: Layout = DEFAULT_LAYOUT
) -> LoadResult:
    """Run ``load_files`` on all files under a directory or object store URI."""
    return load_files(warehouse, list_files(warehouse.spark, address), layout)


def load_files(
    warehouse: Warehouse,
    files: Sequence[StoredFile],
    layout: Layout = DEFAULT_LAYOUT,
    load_name: str = "batch",
) -> LoadResult:
    """Load CSV files and workbooks, skipping unusable ones. Every file is recorded in the ``load_files`` table."""

    def record_file_outcomes(extracted_rows: DataFrame, result: LoadResult) -> None:
        outcomes = reconcile_files(
            create_listing_df(warehouse.spark, files),
            extracted_rows,
            result.additions().facts,
        )
        warehouse.append(
            LOAD_FILES, outcomes.withColumn("loaded_at", lit(result.loaded_at))
        )

    with Workspace(warehouse.spark, "files") as workspace:
        return load(
            warehouse,
            bucket.extract_files(files, workspace, layout),
            load_name=load_name,
            account=record_file_outcomes,
        )


def load_sources(
    warehouse: Warehouse, data_dir: str, layout: Layout = DEFAULT_LAYOUT
) -> LoadResult:
    """Load uploads, bucket objects and sheet records in a single pass, in that order of precedence."""
    spark = warehouse.spark
    return load(
        warehouse,
        uploads.extract(ORDER_LINES.read(spark, data_dir), layout),
        bucket.extract(BUCKET_OBJECTS.read(spark, data_dir), layout),
        sheets.extract(SHEET_RECORDS.read(spark, data_dir), layout),
    )


def load_csv_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    warehouse_dir: str | None = None,
    **layout: Unpack[LayoutSettings],
) -> DataFrame:
    """Load the ``order_lines`` table, or the CSV files at ``csv_path``, and return the inserted facts."""
    warehouse = target_warehouse(spark, data_dir, warehouse_dir)
    if csv_path is not None:
        return load_csv_files(warehouse, csv_path, Layout(**layout)).added_facts()
    return load(
        warehouse, uploads.extract(ORDER_LINES.read(spark, data_dir), Layout(**layout))
    ).added_facts()


def load_bucket_objects(
    spark: SparkSession,
    data_dir: str,
    *,
    address: str | None = None,
    warehouse_dir: str | None = None,
    **layout: Unpack[LayoutSettings],
) -> DataFrame:
    """Load the ``bucket_objects`` table, or the files under ``address``, and return the inserted facts."""
    warehouse = target_warehouse(spark, data_dir, warehouse_dir)
    if address is not None:
        return load_bucket_folder(warehouse, address, Layout(**layout)).added_facts()
    return load(
        warehouse,
        bucket.extract(BUCKET_OBJECTS.read(spark, data_dir), Layout(**layout)),
    ).added_facts()


def load_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    address: str,
    warehouse_dir: str | None = None,
    **layout: Unpack[LayoutSettings],
) -> DataFrame:
    """Load the files under ``address``, oldest first, and return each file's load outcome and row counts."""
    result = load_bucket_folder(
        target_warehouse(spark, data_dir, warehouse_dir), address, Layout(**layout)
    )
    file_outcomes = result.warehouse.read(LOAD_FILES).where(
        f"loaded_at = timestamp_ntz'{result.loaded_at}'"
    )
    return file_outcomes.selectExpr(
        "substring_index(file_path, '/', -1) AS file_name",
        "* EXCEPT (loaded_at, file_path, modified_at, file_length)",
    )


def load_table(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | DataFrame,
    label: str,
    order_column: str,
    warehouse_dir: str | None = None,
    **layout: Unpack[LayoutSettings],
) -> DataFrame:
    """Load a DataFrame or Parquet table of order lines as the source ``label``, and return the inserted facts.

    ``order_column`` must contain unique integers that define the arrival order of the lines.
    """
    source_df = spark.read.parquet(source) if isinstance(source, str) else source
    extract = Extract.from_table(label, source_df, order_column, Layout(**layout))
    return load(target_warehouse(spark, data_dir, warehouse_dir), extract).added_facts()


def load_sheet_records(
    spark: SparkSession,
    data_dir: str,
    *,
    spreadsheet_id: str | None = None,
    sheet_name: str | None = None,
    warehouse_dir: str | None = None,
    **layout: Unpack[LayoutSettings],
) -> DataFrame:
    """Load ``sheet_records``, optionally filtered to one spreadsheet or tab, and return the inserted facts."""
    records = sheets.select_tab(
        SHEET_RECORDS.read(spark, data_dir), spreadsheet_id, sheet_name
    )
    warehouse = target_warehouse(spark, data_dir, warehouse_dir)
    return load(warehouse, sheets.extract(records, Layout(**layout))).added_facts()


def load_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    **layout: Unpack[LayoutSettings],
) -> DataFrame:
    """Load all three sources and return the inserted facts. Earlier sources take precedence for duplicate orders."""
    return load_sources(
        target_warehouse(spark, data_dir, warehouse_dir), data_dir, Layout(**layout)
    ).added_facts()


def load_then_regional_report(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all three sources, then rank regions within each year and include the delta from this load."""
    result = load_sources(target_warehouse(spark, data_dir, warehouse_dir), data_dir)
    return rank_yearly_regions_with_delta(
        result.warehouse.star(), result.highest_earlier_fact_id
    )


def first_warehouse_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run an initial load from the uploads only, and return the facts. All ids start at 1 and follow arrival order."""
    warehouse = _load_new_warehouse(
        spark, data_dir, warehouse_dir, Grain.ORDER
    ).warehouse
    return warehouse.read(FACT_SALES).select(
        "id", "source_order_id", *DIMENSION_ID_COLUMNS, "quantity", "revenue", "profit"
    )


def load_order_line_facts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a warehouse at order-product grain, so that every product in an order is included."""
    facts = _load_new_warehouse(
        spark, data_dir, warehouse_dir, Grain.ORDER_PRODUCT
    ).added_facts()
    return facts.select(
        "source_order_id", "product_name", "cal_date", "quantity", "revenue", "profit"
    )


def upsert_dim_date(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new order dates from the uploads, and return the full dimension with an ``is_new`` flag."""
    return _upsert(DATE, target_warehouse(spark, data_dir, warehouse_dir), data_dir)


def upsert_dim_product(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new products from the uploads, and return the full dimension with an ``is_new`` flag."""
    return _upsert(PRODUCT, target_warehouse(spark, data_dir, warehouse_dir), data_dir)


def upsert_dim_customer(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new customers from the uploads, and return the full dimension with an ``is_new`` flag."""
    return _upsert(CUSTOMER, target_warehouse(spark, data_dir, warehouse_dir), data_dir)


def upsert_dim_region(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new (city, country) pairs from the uploads, and return the full dimension with an ``is_new`` flag."""
    return _upsert(REGION, target_warehouse(spark, data_dir, warehouse_dir), data_dir)


def _load_new_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, grain: Grain
) -> LoadResult:
    warehouse = (
        Warehouse(spark, warehouse_dir) if warehouse_dir else Warehouse.trial(spark)
    )
    return load(
        warehouse, uploads.extract(ORDER_LINES.read(spark, data_dir)), grain=grain
    )


def _upsert(dimension: Dimension, warehouse: Warehouse, data_dir: str) -> DataFrame:
    lines = clean_order_lines(warehouse.spark, data_dir)
    with Workspace(warehouse.spark, "members") as workspace:
        previous_max_id = add_members(warehouse, dimension, lines, "row_seq", workspace)
    return warehouse.read(dimension.table).withColumn(
        "is_new", col("id") > previous_max_id
    )
