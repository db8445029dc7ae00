"""Jobs that inspect and validate the extracts in a data directory before loading. No warehouse table is modified."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyloom.operators import accounting, audits, cleaning, facts, sketches
from tallyloom.operators.dimensions import (
    DIMENSION_ID_COLUMNS,
    NATURAL_KEYS,
    PRODUCT,
    find_new_members,
    resolve_dimension_keys,
)
from tallyloom.sources import bucket, sheets, uploads
from tallyloom.sources.warehouse import Warehouse, read_star
from tallyloom.storage import Workspace, write_table
from tallyloom.tables import (
    BUCKET_OBJECTS,
    DIM_PRODUCT,
    ORDER_LINES,
    SHEET_RECORDS,
    Star,
)

logger = logging.getLogger(__name__)


def scan_csv_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell in the bucket's CSV files. Unreadable files are reported and skipped."""
    return _scan_object_cells(spark, data_dir, "csv")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell on the first sheet of each bucket workbook. Unreadable files are reported."""
    return _scan_object_cells(spark, data_dir, "xlsx")


def bucket_object_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each bucket object can be loaded, with the reason if it cannot."""
    return bucket.get_object_statuses(
        bucket.decode(BUCKET_OBJECTS.read(spark, data_dir))
    )


def map_extract_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the rows of all loadable bucket files to the common order line schema."""
    return bucket.map_to_order_lines(
        bucket.decode(BUCKET_OBJECTS.read(spark, data_dir))
    )


def scan_sheet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse spreadsheet records into the common order line schema, flagging unusable records."""
    return sheets.parse_records(SHEET_RECORDS.read(spark, data_dir)).drop(
        "missing_fields"
    )


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid uploaded lines, cast and trimmed, without deduplicating them."""
    lines = cleaning.filter_valid_lines(
        uploads.parse_order_lines(ORDER_LINES.read(spark, data_dir))
    )
    return lines.selectExpr("row_seq", *cleaning.LINE_FIELDS)


def rejected_order_lines(
    spark: SparkSession, data_dir: str, *, reject_dir: str | None = None
) -> DataFrame:
    """Write the uploaded lines that fail validation, with all raw values, and return the rejection reasons.

    ``reject_dir`` must not exist yet. It defaults to a new directory under the checkpoint root.
    """
    reject_dir = reject_dir or Workspace(spark, "rejects").path("rejected_order_lines")
    rejected = cleaning.get_rejected_lines(_raw_lines(spark, data_dir))
    written = write_table(
        rejected.withColumnRenamed("revenue", "sales_amount"), reject_dir
    )
    return written.select("row_seq", "file_name", "reason", "raw_value")


def extract_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the brand of each uploaded product that is not yet in the product dimension."""
    existing_products = Warehouse(spark, data_dir).read(DIM_PRODUCT)
    new_products = find_new_members(
        PRODUCT, clean_order_lines(spark, data_dir), existing_products, "row_seq"
    )
    return new_products.select("product_name", "brand")


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate uploads to the first valid line per order, with a count of the dropped lines."""
    lines = clean_order_lines(spark, data_dir).select(
        "order_id",
        "row_seq",
        "order_date",
        "product_name",
        "customer_name",
        "quantity",
        "revenue",
        "profit",
    )
    return facts.get_first_line_per_order(
        lines, "row_seq", dropped_lines=count("*") - 1
    )


def skip_loaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid uploaded lines for orders that are not yet in the warehouse."""
    lines = facts.get_unloaded_lines(
        _raw_lines(spark, data_dir), read_star(spark, data_dir), "row_seq"
    )
    return lines.select(
        "row_seq", "order_id", "order_date", "product_name", "quantity", "revenue"
    )


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each uploaded order's surrogate keys in the existing dimensions.

    Orders with an unresolved key are treated as errors: they are counted and written to a separate partition.
    """
    lines = clean_order_lines(spark, data_dir).select(
        "order_id", "row_seq", *NATURAL_KEYS
    )
    workspace = Workspace(spark, "resolution")
    with Workspace(spark, "orders") as staging:
        orders = staging.materialize(
            facts.get_first_line_per_order(lines, "row_seq"), "first_lines"
        )
        resolved = resolve_dimension_keys(
            orders, Star(Warehouse(spark, data_dir).read), "row_seq"
        ).selectExpr(
            "order_id",
            "row_seq",
            *DIMENSION_ID_COLUMNS,
            "unresolved",
            "if(unresolved IS NULL, 'storable', 'error') AS outcome",
        )
        outcomes = workspace.materialize(resolved, "orders", partition_by="outcome")
    if error_count := outcomes.where("outcome = 'error'").count():
        logger.warning(
            "Orders with unknown members: %d, listed in %s",
            error_count,
            workspace.path("orders/outcome=error"),
        )
    return outcomes.drop("outcome")


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, inserted, skipped and error row counts that a load would produce for each upload."""
    lines = uploads.parse_order_lines(ORDER_LINES.read(spark, data_dir))
    return accounting.reconcile_uploads(lines, read_star(spark, data_dir))


def reconcile_load_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down uploaded revenue by month and load outcome (inserted, or the reason for exclusion)."""
    return accounting.reconcile_revenue(
        clean_order_lines(spark, data_dir), read_star(spark, data_dir)
    )


def audit_extract_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded values that exceed the text column length limit of a relational warehouse."""
    return audits.find_overlong_values(_raw_lines(spark, data_dir))


def approx_extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders, products and customers for each uploaded file."""
    return sketches.estimate_upload_cardinalities(ORDER_LINES.read(spark, data_dir))


def _raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.select_raw_lines(ORDER_LINES.read(spark, data_dir))


def _scan_object_cells(spark: SparkSession, data_dir: str, extension: str) -> DataFrame:
    workspace = Workspace(spark, "scan")
    objects = bucket.filter_by_extension(
        BUCKET_OBJECTS.read(spark, data_dir), extension
    )
    decoded = workspace.materialize(bucket.decode(objects), "decoded")
    workspace.report(
        bucket.get_unreadable_objects(decoded),
        "unreadable",
        f"Unreadable {extension} files",
    )
    return bucket.explode_cells(decoded)
