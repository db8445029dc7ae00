"""Read-only reconciliation of row counts and revenue for completed or planned loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    min_by,
    substring_index,
    when,
)

from tallyloom.functions.money import count_sum, money_sum
from tallyloom.operators.cleaning import IS_VALID
from tallyloom.operators.facts import get_existing_fact_keys
from tallyloom.tables import Star

_UPLOAD_KEYS = ("file_name", "uploaded_at")


def reconcile_uploads(typed_lines: DataFrame, star: Star) -> DataFrame:
    """Return row counts per upload, where ``valid = inserted + skipped + errors``.

    Errors are valid lines without an order id. Skipped lines belong to an order that is already
    loaded, or that appears on an earlier line of any upload.
    """
    # Aggregate by order and upload so lines are parsed only once. Lines that cannot become facts get a null order id.
    per_order = typed_lines.groupBy(
        expr(f"if({IS_VALID}, order_id, NULL) AS order_id"), *_UPLOAD_KEYS
    ).agg(
        count("*").alias("extracted"),
        expr(f"count_if({IS_VALID}) AS valid"),
        F.min("row_seq").alias("first_seq"),
    )
    counts = (
        _flag_existing_orders(per_order, star)
        .groupBy(*_UPLOAD_KEYS)
        .agg(
            count_sum("extracted").alias("extracted"),
            count_sum("valid").alias("valid"),
            expr(
                "count_if(order_id IS NOT NULL AND opens_order AND NOT is_stored) AS inserted"
            ),
            count_sum("if(order_id IS NULL, valid, 0)").alias("errors"),
        )
    )
    return counts.selectExpr(
        *_UPLOAD_KEYS,
        "extracted",
        "valid",
        "inserted",
        "valid - inserted - errors AS skipped",
        "errors",
    )


def reconcile_files(
    files: DataFrame, extracted_rows: DataFrame, inserted_facts: DataFrame
) -> DataFrame:
    """Add ``status``, line counts and ``inserted_revenue`` to each row of the ``files`` listing."""
    extract_stats = extracted_rows.groupBy(
        col("arrival.seq").alias("file_no"), "source_name"
    ).agg(
        F.max(substring_index("problem", ":", 1)).alias("status"),
        expr("count_if(problem IS NULL)").alias("extracted"),
        expr(f"count_if({IS_VALID})").alias("valid"),
        expr(f"count_if({IS_VALID} AND order_id IS NULL)").alias("errors"),
    )
    insert_stats = inserted_facts.groupBy("source_name").agg(
        count("*").alias("inserted"), F.sum("revenue").alias("inserted_revenue")
    )
    file_stats = (
        files.join(
            extract_stats.join(insert_stats, "source_name", "left"), "file_no", "left"
        )
        .fillna(0)
        .fillna("ok", "status")
    )
    return file_stats.withColumn("skipped", expr("valid - inserted - errors"))


def reconcile_revenue(lines: DataFrame, star: Star) -> DataFrame:
    """Return line counts and revenue by order month and outcome. Totals match those of the valid ``lines``.

    Only ``inserted`` revenue is loaded into the warehouse. The other outcomes are ``no_order_id``,
    ``already_stored`` and ``later_line``.
    """
    # Pre-aggregate by order and month so that very large orders do not skew the join and the window.
    month = expr("substring(string(order_date), 1, 7)").alias("order_month")
    order_months = lines.groupBy("order_id", month).agg(
        count("*").alias("line_count"),
        F.sum("revenue").alias("revenue"),
        F.min("row_seq").alias("first_seq"),
        min_by("revenue", "row_seq").alias("first_revenue"),
    )
    outcome = when(isnull("order_id"), "no_order_id").when(
        col("is_stored"), "already_stored"
    )
    classified = _flag_existing_orders(order_months, star).withColumn(
        "outcome", outcome.otherwise("later_line")
    )
    breakdown = classified.selectExpr(
        "order_month",
        """inline(CASE WHEN outcome = 'later_line' AND opens_order
                  THEN array(struct('inserted' AS outcome, 1L AS line_count, first_revenue AS revenue),
                             struct(outcome, line_count - 1 AS line_count,
                                    revenue - first_revenue AS revenue))
                  ELSE array(struct(outcome, line_count, revenue)) END)""",
    )
    return (
        breakdown.where("line_count > 0")
        .groupBy("order_month", "outcome")
        .agg(
            count_sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
        )
    )


def _flag_existing_orders(order_groups: DataFrame, star: Star) -> DataFrame:
    """Add ``is_stored`` (order is already loaded) and ``opens_order`` (row has the order's lowest ``first_seq``)."""
    existing_keys = (
        get_existing_fact_keys(star).distinct().withColumn("is_stored", lit(True))
    )
    has_first_line = col("first_seq") == F.min("first_seq").over(
        Window.partitionBy("order_id")
    )
    joined = order_groups.join(existing_keys, "order_id", "left").fillna(
        False, "is_stored"
    )
    return joined.withColumn("opens_order", has_first_line)
