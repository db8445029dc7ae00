"""Type casting and validation of raw order lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, lit, nullif, struct, when

from tallyloom.functions.money import ratio
from tallyloom.functions.parsing import (
    parse_date,
    parse_double,
    parse_money,
    parse_text,
    parse_whole_number,
)
from tallyloom.functions.text import strip_whitespace

# Default for customers whose order lines have no email address.
PLACEHOLDER_EMAIL = "email@customer.com"

DESCRIPTIVE_FIELDS = (
    "product_name",
    "category",
    "subcategory",
    "customer_name",
    "city",
    "country",
    "region_name",
    "segment",
)
MEASURES = ("quantity", "unit_price", "revenue", "discount", "profit")
TEXT_FIELDS = ("order_id", *DESCRIPTIVE_FIELDS, "email")
LINE_FIELDS = ("order_id", "order_date", *DESCRIPTIVE_FIELDS, *MEASURES, "email")

# A line without an order id is still valid: it produces no fact, but it does populate the dimensions.
IS_VALID = "order_date IS NOT NULL AND quantity IS NOT NULL AND revenue IS NOT NULL"

# Rejection reason for each field that a fact requires. The first null field determines the reason.
REJECT_REASONS = {
    "order_date": "bad_date",
    "quantity": "bad_quantity",
    "revenue": "bad_revenue",
    "order_id": "no_order_id",
}


def order_key() -> Column:
    """Return the trimmed order id of a raw line, or null if it is missing."""
    return when(
        parse_text("order_id").isNotNull(),
        nullif(strip_whitespace("order_id"), lit("")),
    )


def derived_unit_price() -> Column:
    """Return revenue per unit for a typed line, or null if the quantity is zero."""
    return ratio("revenue", "quantity")


def cast_lines(
    raw_lines: DataFrame,
    unit_price: Column | None = None,
    date_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Cast the string columns in ``LINE_FIELDS`` to typed values, preserving all rows and other columns.

    Unparseable values become null. ``unit_price`` is for sources that provide their own price, and is
    evaluated after the date, quantity and revenue have been cast.
    """
    typed_lines = raw_lines
    required_field_exprs = {
        "order_date": parse_date("order_date", date_formats),
        "quantity": parse_whole_number("quantity"),
        "revenue": parse_money("revenue"),
    }
    # Wrap each required field in a single-element explode. This blocks predicate pushdown, which would
    # duplicate the parsing in filters, and splits the generated code into methods small enough for
    # the JVM to optimise.
    for field, expression in required_field_exprs.items():
        typed_lines = typed_lines.withColumn(field, explode(array(expression)))
    return typed_lines.withColumns(
        {field: parse_text(field) for field in DESCRIPTIVE_FIELDS}
        | {
            "order_id": order_key(),
            "unit_price": derived_unit_price() if unit_price is None else unit_price,
            "discount": parse_double("discount"),
            "profit": parse_money("profit"),
            "email": coalesce(parse_text("email"), lit(PLACEHOLDER_EMAIL)),
        }
    )


def filter_valid_lines(typed_lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null date, quantity and revenue. Zero and negative values are valid."""
    return typed_lines.where(IS_VALID)


def get_rejected_lines(raw_lines: DataFrame) -> DataFrame:
    """Return raw lines that cannot be loaded as facts, with the ``reason`` and the offending ``raw_value``."""
    typed_lines = cast_lines(raw_lines.withColumn("raw", struct("*")))
    rejected = typed_lines.where(
        " OR ".join(f"{field} IS NULL" for field in REJECT_REASONS)
    )
    reason_cases = " ".join(
        f"WHEN {field} IS NULL THEN '{reason}'"
        for field, reason in REJECT_REASONS.items()
    )
    raw_value_cases = " ".join(
        f"WHEN {field} IS NULL THEN raw.{field}" for field in REJECT_REASONS
    )
    return rejected.selectExpr(
        "raw.*",
        f"CASE {reason_cases} END AS reason",
        f"CASE {raw_value_cases} END AS raw_value",
    )
