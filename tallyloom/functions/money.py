"""Aggregations, margins and formatting for monetary amounts.

Amounts are summed as decimals, so totals do not depend on partitioning. They are cast to double
only to compute a final ratio. String arguments are column names or SQL expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, format_number, lit

from tallyloom.tables import MONEY_TOTAL

# Status labels for profitable and unprofitable orders.
PROFITABLE = "Profitabil"
UNPROFITABLE = "Neprofitabil"


def money_sum(amount: str) -> Column:
    """Return the exact decimal sum of ``amount``, or 0 if there are no non-null values."""
    return expr(f"cast(coalesce(sum({amount}), 0) AS {MONEY_TOTAL})")


def count_sum(count: str) -> Column:
    """Return the sum of an integer column, or 0 if there are no non-null values."""
    return expr(f"coalesce(sum({count}), 0)")


def ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio as a double, or null if the denominator is zero."""
    return expr(f"try_divide(double({numerator}), double({denominator}))")


def percent(part: str, total: str) -> Column:
    return ratio(part, total) * 100


def rounded_percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to two decimals. Both are money totals.

    Rounding uses the exact remainder because a double cannot represent a tie such as 12.345 exactly.
    """
    dividend = f"abs({part}) * 10000"
    divisor = f"abs({total})"
    quotient = f"({dividend} div {divisor})"
    twice_remainder = f"2 * ({dividend} % {divisor})"
    should_round_up = f"{twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1)"
    basis_points = f"if(({part} < 0) = ({total} < 0), 1, -1) * ({quotient} + int({should_round_up}))"
    return expr(f"CASE WHEN {total} != 0 THEN {basis_points} / 100 END")


def profit_status(profit: str) -> Column:
    """Return ``PROFITABLE`` if profit is positive, or ``UNPROFITABLE`` if it is zero, negative or null."""
    return expr(f"if({profit} > 0, '{PROFITABLE}', '{UNPROFITABLE}')")


def format_currency(amount: str | Column) -> Column:
    """Format an amount as ``$1,234.50`` or ``$-20.00`` with half-even rounding, regardless of locale."""
    return concat(lit("$"), format_number(amount, 2))
