"""Aggregate regression metrics that evaluate a prediction column against the ``actual`` column.

Rows with a null prediction are ignored. ``split`` restricts a metric to the rows with that ``split_name``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def r2(prediction: str, split: str | None = None) -> Column:
    """Return the coefficient of determination. It may be negative, and is null if all actuals are equal."""
    actual = _scored_actual_sql(prediction, split)
    unexplained_ratio = (
        f"try_divide(avg(pow({actual} - {prediction}, 2)), var_pop({actual}))"
    )
    return expr(f"if(min({actual}) < max({actual}), 1 - {unexplained_ratio}, NULL)")


def mae(prediction: str, split: str | None = None) -> Column:
    """Return the mean absolute error."""
    return expr(f"avg(abs({_scored_actual_sql(prediction, split)} - {prediction}))")


def mape(prediction: str, split: str | None = None) -> Column:
    """Return the mean absolute percentage error as a fraction, excluding rows where the actual is zero."""
    return expr(
        f"avg(abs(try_divide({_scored_actual_sql(prediction, split)} - {prediction}, actual)))"
    )


def _scored_actual_sql(prediction: str, split: str | None) -> str:
    split_filter = "true" if split is None else f"split_name = '{split}'"
    return f"if({split_filter} AND {prediction} IS NOT NULL, actual, NULL)"
