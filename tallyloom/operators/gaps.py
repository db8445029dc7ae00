"""Profiling and imputation of missing feature values in a series."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.operators.series import SeriesSpec

INVALID_INPUT_MESSAGE = "A model input is missing or infinite"


def profile_missing_values(
    rows: DataFrame,
    spec: SeriesSpec,
    features: Sequence[str],
    must_be_finite: Iterable[str] = (),
) -> DataFrame:
    """Count missing values per series and feature, both in total and in gaps between valid values.

    The same pass fails the job if any SQL expression in ``must_be_finite`` is null, NaN or infinite.
    """
    profile_exprs = []
    for feature in features:
        valid_pos = f"if({_is_finite(feature)}, _position, NULL)"
        profile_exprs.append(
            f"""struct('{feature}' AS feature, count(*) AS row_count, count(*) - count({valid_pos}) AS missing_count,
                       coalesce(max({valid_pos}) - min({valid_pos}) + 1 - count({valid_pos}), 0) AS inner_missing)"""
        )
    # Any null, NaN or infinity makes the sum null or NaN, so one check covers all values in a row.
    all_finite = _is_finite(
        " + ".join(["0D", *(f"0D * {expression}" for expression in must_be_finite)])
    )
    position_expr = f"if({all_finite}, row_number() {spec.over()}, raise_error('{INVALID_INPUT_MESSAGE}'))"
    numbered_rows = rows.selectExpr("*", f"{position_expr} AS _position")
    profiles = numbered_rows.groupBy(*spec.keys).agg(
        expr(f"array({', '.join(profile_exprs)}) AS profiles")
    )
    return profiles.selectExpr(*spec.keys, "inline(profiles)")


def interpolate_linear(
    rows: DataFrame, spec: SeriesSpec, features: Sequence[str]
) -> DataFrame:
    """Fill nulls by linear interpolation between the nearest non-null values, based on row position.

    Leading and trailing nulls take the nearest value. An all-null feature stays null.
    """
    # Find the next non-null value with last() over a descending window. An UNBOUNDED FOLLOWING frame
    # would be recomputed for every row.
    asc_window, desc_window = (
        spec.over(f"{direction} ROWS UNBOUNDED PRECEDING")
        for direction in ("ASC", "DESC")
    )
    neighbor_exprs, fill_exprs = [], {}
    for feature in features:
        valid_pos = f"if({feature} IS NULL, NULL, _position)"
        prev_value, next_value, prev_pos, next_pos = (
            f"_{prefix}_{feature}" for prefix in ("before", "after", "start", "end")
        )
        neighbor_exprs += [
            f"last({feature}, true) {asc_window} AS {prev_value}",
            f"max({valid_pos}) {asc_window} AS {prev_pos}",
            f"last({feature}, true) {desc_window} AS {next_value}",
            f"min({valid_pos}) {desc_window} AS {next_pos}",
        ]
        interpolated = f"{prev_value} + ({next_value} - {prev_value}) * try_divide(_position - {prev_pos}, {next_pos} - {prev_pos})"
        fill_exprs[feature] = (
            f"coalesce({feature}, {interpolated}, {prev_value}, {next_value}) AS {feature}"
        )

    numbered_rows = rows.selectExpr("*", f"row_number() {spec.over()} AS _position")
    return numbered_rows.selectExpr("*", *neighbor_exprs).selectExpr(
        *(fill_exprs.get(name, name) for name in rows.columns)
    )


def impute_median(
    rows: DataFrame, spec: SeriesSpec, features: Sequence[str]
) -> DataFrame:
    """Fill nulls with the feature's exact median within the series, or with 0 if all its values are null."""
    median_exprs = [
        f"percentile({name}, 0.5) {spec.over_all_rows} AS _median_{name}"
        for name in features
    ]
    fill_exprs = {
        name: f"coalesce({name}, _median_{name}, 0D) AS {name}" for name in features
    }
    return rows.selectExpr("*", *median_exprs).selectExpr(
        *(fill_exprs.get(name, name) for name in rows.columns)
    )


def _is_finite(expression: str) -> str:
    """Return a SQL predicate that is true for finite values and null for null. NaN fails as Spark orders it above infinity."""
    return f"abs({expression}) < double('Infinity')"
