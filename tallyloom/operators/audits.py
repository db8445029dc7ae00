"""Data quality checks for constraints that a relational database would enforce but Parquet does not."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyloom.operators.cleaning import (
    PLACEHOLDER_EMAIL,
    TEXT_FIELDS,
    cast_lines,
    filter_valid_lines,
)
from tallyloom.operators.dimensions import DIMENSIONS, DIMENSION_ID_COLUMNS
from tallyloom.tables import FACT_SALES, MAX_TEXT_LENGTH, STAR_TABLES, Star, Table


class _Rule(NamedTuple):
    """A column constraint and the SQL aggregate that counts its violations."""

    column: str
    name: str
    violations: str


def count_constraint_violations(
    star: Star, max_length: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Return the number of ``violations`` per table, column and rule, with 0 for rules that pass."""
    counts = [
        _evaluate_rules(star[table], table, *_row_rules(table, max_length))
        for table in STAR_TABLES
    ]
    # Run each uniqueness check as a separate scan that reads and shuffles only its key.
    counts += [
        _evaluate_rules(
            star[table],
            table,
            _Rule(key, "unique", f"count({key}) - count(DISTINCT {key})"),
        )
        for table in STAR_TABLES
        for key in _unique_columns(table)
    ]
    for dimension in DIMENSIONS:
        key = ",".join(dimension.key)
        natural_key_rule = _Rule(
            key, "natural_key", f"count(*) - count(DISTINCT struct({key}))"
        )
        counts.append(
            _evaluate_rules(star[dimension.table], dimension.table, natural_key_rule)
        )
    return reduce(DataFrame.union, [*counts, _count_foreign_key_violations(star)])


def find_overlong_values(
    raw_lines: DataFrame, max_length: int = MAX_TEXT_LENGTH
) -> DataFrame:
    """Return one row per valid line and text field whose cleaned value exceeds ``max_length`` code points."""
    # Cleaning never lengthens a value, so pre-filter on byte length and clean only the few candidate lines.
    max_bytes_expr = f"greatest({len(PLACEHOLDER_EMAIL)}, {', '.join(f'octet_length({name})' for name in TEXT_FIELDS)})"
    candidates = filter_valid_lines(
        cast_lines(raw_lines.where(f"{max_bytes_expr} > {max_length}"))
    )
    lengths = candidates.selectExpr(
        "row_seq", *(f"length({field}) AS {field}" for field in TEXT_FIELDS)
    )
    unpivoted = lengths.unpivot(
        "row_seq", list(TEXT_FIELDS), "column_name", "char_count"
    )
    return unpivoted.where(f"char_count > {max_length}")


def _count_foreign_key_violations(star: Star) -> DataFrame:
    """Count violations of all four foreign keys in a single scan of the fact table."""
    foreign_keys = star.facts.selectExpr(
        f"posexplode(array({', '.join(DIMENSION_ID_COLUMNS)})) AS (dimension, id)"
    ).dropna()
    dimension_ids = (
        star[dimension.table].selectExpr(f"{i} AS dimension", "id")
        for i, dimension in enumerate(DIMENSIONS)
    )
    orphans = (
        foreign_keys.groupBy(foreign_keys.columns)
        .count()
        .join(reduce(DataFrame.union, dimension_ids), foreign_keys.columns, "left_anti")
    )
    rules = (
        _Rule(
            column,
            "foreign_key",
            f"coalesce(sum(count) FILTER (WHERE dimension = {i}), 0)",
        )
        for i, column in enumerate(DIMENSION_ID_COLUMNS)
    )
    return _evaluate_rules(orphans, FACT_SALES, *rules)


def _unique_columns(table: Table) -> list[str]:
    return ["id", "source_order_id"] if table is FACT_SALES else ["id"]


def _row_rules(table: Table, max_length: int) -> list[_Rule]:
    """Return the row-level rules for ``table``."""
    rules = [
        _Rule(key, "not_null", f"count_if({key} IS NULL)")
        for key in _unique_columns(table)
    ]
    for column in table.columns_of_type("string"):
        rules.append(
            _Rule(column, "max_length", f"count_if(length({column}) > {max_length})")
        )
    if table is FACT_SALES:
        rules += [
            _Rule(column, "null_reference", f"count_if({column} IS NULL)")
            for column in DIMENSION_ID_COLUMNS
        ]
    return rules


def _evaluate_rules(df: DataFrame, table: Table, *rules: _Rule) -> DataFrame:
    """Evaluate the rules in a single aggregation over ``df`` and return one row per rule."""
    result_structs = ", ".join(
        f"struct('{table.name}' AS table_name, '{rule.column}' AS column_name, "
        f"'{rule.name}' AS rule_name, {rule.violations} AS violations)"
        for rule in rules
    )
    return df.selectExpr(f"array({result_structs}) AS results").selectExpr(
        "inline(results)"
    )
