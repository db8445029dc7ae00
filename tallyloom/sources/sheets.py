"""Parse order lines fetched from spreadsheet tabs, each a JSON object mapping headers to cell values."""

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, isnull, try_divide, when

from tallyloom.functions.parsing import finite_or_null, parse_double
from tallyloom.operators.cleaning import derived_unit_price, cast_lines
from tallyloom.sources.decoding import parse_json_records
from tallyloom.sources.extract import (
    FIELDS,
    DEFAULT_LAYOUT,
    Extract,
    Field,
    Layout,
    field_positions,
    field_value_exprs,
    has_field_sql,
    missing_fields,
)

# Prefix of source_name for every fact from this source.
SOURCE_LABEL = "Google Sheets: "

# Some tabs include totals, which are used only to compute the unit price.
_TOTAL_FIELDS = (
    Field("total_revenue", ("Total_Revenue",), required=False),
    Field("units_sold", ("Units_Sold",), required=False),
)
_SHEET_FIELDS = (*FIELDS, *_TOTAL_FIELDS)


def select_tab(
    records_df: DataFrame, spreadsheet_id: str | None, sheet_name: str | None
) -> DataFrame:
    """Filter records by spreadsheet ID, sheet name, or both. Pass None to skip a filter."""
    for column, value in (
        ("spreadsheet_id", spreadsheet_id),
        ("sheet_name", sheet_name),
    ):
        if value is not None:
            records_df = records_df.where(col(column) == value)
    return records_df


def parse_records(records_df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Deduplicate records and parse them into string columns with the canonical field names.

    ``status`` is ``ok``, ``malformed`` or ``missing_columns``, and only ``ok`` records have values.
    ``price_from`` indicates the source of the unit price: its own ``column``, the ``totals``, or
    ``derived`` from revenue and quantity.
    """
    # Deduplicate, since a retried fetch produces exact duplicate records.
    deduplicated_df = records_df.select(
        "record_seq", "sheet_name", "record_json"
    ).distinct()
    decoded_df = deduplicated_df.mapInArrow(
        partial(_decode_batches, fields=(*layout.fields, *_TOTAL_FIELDS)),
        "record_seq bigint, sheet_name string, positions array<int>, cells array<string>",
    )
    status = (
        when(isnull("positions"), "malformed")
        .when(isnotnull("missing_fields"), "missing_columns")
        .otherwise("ok")
    )
    price_from = f"""CASE WHEN status != 'ok' THEN NULL
                          WHEN {has_field_sql("unit_price")} THEN 'column'
                          WHEN {has_field_sql("total_revenue", _SHEET_FIELDS)}
                           AND {has_field_sql("units_sold", _SHEET_FIELDS)} THEN 'totals'
                          ELSE 'derived' END AS price_from"""
    return (
        decoded_df.withColumn("missing_fields", missing_fields())
        .withColumn("status", status)
        .withColumn("cells", expr("if(status = 'ok', cells, NULL)"))
        .selectExpr(
            "record_seq",
            "sheet_name",
            "status",
            "missing_fields",
            *field_value_exprs(_SHEET_FIELDS),
            price_from,
        )
    )


def extract(records_df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> Extract:
    price_from_totals = finite_or_null(
        try_divide(parse_double("total_revenue"), parse_double("units_sold"))
    )
    unit_price = (
        when(col("price_from") == "column", parse_double("unit_price"))
        .when(col("price_from") == "totals", price_from_totals)
        .otherwise(derived_unit_price())
    )
    return Extract.of(
        "sheets",
        cast_lines(parse_records(records_df, layout), unit_price, layout.date_formats),
        source_name=f"concat('{SOURCE_LABEL}', sheet_name)",
        seq="record_seq",
        problem="nullif(concat_ws(': ', status, missing_fields), 'ok')",
    )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], fields: Sequence[Field]
) -> Iterator[pa.RecordBatch]:
    # Cache field positions by header, since all records in a tab have the same keys.
    get_positions = lru_cache(partial(field_positions, fields=fields))
    for batch in batches:
        decoded = list(parse_json_records(batch["record_json"].to_pylist()))
        positions = [
            None if header is None else get_positions(header) for header, _ in decoded
        ]
        yield pa.record_batch(
            {
                "record_seq": batch["record_seq"],
                "sheet_name": batch["sheet_name"],
                "positions": pa.array(positions, pa.list_(pa.int32())),
                "cells": pa.array(
                    [cells for _, cells in decoded], pa.list_(pa.string())
                ),
            }
        )
