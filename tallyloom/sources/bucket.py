"""Read CSV files and XLSX workbooks from an object store, each with its own header."""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, regexp_extract, when
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.functions.parsing import parse_double
from tallyloom.operators.cleaning import derived_unit_price, cast_lines
from tallyloom.session import repartition_small_input
from tallyloom.sources.decoding import UnreadableFile, csv_rows, workbook_rows
from tallyloom.sources.extract import (
    FIELD_NAMES,
    DEFAULT_LAYOUT,
    Extract,
    Field,
    Layout,
    field_positions,
    field_value_exprs,
    has_field_sql,
    missing_fields,
)
from tallyloom.sources.files import StoredFile, read_file_contents
from tallyloom.storage import Workspace

# Prefix of source_name for every fact from this source.
SOURCE_LABEL = "AWS S3: "

READERS = {"csv": csv_rows, "xlsx": workbook_rows}

# Large files are emitted in multiple parts, so Spark row size stays bounded regardless of file size.
ROWS_PER_PART = 10_000

_PARTS_SCHEMA = pa.schema(
    {
        "object_seq": pa.int64(),
        "bucket_name": pa.string(),
        "file_key": pa.string(),
        "extension": pa.string(),
        "fault": pa.string(),
        "row_count": pa.int64(),
        "header": pa.list_(pa.string()),
        "positions": pa.list_(pa.int32()),
        "part_no": pa.int32(),
        "rows": pa.list_(
            pa.struct({"row_no": pa.int32(), "cells": pa.list_(pa.string())})
        ),
    }
)


def objects_from_files(files: Sequence[StoredFile], workspace: Workspace) -> DataFrame:
    """Read the files, including empty ones, into a ``bucket_objects`` table."""
    uri_pattern = r"(?s)^[^:]+:(?://([^/]*))?/(.*)"
    return read_file_contents(files, workspace).select(
        col("file_no").alias("object_seq"),
        regexp_extract("file_path", uri_pattern, 1).alias("bucket_name"),
        regexp_extract("file_path", uri_pattern, 2).alias("file_key"),
        "modified_at",
        col("content").alias("file_bytes"),
    )


def filter_by_extension(objects: DataFrame, extension: str) -> DataFrame:
    return objects.where(col("file_key").rlike(rf"(?i)\.{extension}\z"))


def decode(objects: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Parse each object by file extension into one or more parts, each holding the header and rows of cells."""
    return _decode(repartition_small_input(objects, "object_seq"), layout)


def get_unreadable_objects(parts_df: DataFrame) -> DataFrame:
    return parts_df.where("fault IS NOT NULL").select(
        "object_seq", "bucket_name", "file_key", "fault"
    )


def explode_cells(parts_df: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with its row number, column number and header."""
    rows_df = parts_df.selectExpr("object_seq", "header", "inline(rows)")
    cells_df = rows_df.selectExpr(
        "object_seq", "header", "row_no", "posexplode(cells) AS (position, cell)"
    )
    return cells_df.where("cell IS NOT NULL").selectExpr(
        "object_seq",
        "row_no",
        "position + 1 AS col_no",
        "header[position] AS header",
        "cell",
    )


def get_object_statuses(parts_df: DataFrame) -> DataFrame:
    """Return each object's row count and status: ``ok``, ``unsupported``, ``unreadable`` or ``missing_columns``."""
    first_parts_df = _with_status(parts_df).where("part_no = 0")
    return first_parts_df.select(
        "object_seq", "file_key", "extension", "status", "missing_fields", "row_count"
    )


def map_to_order_lines(parts_df: DataFrame) -> DataFrame:
    """Map the rows of all valid objects to the canonical field names, leaving values as strings."""
    lines_df = _lines(_with_status(parts_df)).where("row_no IS NOT NULL")
    return lines_df.select("object_seq", "row_no", *FIELD_NAMES, "has_unit_price")


def extract(objects: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> Extract:
    """Extract typed order lines. A file's ``unit_price`` column, if present, overrides the derived price."""
    return _extract(decode(objects, layout), layout)


def extract_files(
    files: Sequence[StoredFile], workspace: Workspace, layout: Layout = DEFAULT_LAYOUT
) -> Extract:
    """Like ``extract``, but for stored files, each decoded in the task that reads it. ``seq`` is its ``file_no``."""
    return _extract(_decode(objects_from_files(files, workspace), layout), layout)


def _decode(objects: DataFrame, layout: Layout) -> DataFrame:
    input_df = objects.select("object_seq", "bucket_name", "file_key", "file_bytes")
    return input_df.mapInArrow(
        partial(_decode_batches, fields=layout.fields), from_arrow_schema(_PARTS_SCHEMA)
    )


def _extract(parts_df: DataFrame, layout: Layout) -> Extract:
    lines_df = _lines(_with_status(parts_df)).where(
        "if(status = 'ok', row_no IS NOT NULL, part_no = 0)"
    )
    unit_price = when(col("has_unit_price"), parse_double("unit_price")).otherwise(
        derived_unit_price()
    )
    return Extract.of(
        "bucket",
        cast_lines(lines_df, unit_price, layout.date_formats),
        source_name=f"concat('{SOURCE_LABEL}', bucket_name, '/', file_key)",
        seq="object_seq",
        row_no="row_no",
        problem="nullif(concat_ws(': ', status, fault, missing_fields), 'ok')",
    )


def _with_status(parts_df: DataFrame) -> DataFrame:
    status = (
        when(isnotnull("fault"), "unreadable")
        .when(isnull("header"), "unsupported")
        .when(isnotnull("missing_fields"), "missing_columns")
        .otherwise("ok")
    )
    return parts_df.withColumn("missing_fields", missing_fields()).withColumn(
        "status", status
    )


def _lines(parts_df: DataFrame) -> DataFrame:
    """Explode valid parts into one row per order line. Each invalid part yields a single row with null cells."""
    rows_df = parts_df.selectExpr(
        "* EXCEPT (rows)", "inline_outer(if(status = 'ok', rows, NULL))"
    )
    return rows_df.selectExpr(
        "*", *field_value_exprs(), f"{has_field_sql('unit_price')} AS has_unit_price"
    )


def _decode_batches(
    batches: Iterable[pa.RecordBatch], fields: Sequence[Field]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_row_count = [], 0
    for batch in batches:
        for obj in batch.to_pylist():
            for part in _decode_object(obj, fields):
                buffer.append(part)
                buffered_row_count += 1 + len(part["rows"])
                if buffered_row_count >= ROWS_PER_PART:
                    yield pa.RecordBatch.from_pylist(buffer, _PARTS_SCHEMA)
                    buffer, buffered_row_count = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _PARTS_SCHEMA)


def _decode_object(obj: dict, fields: Sequence[Field]) -> Iterator[dict]:
    """Yield at least one part. An unreadable object records its error in ``fault`` instead of failing the batch.

    Later parts are yielded as they fill up. The first is yielded last, because it holds the total row count.
    """
    _, dot, suffix = obj["file_key"].rpartition(".")
    content = obj.pop("file_bytes")
    part = obj | {
        "extension": suffix.lower() if dot else None,
        "part_no": 0,
        "rows": [],
    }
    if part["extension"] not in READERS:
        yield part
        return
    try:
        header, rows = READERS[part["extension"]](content)
    except UnreadableFile as error:
        yield part | {"fault": str(error)}
        return

    part |= {"header": header, "positions": field_positions(header, fields)}
    chunks = batched((row for row in rows if any(row[1])), ROWS_PER_PART)
    first_chunk = next(chunks, ())
    row_count = len(first_chunk)
    for part_no, chunk in enumerate(chunks, start=1):
        row_count += len(chunk)
        yield part | {"part_no": part_no, "rows": chunk}
    yield part | {"row_count": row_count, "rows": first_chunk}
