"""Test helpers for writing small tables and comparing results."""

import math
import os
import shutil
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallyloom.tables import MONEY, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 4),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}


def add_file(data_dir: Path | str, table: Table, rows: Iterable[Mapping]) -> None:
    """Append a Parquet file to the table, with a later mtime than its previous files. Omitted columns are null."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{file_index}.parquet"
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def copy_tables(source_dir: str, target_dir: Path, *tables: Table) -> str:
    for table in tables:
        shutil.copytree(table.path(source_dir), table.path(target_dir))
    return str(target_dir)


def read_table_rows(data_dir: Path | str, table: Table) -> list[dict]:
    return pq.read_table(table.path(data_dir)).to_pylist()


def make_order_line(
    row_seq: int, order_id: str | None, **overrides: str | None
) -> dict:
    """Build an ``order_lines`` row from valid defaults and the given overrides."""
    return {
        "row_seq": row_seq,
        "file_name": "orders.csv",
        "uploaded_at": datetime(2026, 1, 1),
        "order_id": order_id,
        "order_date": "1/5/2026",
        "product_name": "Acme Stapler",
        "category": "Office",
        "subcategory": "Tools",
        "customer_name": "Customer A",
        "city": "Alder",
        "country": "Norland",
        "region_name": "East",
        "segment": "Trade",
        "quantity": "2",
        "sales_amount": "10",
        "discount": "0",
        "profit": "1",
    } | overrides


def query_duckdb(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(result: DataFrame | Sequence[Mapping]) -> list[dict]:
    if isinstance(result, DataFrame):
        return [row.asDict() for row in result.collect()]
    return list(result)


def assert_same_rows(
    actual: DataFrame | Sequence[Mapping], expected: DataFrame | Sequence[Mapping]
) -> None:
    """Assert that the rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual, expected = (
        sorted(collect_rows(result), key=_row_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        differences = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert (
            not differences
        ), f"(actual, expected) differ in {differences} of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: Mapping) -> list[str]:
    return [
        repr(None if isinstance(value, float) else value)
        for _, value in sorted(row.items())
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected
