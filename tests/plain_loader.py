"""Row-by-row Python reference implementation of the load rules, used to verify the Spark jobs."""

import csv
import io
import json
import math
import re
import zipfile
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import dropwhile
from xml.dom import minidom

from tallyloom import tables
from tests.odd_tables import HEADERS
from tests.support import read_table_rows

_NULL_VALUES = {
    None,
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
}
_DEFAULTS = {
    "revenue": "0",
    "discount": "0",
    "profit": "0",
    "unit_price": None,
    "email": "email@customer.com",
}
_HEADER_TO_FIELD = {
    header: column.replace("sales_amount", "revenue")
    for column, header in HEADERS.items()
}
_HEADER_TO_FIELD |= {
    name.replace("region_name", "region"): name
    for name in (*_HEADER_TO_FIELD.values(), *_DEFAULTS)
}
FIELDS = list(dict.fromkeys(_HEADER_TO_FIELD.values()))


def number(cell: str | None) -> Decimal | None:
    is_number = re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", cell or ""
    )
    return Decimal(cell) if is_number else None


def double(cell: str | None) -> float | None:
    value = number(cell)
    return float(value) if value is not None and math.isfinite(value) else None


def money(cell: str | None) -> Decimal | None:
    value = number(cell)
    if value is None or value.copy_abs() >= Decimal("99999999999999.99995"):
        return None
    return value.quantize(Decimal("0.0001"), ROUND_HALF_UP) + 0


def whole_number(cell: str | None) -> int | None:
    value = number(cell)
    return (
        int(value)
        if value is not None and -(2**31) <= value < 2**31 and value == int(value)
        else None
    )


def day(cell: str | None) -> date | None:
    pattern = r" *([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-5][0-9])? *"
    if not (match := re.fullmatch(pattern, cell or "")):
        return None
    date_format = ("%m/%d/%Y" if "/" in cell else "%Y-%m-%d") + (
        " %H:%M:%S" if match[2] else ""
    )
    try:
        return datetime.strptime(cell.strip(), date_format).date()
    except ValueError:
        return None


def brand(product_name: str | None) -> str:
    if product_name is None:
        return "Necunoscut"
    name = product_name.replace("ï¿½", " ")
    if brand_match := re.search(r"\b[bB][yY]\s+([A-Za-z0-9&]+)", name):
        return brand_match[1].capitalize()
    words = list(dropwhile(lambda word: not re.search("[A-Za-z]", word), name.split()))
    brand_words = words[:3:2] if len(words) > 2 and words[1] == "&" else words[:1]
    trimmed = [
        re.sub(r"^[^A-Za-z0-9&]+|[^A-Za-z0-9&]+$", "", word).capitalize()
        for word in brand_words
    ]
    return " & ".join(trimmed) or "Brand Necunoscut"


def _safe_divide(dividend: float | None, divisor: float | None) -> float | None:
    return None if dividend is None or not divisor else dividend / divisor


def _parse_csv_grid(content: bytes) -> dict[int, list] | None:
    try:
        rows = [
            row
            for row in csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
            )
            if row
        ]
    except (UnicodeDecodeError, csv.Error):
        return None
    return (
        dict(enumerate(rows))
        if rows and all(len(row) <= len(rows[0]) for row in rows)
        else None
    )


def _parse_workbook_grid(content: bytes) -> dict[int, list] | None:
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(
            archive.read("xl/" + part.removeprefix("/xl/"))
        ).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for child in element.getElementsByTagName(tag)
            for node in child.childNodes
        )

    relationships = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = relationships[
        find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")
    ].getAttribute("Target")
    shared_strings = find_elements("sharedStrings.xml", "si")
    styles = find_elements("styles.xml", "xf")
    grid = {}
    for cell in find_elements(sheet_path, "c"):
        ref = cell.getAttribute("r")
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v") + get_text(cell, "t")
        if cell_type == "s":
            value = get_text(shared_strings[int(value)], "t")
        elif (
            value
            and not cell_type
            and styles[int(cell.getAttribute("s") or 0)].getAttribute("numFmtId")
            == "14"
        ):
            value = str(date(1899, 12, 30) + timedelta(int(value)))
        grid.setdefault(int(ref[1:]) - 1, [""] * 26)[ord(ref[0]) - ord("A")] = (
            "" if cell_type == "e" else value
        )
    return grid


def _map_cells_to_fields(header: list[str], cells: list) -> dict:
    padded = [*cells, *[None] * (len(header) - len(cells))]
    reversed_pairs = reversed(list(zip(header, padded)))
    return _DEFAULTS | {
        _HEADER_TO_FIELD[key]: cell or None
        for key, cell in reversed_pairs
        if key in _HEADER_TO_FIELD
    }


def read_bucket_files(
    data_dir: str,
) -> Iterator[tuple[dict, dict, list, dict[int, list]]]:
    """Yield each bucket object's table row, status row, header and non-empty rows keyed by row number."""
    for object_row in sorted(
        read_table_rows(data_dir, tables.BUCKET_OBJECTS),
        key=lambda row: row["object_seq"],
    ):
        extension = (
            object_row["file_key"].split(".")[-1].lower()
            if "." in object_row["file_key"]
            else None
        )
        parser = {"csv": _parse_csv_grid, "xlsx": _parse_workbook_grid}.get(extension)
        grid = parser and parser(object_row["file_bytes"])
        header = grid[0] if grid else []
        rows = {
            row_no: cells
            for row_no, cells in (grid or {}).items()
            if row_no and any(cells)
        }
        missing = (
            ",".join(sorted(set(FIELDS) - set(_map_cells_to_fields(header, []))))
            if grid
            else ""
        )
        status = (
            "unsupported"
            if not parser
            else "unreadable" if not grid else "missing_columns" if missing else "ok"
        )
        status_row = {
            "object_seq": object_row["object_seq"],
            "file_key": object_row["file_key"],
            "extension": extension,
            "status": status,
            "missing_fields": missing or None,
            "row_count": len(rows) if grid else None,
        }
        yield object_row, status_row, header, rows


def read_bucket_lines(data_dir: str) -> Iterator[tuple[str, dict]]:
    for object_row, status_row, header, rows in read_bucket_files(data_dir):
        for row_no, cells in (
            sorted(rows.items()) if status_row["status"] == "ok" else ()
        ):
            metadata = {
                "object_seq": object_row["object_seq"],
                "row_no": row_no,
                "has_unit_price": "unit_price" in header,
            }
            yield f"AWS S3: {object_row['bucket_name']}/{object_row['file_key']}", metadata | _map_cells_to_fields(
                header, cells
            )


def read_sheet_lines(data_dir: str) -> Iterator[dict]:
    records = {
        record["record_seq"]: record
        for record in read_table_rows(data_dir, tables.SHEET_RECORDS)
    }
    for record_seq, record in sorted(records.items()):
        line = dict.fromkeys([*FIELDS, "total_revenue", "units_sold", "price_from"])
        line |= {"record_seq": record_seq, "sheet_name": record["sheet_name"]}
        try:
            parsed = json.loads(record["record_json"], parse_int=str, parse_float=str)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            yield line | {"status": "malformed"}
            continue
        cells = {
            key: value if isinstance(value, str) and value else None
            for key, value in parsed.items()
        }
        mapped = _map_cells_to_fields(list(cells), list(cells.values()))
        if set(mapped) != set(FIELDS):
            yield line | {"status": "missing_columns"}
            continue
        has_totals = {"Total_Revenue", "Units_Sold"} <= set(cells)
        price_source = (
            "column" if "unit_price" in cells else "totals" if has_totals else "derived"
        )
        totals = {
            "total_revenue": cells.get("Total_Revenue"),
            "units_sold": cells.get("Units_Sold"),
        }
        yield line | mapped | totals | {"status": "ok", "price_from": price_source}


def _read_raw_lines(data_dir: str, source: str) -> Iterator[tuple[str, dict, dict]]:
    """Yield each line's source name, cells and source-provided unit price (if any), in ingestion order."""
    if source == "uploads":
        for row in sorted(
            read_table_rows(data_dir, tables.ORDER_LINES),
            key=lambda row: row["row_seq"],
        ):
            yield f"CSV Local: {row['file_name']}", row | {
                "revenue": row["sales_amount"]
            }, {}
    elif source == "bucket":
        for source_name, row in read_bucket_lines(data_dir):
            yield source_name, row, (
                {"unit_price": double(row["unit_price"])}
                if row["has_unit_price"]
                else {}
            )
    else:
        for row in (row for row in read_sheet_lines(data_dir) if row["status"] == "ok"):
            price_overrides = {
                "column": {"unit_price": double(row["unit_price"])},
                "totals": {
                    "unit_price": _safe_divide(
                        double(row["total_revenue"]), double(row["units_sold"])
                    )
                },
            }
            yield f"Google Sheets: {row['sheet_name']}", row, price_overrides.get(
                row["price_from"], {}
            )


def expected_load(
    data_dir: str, *sources: str, refused_dates: str = ""
) -> tuple[list[dict], list[dict]]:
    """Return the expected new fact rows and per-source counts. ``refused_dates`` is a regex of dates to reject."""

    def read_sorted_by_id(table: tables.Table) -> list[dict]:
        return sorted(read_table_rows(data_dir, table), key=lambda row: row["id"])

    categories = {
        row["product_name"]: row["category"]
        for row in read_sorted_by_id(tables.DIM_PRODUCT)
    }
    brands = {
        row["product_name"]: row["brand"]
        for row in read_sorted_by_id(tables.DIM_PRODUCT)
    }
    regions = {
        (row["city"], row["country"]): row["region_name"]
        for row in read_sorted_by_id(tables.DIM_REGION)
    }
    seen_order_ids = {
        row["source_order_id"].strip() for row in read_sorted_by_id(tables.FACT_SALES)
    }
    facts, source_counts = [], []
    for source in sources:
        counts = dict.fromkeys(
            ["extracted", "valid", "inserted", "skipped", "errors"], 0
        )
        for source_name, cells, price_override in _read_raw_lines(data_dir, source):
            counts["extracted"] += 1
            line = {
                field: None if cells.get(field) in _NULL_VALUES else cells[field]
                for field in FIELDS
            }
            order_date = day(line["order_date"])
            quantity = whole_number(line["quantity"])
            revenue = money(line["revenue"])
            if None in (order_date, quantity, revenue) or re.fullmatch(
                refused_dates, line["order_date"]
            ):
                continue
            order_id = (line["order_id"] or "").strip()
            outcome = (
                "errors"
                if not order_id
                else "skipped" if order_id in seen_order_ids else "inserted"
            )
            fact = {
                field: line[field]
                for field in ("product_name", "customer_name", "city", "country")
            } | {
                "source_order_id": order_id,
                "cal_date": order_date,
                "category": categories.setdefault(
                    line["product_name"], line["category"]
                ),
                "brand": brands.setdefault(
                    line["product_name"], brand(line["product_name"])
                ),
                "region_name": regions.setdefault(
                    (line["city"], line["country"]), line["region_name"]
                ),
                "quantity": quantity,
                "unit_price": _safe_divide(float(revenue), quantity),
                "revenue": revenue,
                "discount": double(line["discount"]),
                "profit": money(line["profit"]),
                "source_name": source_name,
            }
            counts["valid"] += 1
            counts[outcome] += 1
            if outcome == "inserted":
                seen_order_ids.add(order_id)
                facts.append(fact | price_override)
        source_counts.append({"source": source} | counts)
    return facts, source_counts
