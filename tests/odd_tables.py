"""Generate small edge-case tables with nulls, duplicates, hot keys and corrupt files.

All names, addresses and corrupted texts in this module are synthetic test data.
"""

import csv
import io
import json
import random
import zipfile
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

from tallyloom import tables
from tests.support import add_file

# Standard source file header for each order_lines column.
HEADERS = {
    "order_id": "Order ID",
    "order_date": "Order Date",
    "product_name": "Product Name",
    "category": "Category",
    "subcategory": "Sub-Category",
    "customer_name": "Customer Name",
    "city": "City",
    "country": "Country",
    "region_name": "Region",
    "segment": "Segment",
    "quantity": "Quantity",
    "sales_amount": "Sales",
    "discount": "Discount",
    "profit": "Profit",
}

_PRODUCTS = [
    "Lamp by LUMO",
    "Stone & WOOD, Shelf",
    "3M Tape",
    "#1234",
    None,
    "lamp by lumo",
    "Écrou Ünï",
    "3M Tape",
]
_NEW_PRODUCTS = [
    '12" Rack\\',
    "Two\nLines",
    "N/A",
    " Lamp by LUMO",
    "台灯",
    "Long" + "g" * 220,
    "\N{TEAPOT}" * 150,
]
_CATEGORIES = ["Office", "Office", "Garden", "office", "", "ALL", None]
_CUSTOMERS = ["Walk-in", "Customer A", "customer a", None, "Customer A", ""]
_PLACES = [
    ("Alder", "Norland"),
    ("Alder", "Sudland"),
    (None, "Norland"),
    ("Birch", None),
    (None, None),
] * 2
_REGIONS = ["East", "West", "East", "ALL", "", None, "Öst", "East", "West", "East"]
_FIRST_DAY = date(2024, 10, 20)


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    rows_by_table = (
        _generate_warehouse_tables(rng)
        | _generate_source_tables(rng)
        | _build_settings_tables()
    )
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        add_file(data_dir, table, rows[::2])
        add_file(data_dir, table, rows[1::2])
    return str(data_dir)


def csv_bytes(
    rows: Sequence[Sequence[str | None]], line_terminator: str = "\r\n"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


def order_lines_to_csv(*lines: dict, columns: Sequence[str] = tuple(HEADERS)) -> bytes:
    """Serialize ``order_lines`` rows to CSV with the standard headers."""
    rows = ([line[column] for column in columns] for line in lines)
    return csv_bytes([[HEADERS[column] for column in columns], *rows])


def workbook_bytes(sheet_data: str, shared_strings: str = "") -> bytes:
    """Build an XLSX file with the given XML in its first sheet, stored as sheet2.xml. Style 1 is a date format."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_namespace = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )
    targets = [
        ("worksheet", "worksheets/sheet1.xml"),
        ("worksheet", "/xl/worksheets/sheet2.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "sharedStrings.xml"),
    ]
    relationships = "".join(
        f'<Relationship Id="link{n}" Type="{rels_namespace}/{rel_type}" Target="{target}"/>'
        for n, (rel_type, target) in enumerate(targets)
    )
    sheets = '<sheets><sheet name="Orders" r:id="link1"/><sheet name="Notes" r:id="link0"/></sheets>'
    parts = {
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        "workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_namespace}">{sheets}</workbook>',
        "styles.xml": f'<styleSheet {main_xmlns}><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_xml([['Note']])}</sheetData></worksheet>",
        "worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def sheet_xml(rows: Sequence[Sequence[str | None]]) -> str:
    def build_row_xml(row_no: int, row: Sequence[str | None]) -> str:
        cells = (
            f'<c r="{chr(ord("A") + n)}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for n, text in enumerate(row)
            if text is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return "".join(
        build_row_xml(row_no, row) for row_no, row in enumerate(rows, start=1)
    )


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _members(table: tables.Table, attributes: Sequence[Sequence]) -> list[dict]:
    return [
        dict(zip(table.columns, (3 * n - 3, *values)))
        for n, values in enumerate(attributes)
    ]


def _generate_warehouse_tables(rng: random.Random) -> dict[tables.Table, list[dict]]:
    days = [_FIRST_DAY + timedelta(days=n) for n in (*range(130), 5, 6)]
    calendar = [
        (day, day.year, day.month, (day.month + 2) // 3, day.isocalendar().week)
        for day in days
    ]
    brands = ["Lumo", "Stone", "Necunoscut", "Brand Necunoscut", None]
    products = [
        (name, _CATEGORIES[n % 7], "Parts", brands[n % 5])
        for n, name in enumerate(_PRODUCTS * 2)
    ]
    customers = [(name, "x" * 201, "Alder", None, "") for name in _CUSTOMERS]
    dimensions = {
        tables.DIM_DATE: [
            *calendar,
            (None, 2025, 1, 1, 1),
            (date(2023, 1, 1), None, None, None, None),
        ],
        tables.DIM_PRODUCT: products,
        tables.DIM_CUSTOMER: customers,
        tables.DIM_REGION: [
            (*location, region) for location, region in zip(_PLACES, _REGIONS)
        ],
    }
    dimension_rows = {
        table: _members(table, attributes) for table, attributes in dimensions.items()
    }

    def sample_foreign_key(table: tables.Table) -> int | None:
        return _maybe_edge_case(rng, rng.choice(dimension_rows[table])["id"], None, 1)

    def sample_amount(low: int, high: int) -> Decimal | None:
        return _maybe_edge_case(
            rng, Decimal(rng.randint(low, high)) / 10_000, None, Decimal(0)
        )

    facts = [
        {
            "id": 2 * n,
            "source_order_id": _maybe_edge_case(rng, f"S-{n}", f"\tS-{n} ", "S-0"),
            "date_id": sample_foreign_key(tables.DIM_DATE),
            "product_id": 0 if n % 3 == 0 else sample_foreign_key(tables.DIM_PRODUCT),
            "customer_id": sample_foreign_key(tables.DIM_CUSTOMER),
            "region_id": sample_foreign_key(tables.DIM_REGION),
            "quantity": _maybe_edge_case(rng, rng.randint(1, 9), None, 0, -2),
            "unit_price": _maybe_edge_case(rng, 2.5, None, float("nan"), float("-inf")),
            "revenue": sample_amount(-100_000, 3_000_000),
            "discount": _maybe_edge_case(rng, 0.1, None, float("nan")),
            "profit": sample_amount(-400_000, 400_000),
            "source_name": _maybe_edge_case(rng, "earlier load", None, ""),
            # 02:30 on this date falls in the DST gap of the test session's time zone.
            "created_at": _maybe_edge_case(
                rng, datetime(2025, 3, 9, 2, 30, 0, 100 * n), None
            ),
        }
        for n in range(700)
    ]
    return dimension_rows | {tables.FACT_SALES: facts}


def _generate_cells(rng: random.Random) -> dict[str, str | None]:
    day = _FIRST_DAY + timedelta(days=rng.randint(100, 160))
    date_str = rng.choice(
        [
            f"{day.month}/{day.day}/{day.year}",
            f" {day:%m/%d/%Y}",
            f"{day} 08:00:00 ",
            f"{day}",
        ]
    )
    order_id = rng.choice(
        ["HOT-1", f"S-{rng.randint(650, 900)}", f"S-{rng.randint(650, 1200)}"]
    )
    city, country = rng.choice([*_PLACES, ("Cedar", "Norland"), ("cedar", "null")])
    return {
        "order_id": _maybe_edge_case(
            rng,
            order_id,
            f"\xa0{order_id}\t",
            order_id.lower(),
            None,
            " ",
            "N/A",
            " N/A",
        ),
        "order_date": _maybe_edge_case(
            rng, date_str, None, "2/30/2025", "2025-1-5", f"{day} 24:00:00", "1/1/1999"
        ),
        "product_name": rng.choice(_PRODUCTS + _NEW_PRODUCTS),
        "category": rng.choice(_CATEGORIES),
        "subcategory": rng.choice(["Parts", "None"]),
        "customer_name": rng.choice([*_CUSTOMERS, "Customer B", 'Depot, "North"']),
        "city": city,
        "country": country,
        "region_name": rng.choice([*_REGIONS, "North"]),
        "segment": rng.choice(["Trade", "Household", None]),
        "quantity": _maybe_edge_case(
            rng, rng.choice(["1", "2.0", "+3", "0", "-1", "4e0"]), "two", "1.5", None
        ),
        "sales_amount": _maybe_edge_case(
            rng, f"{rng.uniform(-20, 300):.5f}", "1.2E+02", "$5", "1e30", "inf", ""
        ),
        "discount": _maybe_edge_case(rng, "0.15", "15%", "Infinity", "1e999", None),
        "profit": _maybe_edge_case(rng, f"{rng.uniform(-30, 30):.2f}", "12d", "nan"),
        "email": rng.choice(["someone@example.com", "NULL", None]),
    }


def _generate_grid(rng: random.Random, num_rows: int) -> list[list[str | None]]:
    """Generate a header and data rows. Columns are shuffled, and some are added, renamed or omitted."""
    extras = {
        "unit_price": "profit",
        "email": "email",
        "Email": "city",
        "profit": "quantity",
        "revenue": "profit",
    }
    extras |= {
        "Total_Revenue": "profit",
        "Units_Sold": "quantity",
        "region": "city",
        "region_name": "city",
    }
    columns = [
        (header, field) for field, header in HEADERS.items() if rng.random() > 0.03
    ]
    columns += [extra for extra in extras.items() if rng.random() < 0.4]
    rng.shuffle(columns)
    rows = [_generate_cells(rng) for _ in range(num_rows)]
    return [
        [header for header, _ in columns],
        *([row[field] for _, field in columns] for row in rows),
    ]


def _generate_source_tables(rng: random.Random) -> dict[tables.Table, list[dict]]:
    now = datetime(2025, 4, 1)
    order_lines = [
        {
            "row_seq": 7 * n - 50,
            "file_name": f"day {n // 100 % 3}.csv",
            "uploaded_at": now + timedelta(n // 100),
        }
        | _generate_cells(rng)
        for n in range(500)
    ]

    files = [(f"in/{n}.v2.Csv", csv_bytes(_generate_grid(rng, n))) for n in range(12)]
    files += [
        (f"in/{n}.XLSX", workbook_bytes(sheet_xml(_generate_grid(rng, n))))
        for n in range(12)
    ]
    files += [
        files[5],
        (
            "mark.csv",
            b"\xef\xbb\xbf"
            + csv_bytes([*_generate_grid(rng, 4), [], [None, None]], "\n"),
        ),
        ("latin.csv", csv_bytes(_generate_grid(rng, 2)) + b"caf\xe9"),
        ("open.csv", csv_bytes(_generate_grid(rng, 2)) + b'"never closed'),
        ("empty.csv", b""),
        ("cut.xlsx", files[20][1][:300]),
        ("old.xls", b"?"),
        ("csv", files[3][1]),
    ]
    objects = [
        {
            "object_seq": 5 * n,
            "bucket_name": "shop",
            "file_key": key,
            "modified_at": now,
            "file_bytes": content,
        }
        for n, (key, content) in enumerate(files)
    ]

    payloads = ["[]", "{}", "null", '{"Order ID": "S-1"']
    for _ in range(16):
        header, *rows = _generate_grid(rng, 8)
        payloads += [
            json.dumps(dict(zip(header, row))).replace('"0.15"', "1.50e-1")
            for row in rows
        ]
    records = [
        {
            "record_seq": n,
            "spreadsheet_id": f"book {n % 2}",
            "sheet_name": f"tab {n % 3}",
            "fetched_at": now,
        }
        | {"record_json": payload}
        for n, payload in enumerate(payloads)
    ]
    return {
        tables.ORDER_LINES: order_lines,
        tables.BUCKET_OBJECTS: objects,
        tables.SHEET_RECORDS: records + [records[9]] * 40,
    }


def _build_settings_tables() -> dict[tables.Table, list[dict]]:
    selections = [
        (None, None, None),
        ([], None, None),
        (["East", "East", None, "Nowhere"], [2024], None),
        ([""], [2024, 2025, None], ["Office", "ALL", ""]),
        ([None], None, None),
        (None, [2025, 2025], []),
    ]
    requests = [
        (None, None, None, None),
        ("daily_revenue", "", "", 30),
        ("nr_orders", "East", None, 7),
        ("daily_quantity", "ALL", None, 90),
        ("daily_quantity", "Öst", "Garden", 14),
        ("daily_profit", None, None, 30),
        ("daily_revenue", "Nowhere", None, 30),
        ("daily_revenue", None, "Office", 91),
    ]
    return {
        tables.REPORT_SELECTIONS: _members(tables.REPORT_SELECTIONS, selections),
        tables.FORECAST_REQUESTS: _members(tables.FORECAST_REQUESTS, requests),
    }
