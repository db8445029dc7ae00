"""Parse a file's bytes or a record's text into headers and string cells.

These parsers run inside tasks, where Spark's built-in readers cannot: those cannot read a file from a
binary column or handle per-file headers, and the JSON reader reformats numbers and loses key order.
Spark handles all processing after the split into cells.
"""

import csv
import io
import json
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from itertools import chain
from string import ascii_uppercase
from xml.etree import ElementTree

Cells = list[str | None]
NumberedRows = Iterable[tuple[int, Cells]]


class UnreadableFile(ValueError):
    """Raised when the bytes are not a complete file in the expected format."""


# The csv module treats a bare carriage return as a record terminator, but here it is data. It is temporarily
# replaced with a surrogate as a sentinel, since decoded UTF-8 can never contain one.
_BARE_CARRIAGE_RETURN = re.compile(r"\r(?!\n)")
_SENTINEL_CHAR = chr(0xD800)


def csv_rows(content: bytes) -> tuple[Cells, NumberedRows]:
    """Return the header and data records of a UTF-8 CSV file. Records are numbered from 1; empty cells are None.

    A first pass validates the whole file. A second pass streams the records to avoid holding them in memory.
    """
    record_lengths = map(len, _parse_csv_records(content))
    num_columns = next(record_lengths, 0)
    if not num_columns:
        raise UnreadableFile("no header")
    if max(record_lengths, default=0) > num_columns:
        raise UnreadableFile("a record is longer than the header")
    records = (
        [field or None for field in record] for record in _parse_csv_records(content)
    )
    return next(records), enumerate(records, start=1)


def _parse_csv_records(content: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(max(len(content) + 2, csv.field_size_limit()))
    lines = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", newline="\n")
    has_bare_cr = content.count(b"\r") > content.count(b"\r\n")
    if has_bare_cr:
        lines = (_BARE_CARRIAGE_RETURN.sub(_SENTINEL_CHAR, line) for line in lines)
    try:
        # Append a blank line to detect unclosed quotes: it parses as an empty record unless a quote is still open.
        for record in csv.reader(chain(lines, ["\n"])):
            if record:
                yield (
                    [field.replace(_SENTINEL_CHAR, "\r") for field in record]
                    if has_bare_cr
                    else record
                )
    except UnicodeDecodeError as error:
        raise UnreadableFile("not UTF-8") from error
    if record:
        raise UnreadableFile("unclosed quote")


# Excel's built-in number format 14 is the short date, stored as days since the Excel epoch.
_DATE_FORMAT_ID = "14"
_EXCEL_EPOCH = date(1899, 12, 30)
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def workbook_rows(content: bytes) -> tuple[Cells, NumberedRows]:
    """Return the first XLSX sheet's headers (row 1) and the cells under them, numbered by sheet row minus 1."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = dict(_read_first_sheet(archive))
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise UnreadableFile("not a complete workbook") from error

    header = rows.pop(1, None)
    if not header:
        raise UnreadableFile("no header")
    columns = range(1, max(header) + 1)
    return [header.get(n) for n in columns], [
        (row_no - 1, [cells.get(n) if n in header else None for n in columns])
        for row_no, cells in rows.items()
    ]


def _read_first_sheet(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its non-empty cells, keyed by column number."""
    # Sheets are looked up by relationship ID; shared strings and styles by relationship type.
    part_paths = {}
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        path = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        part_paths[rel.attrib["Id"]] = part_paths[
            posixpath.basename(rel.attrib["Type"])
        ] = path

    def find_elements(part_path: str | None, tag: str) -> list[ElementTree.Element]:
        if part_path is None:
            return []
        root = ElementTree.fromstring(archive.read(part_path))
        return list(root.iter(root.tag[: root.tag.find("}") + 1] + tag))

    sheet = find_elements("xl/workbook.xml", "sheet")[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in sheet.items()}["id"]
    shared_strings = [
        _rich_text(item)
        for item in find_elements(part_paths.get("sharedStrings"), "si")
    ]
    cell_formats = [
        style
        for styles in find_elements(part_paths.get("styles"), "cellXfs")
        for style in styles
    ]
    date_style_ids = {
        str(i)
        for i, style in enumerate(cell_formats)
        if style.get("numFmtId") == _DATE_FORMAT_ID
    }

    row_no = 0
    for row in find_elements(part_paths[rel_id], "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no = 0
        cells = {}
        if not 0 < row_no < 2**31:
            raise ValueError(f"no such row: {row_no}")
        for cell in row:
            column_no = (
                _column_number(cell.get("r", "").rstrip("0123456789")) or column_no + 1
            )
            if text := _cell_text(cell, shared_strings, date_style_ids):
                cells[column_no] = text
        yield row_no, cells


def _column_number(letters: str) -> int:
    """Convert column letters to a 1-based index (A is 1, AA is 27). Return 0 for an empty string."""
    if len(letters) > 3:
        raise ValueError(f"no such column: {letters}")
    number = 0
    for letter in letters:
        number = number * 26 + ascii_uppercase.index(letter) + 1
    return number


def _cell_text(
    cell: ElementTree.Element, shared_strings: list[str], date_style_ids: set[str]
) -> str | None:
    cell_type = cell.get("t", "n")
    namespace = cell.tag.removesuffix("c")
    if cell_type == "inlineStr":
        return "".join(map(_rich_text, cell.iter(f"{namespace}is")))
    value = cell.findtext(f"{namespace}v")
    if cell_type == "e" or not value:
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "n" and cell.get("s", "0") in date_style_ids:
        try:
            return (_EXCEL_EPOCH + timedelta(days=float(value))).isoformat()
        except (OverflowError, ValueError):
            return value
    return value


def _rich_text(item: ElementTree.Element) -> str:
    """Return a string item's text, whether plain or split into rich text runs. Phonetic hints are ignored."""
    fragments = []
    for child in item:
        if child.tag.endswith("}t"):
            fragments.append(child.text or "")
        elif child.tag.endswith("}r"):
            fragments.append(_rich_text(child))
    return "".join(fragments)


_SURROGATE_ESCAPE = re.compile(r"\\u[dD][89a-fA-F]")
_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def parse_json_records(
    records: Iterable[str],
) -> Iterator[tuple[tuple[str, ...], Cells] | tuple[None, None]]:
    """Yield each record's keys and its strings and numbers as written, or ``(None, None)`` if not a JSON object."""
    # Decode objects as tuples of pairs to preserve key order and distinguish them from arrays.
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=str,
        parse_float=str,
        parse_constant=_reject_json_constant,
    )
    for record in records:
        try:
            pairs = decoder.decode(record)
        except (ValueError, RecursionError):
            pairs = None
        if not isinstance(pairs, tuple):
            yield None, None
            continue
        cells = [
            value if value and isinstance(value, str) else None for _, value in pairs
        ]
        yield tuple(key for key, _ in pairs), (
            _sanitize_surrogates(cells) if _SURROGATE_ESCAPE.search(record) else cells
        )


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _sanitize_surrogates(cells: Cells) -> Cells:
    """Replace lone surrogates with U+FFFD. JSON escapes can represent them, but UTF-8 cannot encode them."""
    return [
        cell and _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", cell)
        for cell in cells
    ]
