"""Strict parsers for the string columns of an extract.

Each parser takes a column name and returns null for invalid values, whether or not ANSI mode is
enabled. Values are validated with a regex first because Spark's casts are lenient: they accept
``12d`` and ``inf`` as numbers, and ``2026`` as a date.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, regexp_replace, when

from tallyloom.tables import MONEY

# Strings that are treated as null when they match the entire value.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

_MANTISSA = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
_SMALL_INTEGER = r"^ *+[+-]?\d{1,9}+ *+\z"
_PLAIN_NUMBER = rf"^ *+{_MANTISSA} *+\z"
_NUMBER = rf"^ *+{_MANTISSA}(?:[eE][+-]?\d++)? *+\z"
_ZERO_MANTISSA = r"^[^1-9]*(?:[eE]|\z)"

_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_DATE = rf"^ *+(?:\d\d?+/\d\d?+/{_YEAR}|{_YEAR}-\d\d-\d\d)(?: {_TIME_OF_DAY})? *+\z"

# Regex for each supported date format field, keyed by its Spark datetime pattern.
_FORMAT_FIELDS = {
    "yyyy": f"(?<year>{_YEAR})",
    "MM": r"(?<month>\d\d)",
    "M": r"(?<month>\d\d?)",
    "dd": r"(?<day>\d\d)",
    "d": r"(?<day>\d\d?)",
    "HH": r"(?:[01]\d|2[0-3])",
    "H": r"(?:[01]?\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}


def parse_text(column: str) -> Column:
    """Return the value unchanged, or null if it is one of ``NULL_MARKERS``."""
    markers_sql = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
    return expr(f"if({column} IN (NULL, {markers_sql}), NULL, {column})")


def parse_date(column: str, formats: Sequence[str] | None = None) -> Column:
    """Parse a valid date in ``M/d/yyyy`` or ``yyyy-MM-dd`` format, discarding an optional trailing time.

    Pass ``formats``, such as ``d.M.yyyy`` or ``yyyy-MM-ddTHH:mm:ss``, to override the defaults. The first format that
    parses the entire value as a valid date and time is used.
    """
    if formats:
        return coalesce(
            *(_parse_date_with_format(column, date_format) for date_format in formats)
        )
    year = f"substring(substring_index({column}, '/', -1), 1, 4)"
    month_and_day = f"replace(ltrim(substring_index({column}, '/', 2)), '/', '-')"
    normalized_date = (
        f"if(instr({column}, '/') > 0, concat({year}, '-', {month_and_day}), {column})"
    )
    return expr(
        f"CASE WHEN {column} RLIKE r'{_DATE}' THEN try_cast({normalized_date} AS date) END"
    )


def parse_double(column: str) -> Column:
    """Parse a finite double from digits with an optional sign, decimal point and exponent."""
    value = f"try_cast({column} AS double)"
    return expr(
        f"CASE WHEN {column} RLIKE r'{_NUMBER}' AND abs({value}) < double('Infinity') THEN {value} END"
    )


def parse_money(column: str) -> Column:
    """Parse a decimal amount, rounded half away from zero to four places. Return null if it is out of range."""
    # Range-check scientific notation as a double first: casting 1e-999999999 to decimal would stall the task.
    amount = f"try_cast({column} AS {MONEY})"
    magnitude = f"abs(try_cast({column} AS double))"
    return expr(f"""CASE WHEN {column} RLIKE r'{_PLAIN_NUMBER}' THEN {amount}
                 WHEN {column} NOT RLIKE r'{_NUMBER}' THEN NULL
                 WHEN {magnitude} < 1e-5 THEN cast(0 AS {MONEY})
                 WHEN {magnitude} < 1e15 THEN {amount} END""")


def parse_whole_number(column: str) -> Column:
    """Parse an ``int`` in any numeric notation (``2``, ``2.0``, ``2e0``). Return null for fractional values."""
    decimal_value = f"try_cast({column} AS decimal(38,28))"
    magnitude = f"abs(try_cast({column} AS double))"
    return expr(
        f"""CASE WHEN {column} RLIKE r'{_SMALL_INTEGER}' THEN try_cast({column} AS int)
                 WHEN {column} NOT RLIKE r'{_NUMBER}' THEN NULL
                 WHEN {column} RLIKE r'{_ZERO_MANTISSA}' THEN 0
                 WHEN {magnitude} < 1 OR {magnitude} > 1e10 THEN NULL
                 WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS int) END"""
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(value) < float("inf"), value)


def _parse_date_with_format(column: str, date_format: str) -> Column:
    tokens = re.findall(r"y+|M+|d+|H+|m+|s+|[^']", date_format)
    fields = [token for token in tokens if token[0] in "yMdHms"]
    if set(fields) - set(_FORMAT_FIELDS) or sorted(
        field[0] for field in fields if field[0] in "yMd"
    ) != ["M", "d", "y"]:
        raise ValueError(
            f"{date_format!r} needs a year, a month and a day, out of {', '.join(_FORMAT_FIELDS)}"
        )
    pattern = (
        "^ *+"
        + "".join(_FORMAT_FIELDS.get(token) or re.escape(token) for token in tokens)
        + r" *+\z"
    )
    normalized_date = regexp_replace(column, pattern, "${year}-${month}-${day}")
    return when(col(column).rlike(pattern), normalized_date.try_cast("date"))
