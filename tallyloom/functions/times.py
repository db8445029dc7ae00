"""Timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rpad, when


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a timezone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return expr(
        f"timestamp_ntz'1970-01-01 00:00:00' + unix_micros({timestamp}) * INTERVAL '0.000001' SECOND"
    )


def format_timestamp(timestamp: str) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD HH:MM:SS``, appending six-digit microseconds if nonzero."""
    # Casting preserves the stored time, whereas date_format would convert it through the session time zone.
    formatted = col(timestamp).cast("string")
    return when(formatted.contains("."), rpad(formatted, 26, "0")).otherwise(formatted)
