"""Column expressions shared by the operators. All of them run inside the JVM."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    unhex,
)

# Appending to an array copies it, so prefix sums are computed in blocks of this many values.
_SCAN_BLOCK = 256


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty(column).cast("binary")


def text_digest(column: str = "text") -> Column:
    """Return a 128-bit hash of ``text_or_empty``, used to compare texts for equality."""
    return unhex(substring(sha2(text_bytes(column), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Return the sum of an integer array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty integer array."""

    def scan(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            F.array(initial),
            lambda acc, x: concat(acc, F.array(_last_element(acc) + x)),
        )

    def scan_blocks(blocks: Column, offsets: Column) -> Column:
        return flatten(
            transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, _SCAN_BLOCK),
            )
        )

    def split_into_blocks(array: Column) -> Column:
        starts = sequence(lit(1), size(array), lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(array, start, _SCAN_BLOCK))

    zero = lit(0).cast("long")
    return let(
        let(values, split_into_blocks),
        lambda blocks: let(
            scan(transform(blocks, total), zero),
            lambda offsets: scan_blocks(blocks, offsets),
        ),
    )


def covered_length(starts: Column, ends: Column) -> Column:
    """Return the length of the union of the half-open intervals given by ``starts`` and ``ends``."""

    def compute_disjoint_lengths(sorted_ends: Column) -> Column:
        return transform(
            sort_array(starts),
            lambda start, i: sorted_ends[i] - greatest(start, get(sorted_ends, i - 1)),
        )

    return total(let(sort_array(ends), compute_disjoint_lengths))


def constant_array(values: Sequence[float], element_type: str = "int") -> Column:
    """Build a constant lookup array. It is sent to the JVM as one JSON string, which the optimizer parses once."""
    return from_json(
        lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct passes through a generator (``explode``) so that downstream filters and projections cannot recompute it.
    """
    temp_name = unique_column_name(df, "record")
    exploded_df = df.select("*", explode(F.array(struct_col)).alias(temp_name))
    return exploded_df.withColumns(
        {
            name: col(temp_name)[name]
            for name in exploded_df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def _last_element(values: Column) -> Column:
    return element_at(values, -1)
