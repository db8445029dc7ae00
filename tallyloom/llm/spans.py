"""Finding, listing and replacing spans of a text with built-in functions only.

A span is a struct of ``kind``, ``start``, ``end`` and ``score``. Positions count code points from 0, and the end
is exclusive. The work is close to linear in the length of the text, however many spans it has.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from tallyloom.llm.expressions import let, prefix_sums

CONTEXT_CHARS = 48

_UTF32_BOM = b"\x00\x00\xfe\xff"
_UTF32_WIDTH = 4


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that cannot match the empty string.

    Each is a struct of ``start``, ``end``, ``value`` and ``context``: the text on both sides, up to
    ``CONTEXT_CHARS`` each or as far as the next match. Positions follow from the lengths of the matches and of
    the gaps between them.
    """

    def located(values: Column, gaps: Column) -> Column:
        def match(ends: Column, value: Column, n: Column) -> Column:
            reach = lit(CONTEXT_CHARS)
            return struct(
                (ends[n] - length(value)).alias("start"),
                ends[n].alias("end"),
                value.alias("value"),
                concat_ws(" ", right(gaps[n], reach), left(gaps[n + 1], reach)).alias(
                    "context"
                ),
            )

        steps = transform(values, lambda value, n: length(gaps[n]) + length(value))
        return let(
            prefix_sums(steps),
            lambda ends: transform(values, lambda value, n: match(ends, value, n)),
        )

    def unless_none(values: Column) -> Column:
        found = let(split(text, pattern), lambda gaps: located(values, gaps))
        return when(size(values) > 0, found).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), unless_none)


def to_scored_span(match: Column, score: Column) -> Column:
    """A match's place with a score, as ``merge_kinds`` takes it."""
    return struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        score.cast("double").alias("score"),
    )


def combine_spans(places: Mapping[str, Column]) -> Column:
    """One array of spans from an array of ``scored`` places per kind: by start, then by the order of the kinds."""

    def ranked(rank: int, found: Column) -> Column:
        return transform(
            found,
            lambda place: struct(
                place["start"].alias("start"),
                lit(rank).alias("rank"),
                place.alias("place"),
            ),
        )

    def span(entry: Column) -> Column:
        fields = (
            entry["place"][name].alias(name) for name in ("start", "end", "score")
        )
        return struct(lit(list(places))[entry["rank"]].alias("kind"), *fields)

    entries = concat(
        *(ranked(rank, found) for rank, found in enumerate(places.values()))
    )
    return transform(sort_array(entries), span)


def filter_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    entries = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(entries, ",")


def redact_spans(text: Column, spans: Column) -> Column:
    """The text with ``[KIND]`` for each of its spans, which are sorted by start.

    Overlapping spans are replaced together, under the kind of the first.
    """

    def rebuilt(wide: Column, ends: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # UTF-32 has a fixed width, so a cut costs its own length. Cutting the string would scan from its start.
            cut = substring(
                wide,
                (start * _UTF32_WIDTH + 1).cast("int"),
                ((end - start) * _UTF32_WIDTH).cast("int"),
            )
            return decode(concat(lit(_UTF32_BOM), cut), "UTF-32")

        def up_to(span: Column, n: Column) -> Column:
            reached = coalesce(get(ends, n - 1), lit(0))
            label = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= reached, concat(between(reached, span["start"]), label)
            )

        rest = between(element_at(ends, -1), length(text))
        return concat(array_join(transform(spans, up_to), ""), rest)

    sorted_ends = sort_array(spans["end"])
    replaced = let(
        encode(text, "UTF-32"),
        lambda wide: let(sorted_ends, lambda ends: rebuilt(wide, ends)),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
