"""Main-text extraction by diffing each page against its nearest neighbours by URL.

A site's template is the content its pages share. Each host's URLs are sorted, a page's lines are aligned with those of
the adjacent pages by longest common subsequence (LCS), and the shared lines are removed.

Diffing alone would keep adverts and comments, which vary between pages, and would remove a paragraph that two articles
happen to share. A markup check therefore overrides the diff wherever the markup explicitly identifies a line's role
(``html_lines``). The output includes line counts for both steps.

Only line hashes are sorted and joined. The sort is range-partitioned, so a large host is spread over many tasks.
"""

import os
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    get,
    lower,
    min_by,
    pmod,
    regexp_extract,
    size,
    struct,
    xxhash64,
)

from tallyloom.llm.batches import lengths_to_offsets, to_struct_array, make_text_udf
from tallyloom.llm.expressions import text_bytes, unique_column_name, with_struct_fields
from tallyloom.llm.html_lines import FURNITURE, PROSE, UNMARKED, Line, extract_lines
from tallyloom.llm.scratch import ScratchSpace
from tallyloom.operators.ordering import assign_sequential_ids
from tallyloom.session import get_shuffle_partitions

# A neighbour sharing more than this fraction of a page's text counts as a copy and cannot identify the template.
COPY_THRESHOLD = 0.9

_URL_PARTS = r"(?is)^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?/{0,2}(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)[^/?#]*([^#]*)"


def extract_main_text(
    pages: DataFrame, copy_share: float = COPY_THRESHOLD, *, use_markup: bool = True
) -> DataFrame:
    """Extract the main text of each row of ``pages`` (``url``, ``html``).

    Drops ``html`` and adds or replaces these columns:

    - ``text``: the page's remaining lines, joined by spaces; empty for a null or empty page;
    - ``n_shared_lines``: lines that the diff classifies as template;
    - ``n_restored_lines``: shared lines that are retained because the markup identifies them as article prose;
    - ``n_marked_lines``: additional lines that are removed because the markup identifies them as boilerplate.

    If ``use_markup`` is false, only the diff is used, which suits sites with misleading tags. A page has no shared
    lines if it has no URL or its host has only copies of it. Pages with the same URL are never compared with each
    other, so duplicate rows get identical results. Empty input gives empty output.
    """
    page_key = xxhash64("url", "html")
    key_col, shared_col, lines_col = temp_cols = [
        unique_column_name(pages, name) for name in ("page_key", "shared", "lines")
    ]
    # Parquet bit-packs the flags, so their on-disk size underestimates the memory a broadcast join would need.
    template_flags = (
        _flag_shared_lines(pages, page_key, copy_share, use_markup)
        .toDF(key_col, shared_col)
        .hint("shuffle_hash")
    )

    lines_udf = make_text_udf(
        partial(_extract_texts_and_roles, use_markup),
        "texts array<string>, prose array<boolean>",
    )
    parsed = pages.withColumns(
        {key_col: page_key, lines_col: lines_udf(text_bytes("html"))}
    ).drop("html")
    texts = col(lines_col)["texts"]
    is_prose = col(lines_col)["prose"]

    def is_shared(line_no: Column) -> Column:
        return get(shared_col, line_no).eqNullSafe(True)

    output_fields = struct(
        array_join(
            F.filter(texts, lambda _, i: is_prose[i] | ~is_shared(i)), " "
        ).alias("text"),
        size(F.filter(is_prose, lambda _, i: is_shared(i))).alias("n_shared_lines"),
        size(F.filter(is_prose, lambda prose, i: prose & is_shared(i))).alias(
            "n_restored_lines"
        ),
        size(F.filter(texts, lambda text, i: text.isNull() & ~is_shared(i))).alias(
            "n_marked_lines"
        ),
    )
    return with_struct_fields(
        parsed.join(template_flags, key_col, "left"), output_fields
    ).drop(*temp_cols)


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using linear memory (Hirschberg, 1975)."""
    common_values = set(left) & set(right)
    positions = [i for i, value in enumerate(left) if value in common_values]
    aligned = _align(
        [left[i] for i in positions],
        [value for value in right if value in common_values],
        0,
    )
    return [positions[i] for i in aligned]


def _flag_shared_lines(
    pages: DataFrame, page_key: Column, copy_share: float, use_markup: bool
) -> DataFrame:
    """For each distinct page with a neighbour, return its key and flags marking the lines its neighbours share."""
    outline_udf = make_text_udf(
        partial(_extract_outlines, use_markup), "hashes array<long>, lengths array<int>"
    )
    keyed_pages = pages.select(
        page_key.alias("page_key"),
        lower(regexp_extract("url", _URL_PARTS, 1)).alias("host"),
        regexp_extract("url", _URL_PARTS, 2).alias("path"),
        "html",
    ).where(col("host") != "")

    @arrow_udf("array<boolean>")
    def diff_pages(
        paths: pa.Array, outlines: pa.Array, neighbours: pa.Array
    ) -> pa.Array:
        rows = zip(paths, outlines, neighbours)
        flags = [
            _flag_template_lines(*(value.as_py() for value in row), copy_share)
            for row in rows
        ]
        return pa.array(flags, pa.list_(pa.bool_()))

    with ScratchSpace(pages.sparkSession, "page_outlines") as scratch:
        deduplicated = (
            keyed_pages.withColumn("outline", outline_udf(text_bytes("html")))
            .drop("html")
            .dropDuplicates(["page_key"])
        )
        outlines = scratch.keep(deduplicated, "outlines")
        hashes_by_url = outlines.groupBy("host", "path").agg(
            min_by("outline.hashes", "page_key").alias("hashes")
        )
        ranked = assign_sequential_ids(
            hashes_by_url, ["host", "path"], scratch, "ranked"
        ).rows

        adjacent_id = explode(array(col("id") - 1, col("id") + 1)).alias("id")
        candidates = ranked.select(
            "host", adjacent_id, struct("path", "hashes").alias("neighbour")
        )
        neighbours_by_id = candidates.groupBy("host", "id").agg(
            collect_list("neighbour").alias("neighbours")
        )
        neighbours = scratch.keep(
            ranked.drop("hashes").join(neighbours_by_id, ["host", "id"]), "neighbours"
        )
        joined = outlines.join(neighbours, ["host", "path"])
        content_hash = xxhash64("host", "outline.hashes").alias("content")
        flagged = joined.select(
            "page_key",
            content_hash,
            diff_pages("path", "outline", "neighbours").alias("shared"),
        )
        return _propagate_flags_to_copies(
            flagged, ScratchSpace(pages.sparkSession, "page_templates")
        )


def _propagate_flags_to_copies(flagged: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Fill in the flags of pages whose neighbours are all copies, using a flagged page with the same ``content``.

    The join key is salted to avoid skew from large groups of copies.
    """
    flagged = scratch.keep(flagged, "shared")
    resolved = flagged.where(col("shared").isNotNull())
    salt = pmod("page_key", get_shuffle_partitions(flagged.sparkSession)).alias("salt")
    unresolved = flagged.where(col("shared").isNull()).select(
        "page_key", "content", salt
    )
    flags_by_content = resolved.groupBy("content").agg(
        min_by("shared", "page_key").alias("shared")
    )
    salted_flags = (
        unresolved.select("content", "salt")
        .distinct()
        .join(flags_by_content.hint("shuffle_hash"), "content")
    )
    filled = unresolved.join(
        salted_flags.hint("shuffle_hash"), ["content", "salt"]
    ).select("page_key", "shared")
    return resolved.select("page_key", "shared").union(scratch.keep(filled, "borrowed"))


def _flag_template_lines(
    path: str, outline: dict, neighbours: list[dict], copy_share: float
) -> list[bool] | None:
    """Flag the lines shared with the nearest neighbour, or with both on a tie. Return None if all are copies."""
    hashes = outline["hashes"]
    lengths = outline["lengths"]
    shared_by_depth: dict[int, set[int]] = {}
    for neighbour in neighbours:
        common = set(longest_common_subsequence(hashes, neighbour["hashes"]))
        if sum(lengths[i] for i in common) <= copy_share * sum(lengths):
            prefix_depth = os.path.commonprefix([path, neighbour["path"]]).count("/")
            shared_by_depth[prefix_depth] = (
                shared_by_depth.get(prefix_depth, common) & common
            )
    if not shared_by_depth:
        return None
    shared = shared_by_depth[max(shared_by_depth)]
    return [i in shared for i in range(len(hashes))]


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    prefix_len = len(os.path.commonprefix([left, right]))
    yield from range(offset, offset + prefix_len)
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    suffix_len = len(os.path.commonprefix([left[::-1], right[::-1]]))
    left = left[: len(left) - suffix_len]
    right = right[: len(right) - suffix_len]
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        lengths = (
            _lcs_prefix_lengths(left[:mid], right)
            + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        split = int(lengths.argmax())
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)
    yield from range(offset + len(left), offset + len(left) + suffix_len)


def _lcs_prefix_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``.

    Each DP table row is a bit vector, with a bit set wherever the length does not increase (Crochemore et al., 2001).
    """
    right_values = np.array(right)
    row_bits = mask = (1 << len(right)) - 1
    for value in left:
        match_bits = row_bits & int.from_bytes(
            np.packbits(right_values == value, bitorder="little").tobytes(), "little"
        )
        row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & mask
    increments = np.frombuffer(
        (row_bits ^ mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return lengths_to_offsets(
        np.unpackbits(increments, count=len(right), bitorder="little")
    )


def _parse_pages(use_markup: bool, pages: pa.Array) -> list[list[Line]]:
    parsed = [
        extract_lines(html.decode("utf-8-sig", "replace")) for html in pages.to_pylist()
    ]
    return (
        parsed
        if use_markup
        else [[line._replace(role=UNMARKED) for line in page] for page in parsed]
    )


def _extract_outlines(use_markup: bool, pages: pa.Array) -> pa.StructArray:
    """Return each line's hash and length (0 for boilerplate)."""
    parsed = _parse_pages(use_markup, pages)
    hashes = [
        [
            xxhash.xxh64_intdigest(f"{line.tag} {line.text}".encode()) >> 1
            for line in page
        ]
        for page in parsed
    ]
    lengths = [
        [len(line.text) * (line.role != FURNITURE) for line in page] for page in parsed
    ]
    return to_struct_array(
        hashes=pa.array(hashes, pa.list_(pa.int64())),
        lengths=pa.array(lengths, pa.list_(pa.int32())),
    )


def _extract_texts_and_roles(use_markup: bool, pages: pa.Array) -> pa.StructArray:
    """Return each line's text (null for boilerplate) and whether it is article prose."""
    parsed = _parse_pages(use_markup, pages)
    texts = [
        [None if line.role == FURNITURE else line.text for line in page]
        for page in parsed
    ]
    prose = [[line.role == PROSE for line in page] for page in parsed]
    return to_struct_array(
        texts=pa.array(texts, pa.list_(pa.string())),
        prose=pa.array(prose, pa.list_(pa.bool_())),
    )
