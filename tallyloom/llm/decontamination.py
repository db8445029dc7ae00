"""Benchmark decontamination using suffix arrays over the training corpus.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The benchmark is shipped to the tasks in blocks of bounded
size, with one pass over the corpus per block. A single block requires no shuffle. Additional blocks materialize only
their matches, which are then added to the documents in a single join.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyloom.llm.batches import to_list_array, to_struct_array, make_text_udf
from tallyloom.llm.expressions import (
    covered_length,
    let,
    text_bytes,
    text_digest,
    unique_column_name,
    with_struct_fields,
)
from tallyloom.llm.scratch import ScratchSpace
from tallyloom.llm.suffix_array import NO_WORD, SuffixArray
from tallyloom.llm.words import LETTERS_AND_DIGITS, TokenizedTexts

WINDOW = 13
MIN_HIT_PERCENT = 5
BLOCK_BYTES = 8 * 1024 * 1024

_FINDINGS_SCHEMA = "n_words long, matches array<struct<start: long, end: long, item_id: string, item_start: long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark`` (``item_id``, ``text``).

    Words are alphanumeric sequences, lowercased (A-Z only). A match is a span of at least ``window`` words that also
    occurs in a benchmark item, or an entire shorter item. These columns are added or overwritten:

    - ``matches``: all maximal matches, each with ``start`` and ``end`` word offsets in the document, ``item_id``, and
      the ``item_start`` word offset in the item;
    - ``n_words``, ``n_hit`` (words covered by a match), ``longest_match``, and ``item_ids`` as sorted strings;
    - ``contaminated``: true if ``n_hit`` is positive and at least ``min_hit_percent`` percent of ``n_words``.

    Each row is searched in full and independently, so duplicate rows get identical results and empty input produces
    empty output. Null and empty texts in either input have no words. Duplicate items are counted once. An item with
    a null ID still matches, but is omitted from ``item_ids``.
    """
    findings_col = unique_column_name(documents, "findings")
    findings_df = _find_benchmark_matches(
        documents, benchmark, findings_col, window, block_bytes
    )
    return with_struct_fields(
        findings_df, _summarize_findings(col(findings_col), min_hit_percent)
    ).drop(findings_col)


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_hit_percent: int = MIN_HIT_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving the input columns."""
    findings_col = unique_column_name(documents, "findings")
    findings_df = _find_benchmark_matches(
        documents, benchmark, findings_col, window, block_bytes
    )
    return findings_df.where(
        ~_summarize_findings(col(findings_col), min_hit_percent)["contaminated"]
    ).drop(findings_col)


class _BenchmarkBlock:
    """A block of benchmark items, tokenized once and matched against each corpus shard."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"], LETTERS_AND_DIGITS)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.codes = np.insert(words.codes, words.bounds[1:], NO_WORD)
        self.starts = words.bounds + np.arange(len(words.bounds))
        self.shortest = np.repeat(np.minimum(words.counts, window), words.counts + 1)
        self.depth = int(words.counts.max(initial=1))

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, LETTERS_AND_DIGITS)
        terminators = len(words.vocabulary) + np.arange(len(texts))
        suffix_array = SuffixArray(
            np.insert(words.codes, words.bounds[1:], terminators), self.depth
        )
        text_starts = words.bounds + np.arange(len(words.bounds))

        shard_codes = (
            pc.index_in(self.vocabulary, words.vocabulary).fill_null(NO_WORD).to_numpy()
        )
        raw_matches = suffix_array.maximal_matches(
            np.append(shard_codes, NO_WORD)[self.codes], self.shortest
        )
        shard_pos, block_pos, length = raw_matches[np.argsort(raw_matches[:, 0])].T

        start = (
            shard_pos
            - text_starts[np.searchsorted(text_starts, shard_pos, "right") - 1]
        )
        item_idx = np.searchsorted(self.starts, block_pos, "right") - 1
        matches = to_struct_array(
            start=start,
            end=start + length,
            item_id=self.item_ids.take(item_idx),
            item_start=block_pos - self.starts[item_idx],
        )
        return to_struct_array(
            n_words=words.counts,
            matches=to_list_array(np.searchsorted(shard_pos, text_starts), matches),
        )


def _find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    findings_col: str,
    window: int,
    block_bytes: int,
) -> DataFrame:
    """Return ``documents`` with the combined findings from all benchmark blocks in ``findings_col``."""
    blocks = (
        _BenchmarkBlock(items, window) for items in _blocks(benchmark, block_bytes)
    )
    search_exprs = (
        make_text_udf(block.search, _FINDINGS_SCHEMA)(text_bytes()) for block in blocks
    )
    findings_df = documents.withColumn(findings_col, next(search_exprs))
    with ScratchSpace(documents.sparkSession, "block_matches") as scratch:
        # Materialize each pass before starting the next, so a task never holds more than one block in memory.
        match_dfs = [
            scratch.keep(_get_matches_per_text(documents, findings), "matches")
            for findings in search_exprs
        ]
        if not match_dfs:
            return findings_df
        merged_df = (
            reduce(DataFrame.union, match_dfs)
            .groupBy("digest")
            .agg(flatten(collect_list("matches")))
        )
        extra_matches_df = ScratchSpace(documents.sparkSession, "decontamination").keep(
            merged_df.toDF("digest", "matches"), "matches"
        )

    digest_col, extra_matches_col = temp_cols = [
        unique_column_name(findings_df, name) for name in ("digest", "further")
    ]
    joined_df = findings_df.withColumn(digest_col, text_digest()).join(
        extra_matches_df.toDF(*temp_cols), digest_col, "left"
    )
    matches = concat(col(findings_col)["matches"], coalesce(extra_matches_col, array()))
    return joined_df.withColumn(
        findings_col, col(findings_col).withField("matches", matches)
    ).drop(*temp_cols)


def _get_matches_per_text(documents: DataFrame, findings: Column) -> DataFrame:
    """Return the ``digest`` and ``matches`` of each distinct text with at least one match."""
    matched_df = with_struct_fields(documents.select("text"), findings).where(
        size("matches") > 0
    )
    return matched_df.select(text_digest().alias("digest"), "matches").dropDuplicates(
        ["digest"]
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the benchmark items and hash-partition them into one or more blocks of about ``block_bytes``."""
    items_df = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    n_blocks = math.ceil(
        (items_df.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes
    )
    for block_id in range(n_blocks):
        yield items_df.where(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()


def _summarize_findings(findings: Column, min_hit_percent: int) -> Column:
    n_words = findings["n_words"]
    matches = findings["matches"]
    longest_match = array_max(
        transform(matches, lambda match: match["end"] - match["start"])
    )
    return let(
        covered_length(matches["start"], matches["end"]),
        lambda n_hit: struct(
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            coalesce(longest_match, lit(0)).alias("longest_match"),
            sort_array(array_distinct(array_compact(matches["item_id"]))).alias(
                "item_ids"
            ),
            sort_array(matches).alias("matches"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
                "contaminated"
            ),
        ),
    )
