"""Substring deduplication: remove long passages that occur in an earlier document, using fixed-block anchors.

1. **Index and probe.** Each document is split into non-overlapping blocks of half the minimum passage length, so any
   duplicate passage contains a whole block of its source. These anchors are probed with a rolling window at every word.
2. **Extend.** Around both ends of every hit, each full-length window is compared with the others of the same content.
   Extending hits grouped by content, rather than pairwise, keeps the work linear even when a third of the corpus
   shares a passage. Windows that occur in an earlier document are merged into maximal duplicate spans.

Both steps shuffle hashes, and nothing is broadcast. Duplicates within a task's slice of the corpus are resolved locally
(marked ``settled``), so a frequent passage does not cause skew. Windows are compared using 128 bits of hash.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when, xxhash64

from tallyloom.llm.batches import (
    to_list_array,
    find_run_offsets,
    to_struct_array,
    make_text_udf,
    iter_text_slices,
)
from tallyloom.llm.cells import Cells, Records
from tallyloom.llm.expressions import text_bytes, unique_column_name, with_struct_fields
from tallyloom.llm.scratch import ScratchSpace
from tallyloom.llm.words import CASE_PRESERVED, TokenizedTexts, mix64, rolling_hashes

MIN_WORDS = 50

_BYTES_PER_WORD = 6
_PROBE, _ANCHOR, _SETTLED = range(3)
_PROBE_LAYOUT = {
    "fingerprint": np.uint32,
    "row_key": np.int64,
    "position": np.int32,
    "role": np.uint8,
}
_WINDOW_LAYOUT = {
    "head": np.uint64,
    "tail": np.uint64,
    "doc_id": np.int64,
    "row_key": np.int64,
    "position": np.int32,
    "settled": np.bool_,
}
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text binary"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim against the original input, not the deduplicated text.
    Whitespace around a removed span is preserved. Adds or replaces ``n_words``, ``n_removed`` and ``repeats`` (the
    ``start`` and ``end`` word offsets of each removed span).

    Null and empty texts have no words and are unchanged. Rows that share an ID do not affect each other, so duplicate
    rows get identical results. Rows with a null ID are neither deduplicated nor matched against. Empty input gives
    empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    spark = documents.sparkSession
    search = _AnchorSearch(min_words)
    doc_id = col("doc_id").cast("long")
    row_key = xxhash64(doc_id, text_bytes())
    keyed_df = documents.select(
        doc_id, row_key.alias("row_key"), text_bytes().alias("text")
    ).dropna(subset="doc_id")
    estimated_words = (
        keyed_df.agg(F.sum(length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD

    # Local resolution depends on which rows share a slice. Sorting keeps that deterministic across task retries.
    with ScratchSpace(spark, "anchor_hits") as scratch:
        probes = Cells.of(
            keyed_df.sortWithinPartitions("row_key"),
            search.probes,
            _PROBE_LAYOUT,
            estimated_words,
        )
        hits = scratch.keep(
            _collect_positions_per_row(probes, _find_anchor_matches, "row_key"), "hits"
        )
        candidates = keyed_df.join(hits, "row_key").sortWithinPartitions("row_key")
        windows = Cells.of(candidates, search.windows, _WINDOW_LAYOUT, estimated_words)
        duplicates = ScratchSpace(spark, "repeats").keep(
            _collect_positions_per_row(
                windows, _find_duplicate_windows, "doc_id", "row_key"
            ),
            "windows",
        )

    doc_id_col, row_key_col, positions_col = temp_cols = [
        unique_column_name(documents, name) for name in ("owner", "key", "positions")
    ]
    joined_df = documents.join(
        duplicates.toDF(*temp_cols),
        (doc_id == col(doc_id_col)) & (row_key == col(row_key_col)),
        "left",
    )
    result = make_text_udf(search.cut, _RESULT_SCHEMA)(text_bytes(), col(positions_col))
    deduplicated_text = when(col("text").isNotNull(), result["text"].cast("string"))
    return with_struct_fields(
        joined_df, result.withField("text", deduplicated_text)
    ).drop(*temp_cols)


@dataclass(frozen=True)
class _AnchorSearch:
    """Implements the probe, extension and removal passes over a slice of documents."""

    min_words: int

    @property
    def block(self) -> int:
        return (self.min_words + 1) // 2

    def probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        """Yield a record per rolling block. Duplicates within a slice are hits and share one representative anchor."""
        for batch in iter_text_slices(batches):
            words = TokenizedTexts(batch["text"], CASE_PRESERVED)
            text_idx, starts = words.windows(self.block)
            hashes = mix64(rolling_hashes(words.hashes(), self.block)[starts])
            row_key = batch["row_key"].to_numpy()[text_idx]
            position = starts - words.bounds[text_idx]

            sorted_hashes = np.sort(hashes)
            settled = _is_in(
                hashes, sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
            )
            role = np.where(
                settled, _SETTLED, np.where(position % self.block, _PROBE, _ANCHOR)
            )
            partition_hashes = np.where(
                settled, _row_partition_hashes(row_key, text_idx), hashes
            )
            yield partition_hashes, (partition_hashes >> 32, row_key, position, role)

            duplicate_hashes, first_idx = np.unique(hashes[settled], return_index=True)
            anchor_idx = np.flatnonzero(settled)[first_idx]
            yield duplicate_hashes, (
                duplicate_hashes >> 32,
                row_key[anchor_idx],
                position[anchor_idx],
                np.full(len(first_idx), _ANCHOR),
            )

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        """Yield a record per window containing a hit, marked ``settled`` if an earlier document in the slice has it."""
        tail_offset = self.min_words - self.block
        for batch in iter_text_slices(batches):
            words = TokenizedTexts(batch["text"], CASE_PRESERVED)
            hits = _to_flat_word_indices(words, batch["positions"])
            text_idx, starts = words.windows(self.min_words)
            contains_hit = _coverage_mask(
                np.maximum(hits - tail_offset, 0), hits + 1, words.bounds[-1]
            )[starts]
            text_idx = text_idx[contains_hit]
            starts = starts[contains_hit]

            block_hashes = rolling_hashes(words.hashes(), self.block)
            head = block_hashes[starts]
            tail = block_hashes[starts + tail_offset]
            doc_id = batch["doc_id"].to_numpy()[text_idx]
            row_key = batch["row_key"].to_numpy()[text_idx]
            settled = _in_earlier_document(head, tail, doc_id)
            partition_hashes = np.where(
                settled,
                _row_partition_hashes(row_key, text_idx),
                mix64(mix64(head) + tail),
            )
            head[settled] = tail[settled] = 0
            yield partition_hashes, (
                head,
                tail,
                doc_id,
                row_key,
                starts - words.bounds[text_idx],
                settled,
            )

    def cut(self, texts: pa.Array, positions: pa.Array) -> pa.StructArray:
        """Merge the duplicate windows starting at ``positions`` into spans and remove them from the texts."""
        words = TokenizedTexts(texts, CASE_PRESERVED)
        starts = _to_flat_word_indices(words, positions)
        removed_words = np.flatnonzero(
            _coverage_mask(starts, starts + self.min_words, words.bounds[-1])
        )
        word_text_idx = np.searchsorted(words.bounds, removed_words, "right") - 1
        run_offsets = find_run_offsets(
            removed_words - np.arange(len(removed_words)), word_text_idx
        )
        text_idx = word_text_idx[run_offsets[:-1]]
        first_word = removed_words[run_offsets[:-1]]
        last_word = removed_words[run_offsets[1:] - 1]

        span_offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        byte_starts, byte_ends = words.byte_range(text_idx, first_word, last_word)
        output_texts = texts.to_pylist()
        for i in np.unique(text_idx):
            span_slice = slice(span_offsets[i], span_offsets[i + 1])
            output_texts[i] = b"".join(
                output_texts[i][start:end]
                for start, end in zip(
                    [0, *byte_ends[span_slice]], [*byte_starts[span_slice], None]
                )
            )
        spans = to_struct_array(
            start=first_word - words.bounds[text_idx],
            end=last_word + 1 - words.bounds[text_idx],
        )
        return to_struct_array(
            n_words=words.counts,
            n_removed=np.bincount(word_text_idx, minlength=len(texts)),
            repeats=to_list_array(span_offsets, spans),
            text=pa.array(output_texts, pa.binary()),
        )


def _find_anchor_matches(
    fingerprint: np.ndarray, row_key: np.ndarray, position: np.ndarray, role: np.ndarray
) -> Sequence[np.ndarray]:
    """Return a cell's hits: probes matching an anchor other than themselves, those anchors, and settled records."""
    is_hit = role == _SETTLED
    candidate_idx = np.flatnonzero(
        _is_in(fingerprint, fingerprint[role == _ANCHOR]) & ~is_hit
    )
    _, group_idx, group_sizes = np.unique(
        fingerprint[candidate_idx], return_inverse=True, return_counts=True
    )
    is_hit[candidate_idx[group_sizes[group_idx] > 1]] = True
    return row_key[is_hit], position[is_hit]


def _find_duplicate_windows(
    head: np.ndarray,
    tail: np.ndarray,
    doc_id: np.ndarray,
    row_key: np.ndarray,
    position: np.ndarray,
    settled: np.ndarray,
) -> Sequence[np.ndarray]:
    """Return the windows in a cell that also occur in an earlier document."""
    is_duplicate = settled.copy()
    is_duplicate[~settled] = _in_earlier_document(
        head[~settled], tail[~settled], doc_id[~settled]
    )
    return doc_id[is_duplicate], row_key[is_duplicate], position[is_duplicate]


def _in_earlier_document(
    head: np.ndarray, tail: np.ndarray, doc_id: np.ndarray
) -> np.ndarray:
    order = np.lexsort((tail, head))
    run_offsets = find_run_offsets(head[order], tail[order])
    min_doc_id = np.empty_like(doc_id)
    min_doc_id[order] = np.repeat(
        np.minimum.reduceat(doc_id[order], run_offsets[:-1]), np.diff(run_offsets)
    )
    return doc_id > min_doc_id


def _collect_positions_per_row(
    cells: Cells, selector: Callable[..., Sequence[np.ndarray]], *keys: str
) -> DataFrame:
    """Aggregate ``positions`` into one row per key. ``selector`` returns the key and position columns for each cell."""

    def partition_by_row_key(*columns: np.ndarray) -> Iterator[Records]:
        selected = _sorted_distinct(selector(*columns))
        yield selected[-2].view(np.uint64), selected

    def aggregate_positions(*columns: np.ndarray) -> pa.Table:
        *key_arrays, positions = _sorted_distinct(columns)
        run_offsets = find_run_offsets(*key_arrays)
        return pa.table(
            [
                *(key_array[run_offsets[:-1]] for key_array in key_arrays),
                to_list_array(run_offsets, positions),
            ],
            [*keys, "positions"],
        )

    schema = ", ".join([*(f"{key} long" for key in keys), "positions array<int>"])
    return cells.regroup(
        partition_by_row_key, dict.fromkeys(keys, np.int64) | {"position": np.int32}
    ).reduce(aggregate_positions, schema)


def _sorted_distinct(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    order = np.lexsort(columns[::-1])
    order = order[find_run_offsets(*(column[order] for column in columns))[:-1]]
    return [column[order] for column in columns]


def _row_partition_hashes(row_key: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Return partition hashes that co-locate a row's settled records and spread duplicate rows across cells."""
    return (row_key + text_idx).view(np.uint64)


def _to_flat_word_indices(words: TokenizedTexts, positions: pa.Array) -> np.ndarray:
    """Convert per-text word positions to indices into the flattened word array of all texts."""
    lengths = pc.list_value_length(positions).fill_null(0).to_numpy()
    return np.repeat(words.bounds[:-1], lengths) + positions.flatten().to_numpy()


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size)[:size]
            - np.bincount(ends, minlength=size)[:size]
        )
        > 0
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
