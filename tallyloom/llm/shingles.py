"""Word shingle sets and their compact sketches for the Jaccard similarity join.

Under any fixed global token order, two sets that meet the threshold share a token within roughly the first quarter of
each (the prefix filter of Chaudhuri et al., 2006). The order used here puts frequent shingles last, which keeps
boilerplate out of the prefixes. The remaining shingles are ordered by word frequency, because unrelated texts share
sequences of common words by chance, increasingly so as the corpus grows. The order only affects performance, never
the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, xxhash64

from tallyloom.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    find_run_offsets,
    to_struct_array,
    make_text_udf,
    iter_text_slices,
)
from tallyloom.llm.scratch import ScratchSpace
from tallyloom.llm.signature_tree import hashed_bitmap
from tallyloom.llm.words import LOWER_CASED, TokenizedTexts, mix64, rolling_hashes

# A shingle is frequent if it accounts for at least 1 / MAX_FREQUENT of all repeats. This caps the number sent to tasks.
MAX_FREQUENT = 2**17

# Words are counted in hash buckets. Buckets with under 1 / MAX_COMMON_WORDS of all words are treated as equally rare.
MAX_COMMON_WORDS = 2**16
_WORD_BUCKETS = 2**18

# Ranks are 16-bit integers, which NumPy sorts in linear time. Frequent shingles use the upper half of the range.
_RANKS_PER_HALF = 2**15
_RANKS_PER_DOUBLING = 4

_SKETCH_SCHEMA = "size long, bitmap binary, rare_prefix array<long>, hubs array<long>"

# Start and end offsets of each text in a slice's flattened word array.
Spans = list[tuple[int, int]]


class CorpusFrequencies(NamedTuple):
    """Shingle and word frequency statistics for a corpus.

    ``shingles`` holds each frequent shingle's ``token``, ``repeats`` and ``hub`` (the hash of a representative text).
    ``word_ranks`` holds a rank for each word bucket, which grows with the logarithm of the bucket's count.
    """

    shingles: pa.Table
    word_ranks: np.ndarray


@dataclass(frozen=True)
class Shingler:
    """Converts texts to sets of 64-bit hashes of ``width`` consecutive words. A shorter text is a single shingle."""

    width: int

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted distinct shingles of each text."""
        return self._sets_of(*_hash_words(texts))

    def packed_set(self, text: Column) -> Column:
        """Return the text's shingle set as a binary column of packed integers."""

        def pack_sets(texts: pa.Array) -> pa.Array:
            return pa.array(
                [tokens.tobytes() for tokens in self.sets(texts)], pa.binary()
            )

        return make_text_udf(pack_sets, "binary")(text)

    def frequent(self, df: DataFrame, scratch: ScratchSpace) -> CorpusFrequencies:
        """Find the frequent shingles and words of ``text`` in one scan. Rows with a null hub hold word counts."""

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            word_counts = np.zeros(_WORD_BUCKETS, np.int64)
            for batch in iter_text_slices(batches):
                hashes, spans = _hash_words(batch["text"])
                word_counts += np.bincount(
                    _bucket_indices(hashes), minlength=_WORD_BUCKETS
                )
                sets = self._sets_of(hashes, spans)
                tokens = np.concatenate(sets)
                sorted_tokens = np.sort(tokens)
                postings = pa.table(
                    {
                        "token": tokens,
                        "hub": np.repeat(batch["hub"].to_numpy(), list(map(len, sets))),
                    }
                )
                repeated = postings.filter(
                    pc.is_in(
                        tokens,
                        pa.array(
                            sorted_tokens[1:][sorted_tokens[1:] == sorted_tokens[:-1]]
                        ),
                    )
                )
                shingle_counts = repeated.group_by(
                    "token", use_threads=False
                ).aggregate([("hub", "count"), ("hub", "min")])
                yield from shingle_counts.select(
                    ["token", "hub_count", "hub_min"]
                ).to_batches()
            common_buckets = np.flatnonzero(
                word_counts * MAX_COMMON_WORDS > word_counts.sum()
            )
            null_hubs = pa.nulls(len(common_buckets), pa.int64())
            yield pa.record_batch(
                {
                    "token": common_buckets,
                    "hub_count": word_counts[common_buckets],
                    "hub_min": null_hubs,
                }
            )

        texts = df.select("text", xxhash64("text").alias("hub"))
        partial_counts = texts.mapInArrow(
            compute_partial_counts, "token long, hub_count long, hub_min long"
        )
        by_token = partial_counts.groupBy("token", isnull("hub_min").alias("is_word"))
        total_counts = by_token.agg(
            F.sum("hub_count").alias("repeats"), F.min("hub_min").alias("hub")
        )
        counts = scratch.keep(total_counts, "repeats")
        shingles = counts.where("NOT is_word").drop("is_word")
        words = counts.where("is_word")
        is_frequent = (
            col("repeats") * MAX_FREQUENT >= shingles.agg(F.sum("repeats")).scalar()
        )
        return CorpusFrequencies(
            shingles.where(is_frequent).toArrow(),
            _rank_words(words.select("token", "repeats").toArrow()),
        )

    def sketch(
        self, text: Column, frequencies: CorpusFrequencies, percent: int
    ) -> Column:
        """Return a shingle set's ``size``, ``bitmap`` and prefix (rare tokens and the ``hubs`` of frequent tokens)."""
        frequent_tokens = frequencies.shingles["token"].combine_chunks()
        hubs = frequencies.shingles["hub"].to_numpy()
        _, repeat_ranks = np.unique(
            np.append(frequencies.shingles["repeats"].to_numpy(), 0),
            return_inverse=True,
        )
        frequent_ranks = _RANKS_PER_HALF + _clip_ranks(repeat_ranks)
        word_ranks = frequencies.word_ranks

        def compute_sketches(texts: pa.Array) -> pa.StructArray:
            sets, rare_ranks = zip(*self._ranked_sets(*_hash_words(texts), word_ranks))
            offsets = lengths_to_offsets(list(map(len, sets)))
            all_frequent_idx = (
                pc.index_in(np.concatenate(sets), frequent_tokens)
                .fill_null(-1)
                .to_numpy()
            )
            rare_prefixes, prefix_hubs = [], []
            for tokens, ranks, frequent_idx in zip(
                sets, rare_ranks, np.split(all_frequent_idx, offsets[1:-1])
            ):
                prefix_length = len(tokens) * (100 - percent) // 100 + 1
                prefix = np.argsort(
                    np.where(frequent_idx < 0, ranks, frequent_ranks[frequent_idx]),
                    kind="stable",
                )[:prefix_length]
                is_rare = frequent_idx[prefix] < 0
                rare_prefixes.append(tokens[prefix[is_rare]])
                prefix_hubs.append(
                    list(set(hubs[frequent_idx[prefix[~is_rare]]].tolist()))
                )
            return to_struct_array(
                size=np.diff(offsets),
                bitmap=pa.array(map(hashed_bitmap, sets), pa.binary()),
                rare_prefix=to_list_array(
                    lengths_to_offsets(list(map(len, rare_prefixes))),
                    np.concatenate(rare_prefixes),
                ),
                hubs=pa.array(prefix_hubs, pa.list_(pa.int64())),
            )

        return make_text_udf(compute_sketches, _SKETCH_SCHEMA)(text)

    def _sets_of(self, hashes: np.ndarray, spans: Spans) -> list[np.ndarray]:
        return [
            sorted_tokens[find_run_offsets(sorted_tokens)[:-1]]
            for sorted_tokens in map(np.sort, self._shingles(hashes, spans))
        ]

    def _ranked_sets(
        self, hashes: np.ndarray, spans: Spans, word_ranks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sorted shingle set and the sum of word ranks for each shingle."""
        prefix_sums = lengths_to_offsets(word_ranks[_bucket_indices(hashes)])
        for shingles, (start, end) in zip(self._shingles(hashes, spans), spans):
            order = np.argsort(shingles)
            unique_idx = order[find_run_offsets(shingles[order])[:-1]]
            starts = start + unique_idx
            yield shingles[unique_idx], _clip_ranks(
                prefix_sums[np.minimum(starts + self.width, end)] - prefix_sums[starts]
            )

    def _shingles(self, hashes: np.ndarray, spans: Spans) -> Iterator[np.ndarray]:
        """Yield each text's shingles in order of occurrence."""
        shingles = mix64(rolling_hashes(hashes, self.width)).view(np.int64)
        for start, end in spans:
            if end - start < self.width:
                yield mix64(
                    rolling_hashes(hashes[start:end], max(end - start, 1))
                ).view(np.int64)
            else:
                yield shingles[start : end - self.width + 1]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, Spans]:
    words = TokenizedTexts(texts, LOWER_CASED)
    return words.hashes(), list(pairwise(words.bounds.tolist()))


def _bucket_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_WORD_BUCKETS - 1)


def _rank_words(counts: pa.Table) -> np.ndarray:
    frequencies = counts["repeats"].to_numpy()
    log_frequencies = np.log2(
        np.maximum(frequencies * (MAX_COMMON_WORDS / max(frequencies.sum(), 1)), 1)
    )
    ranks = np.zeros(_WORD_BUCKETS, np.uint8)
    ranks[counts["token"].to_numpy()] = _RANKS_PER_DOUBLING * log_frequencies
    return ranks


def _clip_ranks(ranks: np.ndarray) -> np.ndarray:
    return np.minimum(ranks, _RANKS_PER_HALF - 1).astype(np.uint16)
