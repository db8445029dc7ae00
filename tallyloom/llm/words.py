"""Vectorized tokenization and n-gram hashing for batches of texts, avoiding a Python object per token."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from tallyloom.llm.batches import to_binary_array, lengths_to_offsets, expand_ranges

_SPACE = ord(" ")

# Matches the seed of Spark's xxhash64, so token hashes can be reproduced in SQL.
_HASH_SEED = 42


def _build_translation_table(separators: str, *, lower_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps every separator to a space."""
    byte_values = bytes(range(256)).lower() if lower_case else bytes(range(256))
    return bytes(_SPACE if chr(byte) in separators else byte for byte in byte_values)


# Tokenization modes. Only A to Z are ever lower-cased, and non-ASCII characters are never separators.
CASE_PRESERVED = _build_translation_table(string.whitespace, lower_case=False)
LOWER_CASED = _build_translation_table(string.whitespace, lower_case=True)
LETTERS_AND_DIGITS = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum()), lower_case=True
)


class TokenizedTexts:
    """The word tokens of a batch of UTF-8 texts, indexed consecutively across the batch.

    Text ``n`` spans tokens ``bounds[n]`` to ``bounds[n + 1]`` (exclusive). Token ``w`` is ``vocabulary[codes[w]]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        raw_texts = texts.to_pylist()
        data = np.frombuffer(
            b" ".join([b"", *raw_texts, b""]).translate(translation_table), np.uint8
        )
        in_token = data != _SPACE
        self._data = data
        self._edges = np.append(
            np.flatnonzero(in_token[1:] != in_token[:-1]) + 1, len(data)
        )
        self._text_starts = (
            lengths_to_offsets([len(text) + 1 for text in raw_texts]) + 1
        )
        self.bounds = np.searchsorted(self._edges, self._text_starts) // 2

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        tokens_and_separators = to_binary_array(self._edges, self._data)
        return tokens_and_separators.take(
            np.arange(0, len(tokens_and_separators), 2)
        ).dictionary_encode()

    @property
    def vocabulary(self) -> pa.Array:
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        return self._encoded.indices.to_numpy()

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def vocabulary_hashes(self) -> np.ndarray:
        tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.array(
            [xxhash.xxh64_intdigest(token, _HASH_SEED) for token in tokens], np.uint64
        )

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first token index of every n-gram of ``width`` tokens within a single text."""
        starts = self.bounds[:-1]
        return expand_ranges(starts, np.maximum(self.bounds[1:] - width + 1, starts))

    def byte_range(
        self, text_index: np.ndarray, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets, within each text, of tokens ``first`` to ``last`` inclusive."""
        text_start = self._text_starts[text_index]
        return (
            self._edges[2 * first] - text_start,
            self._edges[2 * last + 1] - text_start,
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` values by recursively combining the hashes of its two halves."""
    if width == 1:
        return hashes
    shift = width // 2
    half_hashes = rolling_hashes(hashes, width - shift)
    return mix64(half_hashes[:-shift] + width) + half_hashes[shift:]
