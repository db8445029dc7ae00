"""SentencePiece text normalisation, with an offset mapping from each output byte to the original text."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# SentencePiece's whitespace marker. It is also treated as a space in input text.
SPACE_MARK = "▁".encode()

_SPACE = ord(" ")


class CharacterMap:
    """A model's precompiled rules: a double-array trie over UTF-8 whose leaves point to replacement strings."""

    def __init__(self, precompiled_charsmap: bytes):
        trie_end = 4 + int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(precompiled_charsmap[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._ends_rule = (units & 0x100) > 0
        self._values = units & 0x7FFFFFFF
        self._replacements = precompiled_charsmap[trie_end:]

    def longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map each start offset where a rule matches to the end offset and replacement of its longest match.

        The trie traversal is vectorised over all start offsets, advancing one byte per step.
        """
        if not len(self._labels):
            return {}
        rules = {}
        nodes = np.full(len(starts), self._offsets[0])
        ends = starts
        while len(starts):
            next_bytes = data[ends]
            has_transition = self._labels[nodes ^ next_bytes] == next_bytes
            starts = starts[has_transition]
            ends = ends[has_transition] + 1
            children = (nodes ^ next_bytes)[has_transition]
            nodes = children ^ self._offsets[children]
            is_terminal = self._ends_rule[children]
            matches = (
                starts[is_terminal],
                ends[is_terminal],
                self._values[nodes[is_terminal]],
            )
            for start, end, value in np.column_stack(matches).tolist():
                rules[start] = (
                    end,
                    self._replacements[value : self._replacements.index(0, value)],
                )
            in_bounds = ends < len(data)
            starts = starts[in_bounds]
            ends = ends[in_bounds]
            nodes = nodes[in_bounds]
        return rules


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's normalisation rules. ``verbatim`` holds its user-defined symbols, which no rule may rewrite."""

    character_map: CharacterMap
    verbatim: Sequence[bytes]
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def normalize(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Normalise valid UTF-8 and return the bytes with their offsets into ``text``, plus a final end offset.

        All bytes produced by one character or one rule match map to its start offset.
        """
        data, offsets = self._rewritten(text)
        if self.remove_extra_spaces:
            is_space = data == _SPACE
            data, offsets = _delete_positions(
                data, offsets, np.flatnonzero(is_space & np.append(True, is_space)[:-1])
            )
        if marker_starts := [
            match.start() for match in re.finditer(SPACE_MARK, data.tobytes())
        ]:
            data = data.copy()
            data[marker_starts] = _SPACE
            data, offsets = _delete_positions(
                data,
                offsets,
                np.add.outer(marker_starts, range(1, len(SPACE_MARK))).ravel(),
            )
        if self.add_dummy_prefix and text:
            data, offsets = np.concatenate((np.uint8([_SPACE]), data)), np.concatenate(
                (offsets[:1], offsets)
            )
        if self.remove_extra_spaces:
            length = len(data.tobytes().rstrip(b" "))
            data, offsets = data[:length], offsets[: length + 1]
        return data, offsets

    def _rewritten(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Scan the text from left to right, applying the longest matching rule at each position."""
        data = np.frombuffer(text, np.uint8)
        is_char_start = np.append(data & 0xC0 != 0x80, True)
        offsets = np.maximum.accumulate(
            np.arange(len(text) + 1, dtype=np.int32) * is_char_start
        )
        rules = self.character_map.longest_rules(
            data, np.flatnonzero(is_char_start[:-1])
        )
        if not rules:
            return data, offsets
        for symbol in sorted(self.verbatim, key=len):
            for match in re.finditer(b"(?=%b)" % re.escape(symbol), text):
                rules[match.start()] = match.start() + len(symbol), symbol

        text_parts, offset_parts, cursor = [], [], 0
        for start, (end, replacement) in sorted(rules.items()):
            if start >= cursor:
                text_parts += text[cursor:start], replacement
                offset_parts += offsets[cursor:start], np.full(
                    len(replacement), start, np.int32
                )
                cursor = end
        return np.frombuffer(
            b"".join([*text_parts, text[cursor:]]), np.uint8
        ), np.concatenate([*offset_parts, offsets[cursor:]])


def _delete_positions(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.delete(data, positions), np.delete(offsets, positions)
