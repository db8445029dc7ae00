"""A word-level suffix array over one corpus shard, with vectorized multi-pattern search."""

from collections.abc import Iterator

import numpy as np

from tallyloom.llm.batches import expand_ranges, find_run_offsets

# Sentinel for pattern words missing from the shard's vocabulary. Also terminates each pattern.
NO_WORD = -1


class SuffixArray:
    """The suffixes of ``symbols``, sorted by at least their first ``depth`` symbols.

    Symbols must be non-negative, and each document must end in a unique terminator. Sorting uses prefix
    doubling, where each pass handles only the suffixes that are still tied (Larsson and Sadakane, 2007).
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        size = len(symbols)
        self.symbols = symbols
        self.order = np.arange(size)
        rank = np.empty(size, np.int64)
        tied = np.arange(size)
        keys, prefix_length = symbols, 1
        while len(tied):
            sort_order = np.argsort(keys)
            suffixes = self.order[tied] = self.order[tied][sort_order]
            run_offsets = find_run_offsets(keys[sort_order])
            run_lengths = np.diff(run_offsets)
            rank[suffixes] = np.repeat(tied[run_offsets[:-1]], run_lengths)
            if prefix_length >= depth:
                break
            still_tied = np.repeat(run_lengths > 1, run_lengths)
            tied = tied[still_tied]
            suffixes = suffixes[still_tied]
            keys = rank[suffixes] * size + rank[suffixes + prefix_length]
            prefix_length *= 2

    def maximal_matches(
        self, patterns: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return maximal exact matches as rows of (position in the shard, position in ``patterns``, length).

        ``patterns`` is the concatenation of all patterns, each terminated by ``NO_WORD``. A match starting at
        pattern position ``p`` must be at least ``min_lengths[p]`` symbols long.
        """
        matches = [np.empty((0, 3), np.int64)]
        for length, starts, low, high in self._ranges_by_length(patterns):
            is_candidate = (length >= min_lengths[starts]) & (low < high)
            if not is_candidate.any():
                continue
            range_indices, suffix_ranks = expand_ranges(
                low[is_candidate], high[is_candidate]
            )
            shard_pos = self.order[suffix_ranks]
            pattern_pos = starts[is_candidate][range_indices]
            is_left_maximal = self.symbols[shard_pos - 1] != patterns[pattern_pos - 1]
            matches.append(
                np.column_stack(
                    (shard_pos, pattern_pos, np.full_like(shard_pos, length))
                )[is_left_maximal]
            )
        return np.concatenate(matches)

    def _ranges_by_length(
        self, patterns: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Narrow each pattern suffix's range word by word, yielding subranges that match exactly ``length`` words."""
        starts = np.flatnonzero(patterns != NO_WORD)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while len(starts):
            next_symbols = patterns[starts + length]
            new_low = self._bisect(low, high, length, next_symbols)
            new_high = self._bisect(new_low, high, length, next_symbols + 1)
            yield length, starts, low, new_low
            yield length, starts, new_high, high
            has_match = new_low < new_high
            starts = starts[has_match]
            low = new_low[has_match]
            high = new_high[has_match]
            length += 1

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, offset: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose symbol at ``offset`` is at least the range's target."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + offset] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
