"""A run-length compressed Burrows-Wheeler transform (BWT) index, built and queried within a single task.

The suffix array is sampled only at the two ends of each run (Gagie, Navarro and Prezza, "Fully functional suffix
trees and optimal text searching in BWT-runs bounded space"). These samples suffice to compute matching statistics from
right to left, following Boucher et al., "PHONI: streamed matching statistics with multi-genome references".
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from homestage.llm.arrays import (
    changes,
    repeated_run_mask,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from homestage.llm.texts import Texts

# Each byte is encoded as its value plus one, reserving 0 as the text terminator.
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 63 // _SYMBOL_BITS
# Patterns are split into lanes of this many positions so that each step is vectorized across all lanes.
_LANE = 256


def _symbols(texts: Texts) -> np.ndarray:
    return np.frombuffer(texts.data, np.uint8).astype(np.uint16) + 1


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size, prefix_len = len(symbols), _SYMBOLS_PER_KEY
    padded = np.pad(symbols, (0, prefix_len))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_len):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    order = np.arange(size)
    slots = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    while len(slots):
        by_key = np.argsort(keys)
        suffixes = order[slots] = order[slots][by_key]
        is_bucket_start = changes(keys[by_key])
        ranks[suffixes] = np.maximum.accumulate(np.where(is_bucket_start, slots + 1, 0))
        is_tied = repeated_run_mask(is_bucket_start)
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        ends = suffixes + prefix_len
        # If two tied suffixes are both exhausted, the shorter one sorts first.
        keys = ranks[suffixes] * (4 * size + 8) + np.where(
            ends < size, ranks[np.minimum(ends, size)], size - ends
        )
        prefix_len *= 2
    return order


class RunLengthIndex:
    """An index of texts with integer group ids. A pattern matches only the texts in its own group.

    Each group has its own copy of the alphabet, so all groups share one set of arrays. Runs are sorted by symbol, so a
    single binary search both answers a rank query and finds the nearest runs.
    """

    def __init__(self, texts: Texts, group_ids: np.ndarray):
        self.text = np.insert(_symbols(texts), texts.offsets[1:], 0)
        symbol_groups = np.repeat(
            group_ids.astype(np.min_scalar_type(group_ids.max())),
            np.diff(texts.offsets) + 1,
        )
        order = suffix_array(self.text)
        order = order[np.argsort(symbol_groups[order], kind="stable")]
        bwt = (
            symbol_groups[order].astype(np.int64) << _SYMBOL_BITS | self.text[order - 1]
        )

        run_starts = np.flatnonzero(changes(bwt))
        lengths = np.diff(run_starts, append=len(order))
        keys = bwt[run_starts] * len(order) + run_starts
        by_symbol = np.argsort(keys)
        run_starts = run_starts[by_symbol]
        self.keys = keys[by_symbol]
        self.lengths = lengths[by_symbol]
        self.next_rows = counts_to_offsets(self.lengths)
        self.first_samples = order[run_starts]
        self.last_samples = order[run_starts + self.lengths - 1]

    @property
    def runs(self) -> int:
        return len(self.keys)

    def matching_statistics(
        self, patterns: Texts, group_ids: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest indexed match starting at each pattern byte, capped at ``max_length``."""
        symbols = _symbols(patterns)
        lane_counts = -(-np.diff(patterns.offsets) // _LANE)
        pattern_ids = parent_indices(lane_counts)
        starts = patterns.offsets[pattern_ids] + _LANE * concat_ranges(0, lane_counts)
        ends = np.minimum(
            starts + _LANE + max_length - 1, patterns.offsets[pattern_ids + 1]
        )
        longest_first = np.argsort(starts - ends, kind="stable")
        sizes = (ends - starts)[longest_first]
        ends = ends[longest_first]
        group_bits = (
            group_ids[pattern_ids[longest_first]].astype(np.int64) << _SYMBOL_BITS
        )

        windows = sliding_window_view(np.pad(self.text, (0, max_length)), max_length)
        match_lengths = np.zeros(len(symbols), np.int32)
        state = np.zeros((3, len(ends)), np.int64)
        for step in range(1, sizes.max(initial=0) + 1):
            n_active = np.count_nonzero(sizes >= step)
            positions = ends[:n_active] - step
            state = self._extend(
                group_bits[:n_active] | symbols[positions],
                *(arr[:n_active] for arr in state),
                windows,
            )
            match_lengths[positions] = np.maximum(match_lengths[positions], state[2])
        return match_lengths

    def _extend(
        self,
        symbols: np.ndarray,
        rows: np.ndarray,
        pointers: np.ndarray,
        lengths: np.ndarray,
        windows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend each match left by one symbol, given its BWT row, its start pointer into the text and its length.

        On a mismatch, the longest match preceded by the symbol is at the end of that symbol's previous run or the
        start of its next run, both of which are sampled. An empty match restarts from one of these samples.
        """
        keys = symbols * len(self.text) + rows
        runs = np.searchsorted(self.keys, keys, side="right") - 1
        offsets_in_run = keys - self.keys[runs]
        rows = self.next_rows[runs] + offsets_in_run
        misses = np.flatnonzero(
            (offsets_in_run >= self.lengths[runs]) | (runs < 0) | (lengths == 0)
        )
        match_windows = windows[pointers[misses]]
        targets = symbols[misses]
        max_lcp = lengths[misses]

        def compute_lcp(run: np.ndarray, samples: np.ndarray) -> np.ndarray:
            differs = windows[samples[run]] != match_windows
            differs[:, -1] = True
            return np.where(
                self.keys[run] // len(self.text) == targets,
                np.minimum(differs.argmax(1), max_lcp),
                -1,
            )

        prev_runs = runs[misses]
        next_runs = (runs[misses] + 1) % self.runs
        prev_lcp = compute_lcp(prev_runs, self.last_samples)
        next_lcp = compute_lcp(next_runs, self.first_samples)
        use_prev = prev_lcp >= next_lcp
        rows[misses] = np.where(
            use_prev,
            self.next_rows[prev_runs % self.runs + 1] - 1,
            self.next_rows[next_runs],
        )
        pointers[misses] = np.where(
            use_prev, self.last_samples[prev_runs], self.first_samples[next_runs]
        )
        lengths[misses] = np.maximum(prev_lcp, next_lcp)
        return rows, pointers - 1, np.minimum(lengths + 1, windows.shape[1])
