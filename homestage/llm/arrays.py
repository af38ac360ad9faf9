"""Index arithmetic and 64-bit hashing on NumPy arrays, for work inside tasks.

Many short sequences are held as one flat array with ``offsets``: sequence ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The multipliers of the SplitMix64 generator's output function.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from ``starts[i]`` on, for each ``i`` in turn."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its sequence."""
    return np.repeat(np.arange(len(counts)), counts)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """The sum of each sequence, 0 for an empty one."""
    filled = np.flatnonzero(np.diff(offsets))
    totals = np.zeros(len(offsets) - 1, dtype)
    totals[filled] = np.add.reduceat(values, offsets[filled], dtype=dtype)
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a run of rows that are equal in all the columns begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return begins


def repeated_run_mask(begins: np.ndarray) -> np.ndarray:
    """Which rows belong to a run of two or more, given where runs begin."""
    return ~(begins & np.roll(begins, -1))


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``keys`` a sorted table holds, and where it holds those."""
    places = np.searchsorted(table, keys)
    found = places < len(table)
    found[found] = table[places[found]] == keys[found]
    return found, places[found]


class SortedHashIndex:
    """``find`` for a sorted table of signed 64-bit hashes, where the leading bits of most keys tell their place."""

    def __init__(self, table: np.ndarray):
        bits = len(table).bit_length() + 2
        self.size = len(table)
        self.shift = 64 - bits
        self.middle = 1 << bits - 1
        self.table = np.append(table, np.iinfo(np.int64).max)
        self.starts = counts_to_offsets(
            np.bincount(self._slots(table), minlength=1 << bits)
        ).astype(np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self.shift) + self.middle

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the ``keys`` that the table holds, and where it holds those."""
        places = self.starts.take(self._slots(keys)).astype(np.intp)
        places += self.table.take(places) < keys
        further = np.flatnonzero(self.table.take(places) < keys)
        places[further] = np.searchsorted(self.table, keys[further])
        found = np.flatnonzero((self.table.take(places) == keys) & (places < self.size))
        return found, places[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers."""
    mixed = values.astype(np.uint64)
    for multiplier in _MULTIPLIERS:
        mixed ^= mixed >> np.uint64(30)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hash of two hashes in this order."""
    chained = first * np.uint64(_MULTIPLIERS[0])
    chained ^= chained >> np.uint64(32)
    chained += second
    return chained


def sliding_reduce(
    values: np.ndarray, width: int, combine: Callable = chain, covered: int = 1
) -> np.ndarray:
    """One value for every ``width`` consecutive elements, by default their hash, in ``log(width)`` passes.

    Each of the given values already stands for ``covered`` elements. ``combine`` may see overlapping halves.
    """
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``width`` consecutive elements of one sequence start, and how many such windows each sequence has."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts
