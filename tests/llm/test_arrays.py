"""Tests that hash lookup by leading bits returns the same results as binary search."""

import numpy as np
import pytest

from homestage.llm.arrays import SortedHashIndex, find, mix64

SPARSE_VALUES = mix64(np.arange(1, 2000)).view(np.int64)
DENSE_VALUES = np.arange(-50, 50)
INT64_BOUNDS = np.array([np.iinfo(np.int64).min, np.iinfo(np.int64).max])


@pytest.mark.parametrize(
    "table",
    [
        SPARSE_VALUES[:0],
        SPARSE_VALUES[:1],
        SPARSE_VALUES[::2],
        DENSE_VALUES[::3],
        INT64_BOUNDS,
    ],
)
def test_sorted_hash_index_matches_binary_search(table):
    table = np.sort(table)
    keys = np.concatenate([SPARSE_VALUES, DENSE_VALUES, INT64_BOUNDS, SPARSE_VALUES])
    (key_indices, positions), (found_mask, expected_positions) = SortedHashIndex(
        table
    ).find(keys), find(table, keys)
    assert (key_indices.tolist(), positions.tolist()) == (
        np.flatnonzero(found_mask).tolist(),
        expected_positions.tolist(),
    )
