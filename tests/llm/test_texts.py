"""Tests for word splitting, hashing, sliding windows and text chunking."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from homestage.llm.arrays import sliding_reduce
from homestage.llm.texts import Texts, iter_chunks
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("ab \n\t\x00é ", max_size=40), min_size=1, max_size=8
)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_and_hashes_them_consistently_without_collisions(input_texts):
    texts = Texts.of(pa.array(["skipped", *input_texts], pa.string()).slice(1))
    words = texts.words()
    actual = texts.cut(words.starts, words.ends)
    hashes = texts.hashes(words)
    assert [word.decode() for word in actual] == [
        word for text in input_texts for word in words_of(text)
    ]
    assert words.counts.tolist() == [len(words_of(text)) for text in input_texts]
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_reduce_aggregates_each_window(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_reduce(np.array(values), width, np.minimum).tolist() == expected


def test_chunking_preserves_rows_and_does_not_split_groups():
    table = pa.table(
        {
            "key": [n // 7 for n in range(100)],
            "text": ["abc" * (n % 5) or None for n in range(100)],
        }
    )
    chunks = list(iter_chunks(table.to_batches(3), size=20, together="key"))
    assert pa.Table.from_batches(chunks) == table
    assert sum(len(chunk["key"].unique()) for chunk in chunks) == 15 and len(chunks) > 5
