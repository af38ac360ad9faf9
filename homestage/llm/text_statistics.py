"""Per-text word, line and character class counts used by the quality operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homestage.llm.arrays import (
    chain,
    mix64,
    counts_to_offsets,
    parent_indices,
    sliding_reduce,
    segment_sums,
    window_starts,
)
from homestage.llm.texts import Texts, Words, map_chunks

REPEAT_WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
# The byte values included in each count. Each code point is counted by its leading UTF-8 byte.
_BYTE_CLASSES = {
    "word_chars": bytes(
        b for b in range(256) if b not in b" \t\n\v\f\r" and not 0x80 <= b < 0xC0
    ),
    "n_symbols": _SYMBOLS,
    "n_punctuation": string.punctuation.encode().translate(None, _SYMBOLS),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}
_BYTE_CLASS_TABLES = [
    bytes(byte in byte_class for byte in range(256))
    for byte_class in _BYTE_CLASSES.values()
]
_LINE_BYTES = bytes(byte != ord("\n") for byte in range(256))

COUNT_COLUMNS = (
    "n_words",
    *_BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_echo_words",
    "n_repeat_words",
)


def _factorize_hashes(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Assign integer codes in order of first occurrence. Equal hashes share a code only within the same text."""
    salts = np.repeat(mix64(np.arange(len(counts))), counts)
    return pa.array(chain(hashes, salts)).dictionary_encode().indices.to_numpy()


def _count_distinct(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    is_new = np.diff(
        np.maximum.accumulate(_factorize_hashes(hashes, counts)), prepend=-1
    )
    return segment_sums(is_new, counts_to_offsets(counts))


def _lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = texts.words(_LINE_BYTES)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    counts = segment_sums(has_words, lines.offsets)
    return counts, counts - _count_distinct(texts.hashes(lines)[has_words], counts)


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    starts, counts = window_starts(offsets, REPEAT_WINDOW)
    codes = _factorize_hashes(sliding_reduce(hashes, REPEAT_WINDOW)[starts], counts)
    is_repeated = np.zeros(len(hashes) + REPEAT_WINDOW - 1, bool)
    is_repeated[starts[np.bincount(codes)[codes] > 1] + REPEAT_WINDOW - 1] = True
    return segment_sums(
        sliding_reduce(is_repeated, REPEAT_WINDOW, np.logical_or), offsets
    )


def compute_text_counts(column: pa.Array) -> list[np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text in the column."""
    texts = Texts.of(column)
    words = texts.words()
    hashes = texts.hashes(words)
    rows = parent_indices(words.counts)
    char_counts = [
        segment_sums(
            np.frombuffer(texts.data.translate(t), np.uint8), texts.offsets, np.uint32
        )
        for t in _BYTE_CLASS_TABLES
    ]
    adjacent_dups = np.bincount(
        rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])],
        minlength=len(column),
    )
    repeats = _count_repeated_words(hashes, words.offsets)
    return [
        words.counts,
        *char_counts,
        *_lines(texts, words),
        _count_distinct(hashes, words.counts),
        adjacent_dups,
        repeats,
    ]


def text_statistics(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the ``COUNT_COLUMNS``, which are all 0 for null or empty text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_echo_words`` counts words equal to the previous word, and ``n_repeat_words`` counts words covered by an
    eight-word window that occurs more than once in the text.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    names = [field.name for field in passthrough_fields]

    def count_chunk(chunk: pa.RecordBatch) -> Sequence:
        return [*(chunk[name] for name in names), *compute_text_counts(chunk["text"])]

    column_defs = [
        f"{field.name} {field.dataType.simpleString()}" for field in passthrough_fields
    ]
    return map_chunks(
        df,
        count_chunk,
        ", ".join([*column_defs, *(f"{name} bigint" for name in COUNT_COLUMNS)]),
    )
