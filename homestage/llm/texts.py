"""Process text in size-bounded chunks, using NumPy to split and hash words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from homestage.llm.arrays import (
    changes,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BYTES = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# Small enough for the arrays derived from one chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Buffer this many chunks of sorted rows at a time, so that few chunks are undersized.
_MAX_BUFFERED_CHUNKS = 8

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Byte ranges of the words in a batch of texts. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        return parent_indices(self.counts)


@dataclass(frozen=True)
class Texts:
    """A batch of texts stored in a single UTF-8 buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def words(self, word_bytes: bytes = WORD_BYTES) -> Words:
        """Split each text into maximal runs of bytes that the lookup table ``word_bytes`` maps to 1."""
        in_word = np.frombuffer(self.data.translate(word_bytes), bool)
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        return Words(
            starts,
            np.flatnonzero(in_word & ~mid_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def octets(self) -> np.ndarray:
        """Return the eight bytes starting at each position as a little-endian integer."""
        return np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)

    def hashes(self, words: Words) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word."""
        blocks = self.octets()
        lengths = words.ends - words.starts
        hashes = mix64(
            blocks[words.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail = (
            blocks[words.starts[word_idx] + offsets]
            & _BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] += segment_sums(
            mix64(tail + mix64(offsets)), counts_to_offsets(tail_counts), np.uint64
        )
        return mix64(hashes)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        data = self.data
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows to about ``size`` bytes or more, keeping rows with the same ``key`` in one batch."""
    buffered, added_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        added_bytes += batch.nbytes
        if added_bytes >= size:
            rows = pa.concat_batches(buffered)
            last_key_start = np.flatnonzero(changes(rows[key].to_numpy()))[-1]
            buffered = [rows.slice(last_key_start)]
            added_bytes = 0
            if last_key_start:
                yield rows.slice(0, last_key_start)
    if buffered:
        yield pa.concat_batches(buffered)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    size: int = CHUNK_BYTES,
    together: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of about ``size`` bytes of ``text``. Adjacent rows with the same ``together`` key share a chunk."""
    batches = (batch for batch in batches if batch.num_rows)
    for batch in (
        _rebatch_by_key(batches, together, _MAX_BUFFERED_CHUNKS * size)
        if together
        else batches
    ):
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )
        split_points = (
            np.flatnonzero(changes(batch[together].to_numpy()))
            if together
            else np.arange(batch.num_rows)
        )
        boundaries = [
            *split_points[changes(byte_offsets[split_points] // size)],
            batch.num_rows,
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def make_batch_builder(schema: str) -> Callable[[Sequence], pa.RecordBatch]:
    """Return a function that builds a record batch with ``schema`` from columns given as arrays or lists."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Sequence) -> pa.RecordBatch:
        arrays = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: int = CHUNK_BYTES,
    together: str | None = None,
) -> DataFrame:
    """Apply ``function``, which returns the columns of ``schema``, to each chunk of ``rows`` (see ``iter_chunks``)."""
    build_batch = make_batch_builder(schema)
    return rows.mapInArrow(
        lambda batches: (
            build_batch(function(c)) for c in iter_chunks(batches, size, together)
        ),
        schema,
    )
