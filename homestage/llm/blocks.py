"""Pack small records into binary blocks for shuffling, with one block per task and bucket.

The per-row shuffle overhead is larger than the records themselves. Blocks are byte-transposed (byte 0 of every record,
then byte 1, and so on), so shuffle compression can eliminate the high bytes of ids and positions.

Map tasks and buckets both scale with the input, so the block count grows quadratically until each holds one record.
Packing and unpacking are therefore vectorized across blocks, so a block costs no more than an ordinary row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homestage.llm.arrays import changes, counts_to_offsets
from homestage.llm.texts import Texts, make_batch_builder

BLOCK_SCHEMA = "bucket bigint, block binary"

# Number of records to transpose at a time, small enough to fit in the CPU cache.
_CACHED_RECORDS = 2048

T = TypeVar("T")


def records(record_dtype: np.dtype, count: int, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of ``count`` records from ``fields``, zero-filling any other fields."""
    result = np.zeros(count, record_dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def batch_parts(
    parts: Iterable[T], count: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Group consecutive parts into batches of at least ``count`` records. The last batch may be smaller."""
    batch, batch_size = [], 0
    for part in parts:
        batch.append(part)
        batch_size += size_fn(part)
        if batch_size >= count:
            yield batch
            batch, batch_size = [], 0
    if batch_size:
        yield batch


def concat_records(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays of the same dtype, copying raw bytes rather than individual fields."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def group_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct bucket ids, the row indices sorted by bucket, and the row count per bucket."""
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    group_starts = np.flatnonzero(changes(bucket_ids[order]))
    return (
        bucket_ids[order[group_starts]].astype(np.int64),
        order,
        np.diff(group_starts, append=len(order)),
    )


def _transpose_bytes(data: bytes | np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Reorder byte segments from row-major to column-major order, given the matrix of their ``sizes``."""
    segments = _to_binary_array(data, sizes.ravel()).take(
        np.arange(sizes.size).reshape(sizes.shape).T.ravel()
    )
    return np.frombuffer(segments.buffers()[2] or b"", np.uint8, len(data))


def _to_binary_array(data: bytes | np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(sizes),
        [None, *map(pa.py_buffer, (counts_to_offsets(sizes), data))],
    )


def pack_blocks(rows: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize records into byte-transposed blocks, with ``counts[i]`` consecutive records in block ``i``."""
    byte_planes = np.empty((rows.itemsize, len(rows)), np.uint8)
    for start in range(0, len(rows), _CACHED_RECORDS):
        chunk = slice(start, start + _CACHED_RECORDS)
        byte_planes[:, chunk] = rows[chunk].view(np.uint8).reshape(-1, rows.itemsize).T
    return _to_binary_array(
        _transpose_bytes(byte_planes.ravel(), np.tile(counts, (rows.itemsize, 1))),
        counts * rows.itemsize,
    )


def unpack_blocks(
    blocks: pa.Array | pa.ChunkedArray, record_dtype: np.dtype
) -> np.ndarray:
    """Deserialize blocks into one structured array, preserving record order."""
    packed = Texts.of(
        blocks.combine_chunks() if isinstance(blocks, pa.ChunkedArray) else blocks
    )
    counts = np.diff(packed.offsets) // record_dtype.itemsize
    byte_planes = _transpose_bytes(
        packed.data, np.tile(counts, (record_dtype.itemsize, 1)).T
    )
    return byte_planes.reshape(record_dtype.itemsize, -1).T.flatten().view(record_dtype)


def hash_partition(rows: np.ndarray, hashes: np.ndarray, num_buckets: int) -> Sequence:
    """Hash-partition records into buckets and return the packed blocks as ``BLOCK_SCHEMA`` columns."""
    bucket_ids, order, counts = group_by_bucket(hashes % np.uint64(num_buckets))
    return bucket_ids, pack_blocks(rows.take(order), counts)


def map_buckets(
    blocks: DataFrame, function: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Group blocks by bucket and apply ``function`` to each group. It must return the columns of ``schema``."""
    build_batch = make_batch_builder(schema)
    return blocks.groupBy("bucket").applyInArrow(
        lambda table: pa.table(build_batch(function(table))), schema
    )
