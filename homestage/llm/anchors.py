"""Find candidate duplicate spans in a corpus, so that only those spans need to be indexed.

A window's anchor is the n-gram inside it with the minimum hash (Schleimer, Wilkerson and Aiken, "Winnowing").
Identical windows have identical anchors, and adjacent windows usually share one. As a result, few anchors are
shuffled, and a window whose anchor occurs once cannot be a duplicate. Hash collisions only add false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from homestage.llm.arrays import (
    changes,
    find,
    repeated_run_mask,
    mix64,
    parent_indices,
    sliding_reduce,
    window_starts,
)
from homestage.llm.blocks import (
    BLOCK_SCHEMA,
    concat_records,
    hash_partition,
    batch_parts,
    map_buckets,
    records,
    unpack_blocks,
)
from homestage.llm.corpus import shuffle_partitions
from homestage.llm.texts import Texts, make_batch_builder, iter_chunks, to_list_array

MAX_DOCS_PER_SALT = 256
_COMMON_ANCHOR_THRESHOLD = 16
_ANCHORS_PER_BUCKET = 500_000
_CHUNK_BYTES = 1 << 17
# Byte n-grams are ranked by a multiplicative hash short enough to pack into 32 bits along with a chunk offset.
_RANK_BITS = 14
_RANK_MULTIPLIER = 0x9E3779B1

# A run is ``windows`` consecutive windows with the same key, from ``start`` in the piece at document offset ``base``.
_RUN_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("base", "i4"),
        ("start", "i4"),
        ("windows", "i4"),
        ("crowded", "?"),
    ]
)
_SEGMENT_SCHEMA = """
    doc_id bigint, base int, stretches array<struct<start int, windows int, family bigint, crowded boolean>>
"""


@dataclass(frozen=True)
class AnchorConfig:
    """Winnowing parameters: the ``window`` size and the anchor n-gram size ``gram``, in words or bytes.

    Word windows can match within a document; byte windows match only across documents.
    """

    window: int
    gram: int
    by_words: bool
    seed: int = 0

    def expected_anchors(self, text_bytes: int) -> int:
        return (
            2
            * text_bytes
            // (5 if self.by_words else 1)
            // (self.window - self.gram + 2)
        )

    def runs(self, chunk: pa.RecordBatch) -> np.ndarray:
        """Group all windows in the chunk into runs keyed by anchor."""
        texts = Texts.of(chunk["text"])
        anchors, rows, starts, window_counts = (
            self._word_runs(texts) if self.by_words else self._byte_runs(texts)
        )
        return records(
            _RUN_DTYPE,
            len(rows),
            key=anchors,
            doc_id=chunk["doc_id"].to_numpy()[rows],
            base=chunk["base"].to_numpy()[rows],
            start=starts,
            windows=window_counts,
        )

    def _word_runs(self, texts: Texts) -> tuple[np.ndarray, ...]:
        words = texts.words()
        ngram_hashes = sliding_reduce(
            texts.hashes(words) + np.uint64(self.seed), self.gram
        )
        starts, counts = window_starts(words.offsets, self.window)
        anchors = sliding_reduce(ngram_hashes, self.window - self.gram + 1, np.minimum)[
            starts
        ]
        rows = parent_indices(counts)
        # The anchor never changes in periodic text, so start a new run whenever it recurs to count each occurrence.
        run_starts = np.flatnonzero(
            changes(anchors, rows)
            | (ngram_hashes[starts + self.window - self.gram] == anchors)
        )
        rows = rows[run_starts]
        return (
            mix64(anchors[run_starts]),
            rows,
            starts[run_starts] - words.offsets[rows],
            np.diff(run_starts, append=len(starts)),
        )

    def _byte_runs(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Rank n-grams by their first four bytes (leftmost on ties) and fully hash only the selected anchors."""
        size, offsets = len(texts.data), texts.offsets
        position_bits = max(size.bit_length(), 32 - _RANK_BITS)
        dtype = np.uint32 if position_bits + _RANK_BITS == 32 else np.uint64
        multiplier = np.uint32((_RANK_MULTIPLIER << 8 * max(0, 4 - self.gram)) % 2**32)
        ranks = (
            np.ndarray(size, "<u4", texts.data + bytes(4), strides=1) * multiplier
            >> 32 - _RANK_BITS
        )
        ranks = ranks.astype(dtype, copy=False) << position_bits | np.arange(
            size, dtype=dtype
        )
        min_ranks = sliding_reduce(ranks, self.window - self.gram + 1, np.minimum)

        ends = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[: len(min_ranks)] = changes(min_ranks)
        is_boundary[offsets] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        rows = parent_indices(np.diff(np.searchsorted(boundaries, offsets)))
        valid_indices = np.flatnonzero(boundaries[:-1] < ends[rows])
        rows = rows[valid_indices]
        starts = boundaries[valid_indices]
        window_counts = np.diff(boundaries)[valid_indices]

        octets = texts.octets()
        positions = (min_ranks[starts] & (1 << position_bits) - 1).astype(np.int64)
        anchors = mix64(
            (octets[positions] << 8 * max(0, 8 - self.gram)) + np.uint64(self.seed)
        )
        for byte_offset in range(8, self.gram, 8):
            anchors = mix64(
                anchors + octets[positions + min(byte_offset, self.gram - 8)]
            )
        run_starts = np.flatnonzero(changes(anchors, rows))
        return (
            anchors[run_starts],
            rows[run_starts],
            (starts - offsets[rows])[run_starts],
            np.add.reduceat(window_counts, run_starts),
        )


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]


def _salt_keys(runs: np.ndarray, salt_threshold: int, crowd: int) -> np.ndarray:
    """Sort runs by key and position, and salt each key's documents beyond ``salt_threshold`` in groups of ``crowd``."""
    runs = runs.take(
        np.lexsort((runs["base"] + runs["start"], runs["doc_id"], runs["key"]))
    )
    key_starts = _run_start_indices(changes(runs["key"]))
    doc_ranks = np.cumsum(changes(runs["key"], runs["doc_id"]))
    salt_groups = (doc_ranks - doc_ranks[key_starts] - salt_threshold) // crowd + 1
    runs["crowded"] = np.isin(
        key_starts, key_starts[runs["crowded"] | (salt_groups > 0)]
    )
    first_doc_ids = runs["doc_id"][_run_start_indices(changes(key_starts, salt_groups))]
    runs["key"] = np.where(
        salt_groups > 0, mix64(runs["key"] + mix64(first_doc_ids)), runs["key"]
    )
    return runs


def _salt_hot_anchors(runs: np.ndarray, salt_threshold: int, crowd: int) -> np.ndarray:
    keys = np.sort(runs["key"])
    hot_rows, _ = find(
        np.unique(
            keys[salt_threshold:][keys[salt_threshold:] == keys[:-salt_threshold]]
        ),
        runs["key"],
    )
    runs[hot_rows] = _salt_keys(runs[hot_rows], salt_threshold, crowd)
    return runs


def _candidate_duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Flag keys that share their high bits with another. Row indices are packed into the low bits to avoid an argsort."""
    index_bits = len(keys).bit_length()
    sorted_keys = np.sort(
        keys >> index_bits << index_bits | np.arange(len(keys), dtype=np.uint64)
    )
    is_candidate = np.zeros(len(keys), bool)
    is_candidate[
        sorted_keys[repeated_run_mask(changes(sorted_keys >> index_bits))]
        & (1 << index_bits) - 1
    ] = True
    return is_candidate


def _find_shared_runs(
    runs: np.ndarray, anchoring: AnchorConfig, crowd: int
) -> np.ndarray:
    """Return the runs in a bucket whose anchor repeats. Byte runs are rekeyed by ``family``."""
    runs = runs.take(
        np.flatnonzero(_candidate_duplicate_mask(runs["key"]) | runs["crowded"])
    )
    if anchoring.by_words:
        return runs
    runs = _salt_keys(runs, crowd, crowd)
    key_starts = _run_start_indices(changes(runs["key"]))
    first_runs = runs.take(key_starts)
    # A family groups anchors that first occur in the same region of a document. Frequent anchors use smaller regions.
    region_size = np.where(
        np.bincount(key_starts)[key_starts] > _COMMON_ANCHOR_THRESHOLD,
        anchoring.window // 2 + 1,
        20 * anchoring.window,
    )
    region_start = (
        (first_runs["base"] + first_runs["start"]) // region_size * region_size
    )
    runs["key"] = mix64(
        mix64(mix64(first_runs["doc_id"]) + region_start.astype(np.uint64))
        + mix64(2 * region_size + runs["crowded"])
    )
    return runs[
        runs["crowded"]
        | np.isin(key_starts, key_starts[runs["doc_id"] != first_runs["doc_id"]])
    ]


def _merge_adjacent_runs(runs: np.ndarray, by_family: bool) -> Sequence:
    """Merge adjacent runs into spans and group them by document piece."""
    runs = runs.take(np.lexsort((runs["start"], runs["base"], runs["doc_id"])))
    ends = runs["start"] + runs["windows"]
    is_boundary = changes(runs["doc_id"], runs["base"]) | (
        runs["start"] > np.roll(ends, 1)
    )
    span_starts = np.flatnonzero(
        is_boundary | changes(runs["key"]) if by_family else is_boundary
    )
    first_runs = runs.take(span_starts)
    fields = {
        "start": first_runs["start"].copy(),
        "windows": np.maximum.reduceat(ends, span_starts) - first_runs["start"],
        "family": first_runs["key"].astype(np.int64),
        "crowded": first_runs["crowded"].copy(),
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    piece_starts = np.flatnonzero(changes(first_runs["doc_id"], first_runs["base"]))
    return (
        first_runs["doc_id"][piece_starts],
        first_runs["base"][piece_starts],
        to_list_array(spans, np.append(piece_starts, len(first_runs))),
    )


def shared_stretches(
    pieces: DataFrame,
    text_bytes: int,
    anchoring: AnchorConfig,
    crowd: int = MAX_DOCS_PER_SALT,
) -> DataFrame:
    """Find candidate duplicate spans (``stretches``) in each piece of ``text``, keyed by ``doc_id`` and ``base``.

    A span covers ``windows`` consecutive windows beginning at ``start``. Byte spans also have a grouping key,
    ``family``, derived from where their anchors first occur: all copies of a window belong to the same family. The
    exception is a hot anchor shared by more than ``crowd`` documents. To avoid skew, those documents are split across
    several families, all flagged as ``crowded``.
    """
    num_buckets = max(
        shuffle_partitions(pieces.sparkSession),
        anchoring.expected_anchors(text_bytes) // _ANCHORS_PER_BUCKET,
    )
    # Each bucket receives data from roughly num_buckets map tasks, and a single hot anchor must not fill it.
    salt_threshold = max(2, min(crowd, _ANCHORS_PER_BUCKET // num_buckets))
    build_batch = make_batch_builder(BLOCK_SCHEMA)

    def partition_by_anchor(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffered_runs in batch_parts(
            map(anchoring.runs, iter_chunks(batches, _CHUNK_BYTES)), _ANCHORS_PER_BUCKET
        ):
            runs = _salt_hot_anchors(
                concat_records(buffered_runs), salt_threshold, crowd
            )
            yield build_batch(hash_partition(runs, runs["key"], num_buckets))

    def partition_by_document(table: pa.Table) -> Sequence:
        runs = _find_shared_runs(
            unpack_blocks(table["block"], _RUN_DTYPE), anchoring, crowd
        )
        return hash_partition(runs, mix64(runs["doc_id"]), num_buckets)

    def merge_runs(table: pa.Table) -> Sequence:
        return _merge_adjacent_runs(
            unpack_blocks(table["block"], _RUN_DTYPE), by_family=not anchoring.by_words
        )

    shared_runs = map_buckets(
        pieces.mapInArrow(partition_by_anchor, BLOCK_SCHEMA),
        partition_by_document,
        BLOCK_SCHEMA,
    )
    return map_buckets(shared_runs, merge_runs, _SEGMENT_SCHEMA)
