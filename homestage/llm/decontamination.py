"""Find documents that contain an exact or near-duplicate copy of a benchmark item.

Each document is scanned with sliding windows about as long as the items, and each window gets a word-level SimHash
fingerprint (Charikar, "Similarity estimation techniques from rounding algorithms"). Two fingerprints within Hamming
radius ``r`` differ by at most ``r // 4`` bits in at least one of their four blocks, so block lookups find all such
pairs (Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing"). Candidates are then
verified exactly.

Window sizes grow by about 25% per step, so only a few are needed however many distinct item lengths there are. An item
is indexed by all its windows of the largest size that fits, so a verbatim copy is always at distance 0.

Edits or truncation can push a fingerprint outside the radius, so item shingles are also looked up by hash. This finds
every passage that contains enough of an item.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)

from homestage.llm.arrays import (
    changes,
    counts_to_offsets,
    concat_ranges,
    sliding_reduce,
    window_starts,
)
from homestage.llm.corpus import (
    select_documents_with_id,
    read_documents,
    read_table,
    scratch_tables,
    exclude_by_ids,
)
from homestage.llm.running_totals import with_exclusive_running_totals
from homestage.llm.texts import Texts, make_batch_builder, iter_chunks
from homestage.operators.joins import union_all
from homestage.runtime import stored

_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
# A word's SimHash weight is its length, capped at this value, since longer words tend to be rarer.
_MAX_WEIGHT = 8
_MAX_WINDOW = 512
_TILE = 8192
_FILTER_MASK = (1 << 22) - 1
_LETTERS_AND_DIGITS = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_MATCH_SCHEMA = "doc_id bigint, item_id bigint, similarity double, start_word bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages against benchmark items.

    A passage no longer than an item matches if it contains at least ``min_similarity`` of the item's shingles, weighted
    by length. This includes every passage whose weighted Jaccard similarity meets the threshold, as well as partial
    quotes whose Jaccard similarity is lowered by surrounding words. Fingerprint lookup time grows with ``radius`` and
    the number of items. The benchmark is broadcast in parts of ``part_bytes``, with one corpus scan per part.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 11
    part_bytes: int = 500_000

    def shingles(self, words: list[bytes]) -> set[bytes]:
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))


def _weight(shingles: set[bytes]) -> int:
    return sum(map(len, shingles))


def weighted_jaccard(left: set[bytes], right: set[bytes]) -> float:
    return _weight(left & right) / _weight(left | right)


def window_size(num_words: int) -> int:
    size = 1
    while (next_size := size + max(1, size // 4)) <= min(num_words, _MAX_WINDOW):
        size = next_size
    return size


class Passages:
    """A batch of texts tokenized into lowercase words, with ASCII punctuation removed."""

    def __init__(self, column: pa.Array):
        self.texts = Texts.of(pc.utf8_lower(column))
        self.words = self.texts.words(_LETTERS_AND_DIGITS)
        self.rows, self.hashes = self.words.rows, self.texts.hashes(self.words)

    def between(self, start: int, end: int) -> list[bytes]:
        return self.texts.cut(self.words.starts[start:end], self.words.ends[start:end])

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every ``width``-word shingle in each text."""
        starts, _ = window_starts(self.words.offsets, width)
        return starts, sliding_reduce(self.hashes, width)[starts].view(np.int64)

    def fingerprints(
        self, sizes: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of (window size, start positions, SimHash fingerprints) for windows within a single text.

        Per-bit votes are accumulated as prefix sums, so each window total is the difference of two sums. Votes are
        offset to be non-negative and stored in 16 bits, so one 64-bit operation adds four of them.
        """
        signs = (
            2
            * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
                np.int16
            )
            - 1
        )
        vote_table = (
            (_MAX_WEIGHT + np.arange(_MAX_WEIGHT + 1)[:, None, None] * signs)
            .astype(np.uint16)
            .reshape(-1, 8)
        )
        weights = np.minimum(self.words.ends - self.words.starts, _MAX_WEIGHT).astype(
            np.uint16
        )
        vote_indices = (
            self.hashes.view(np.uint8).reshape(-1, 8) + 256 * weights[:, None]
        )
        for tile_start in range(0, len(vote_indices), _TILE):
            tile = slice(tile_start, tile_start + _TILE + max(sizes, default=1) - 1)
            rows = self.rows[tile]
            prefix_sums = np.zeros((len(rows) + 1, 16), np.uint64)
            np.cumsum(
                vote_table.take(vote_indices[tile], axis=0)
                .reshape(-1, 64)
                .view(np.uint64),
                axis=0,
                out=prefix_sums[1:],
            )
            for size in sizes:
                window_sums = (prefix_sums[size:] - prefix_sums[:-size])[:_TILE].view(
                    np.uint16
                )
                valid_starts = np.flatnonzero(
                    rows[: len(window_sums)] == rows[size - 1 :][: len(window_sums)]
                )
                yield size, tile_start + valid_starts, np.packbits(
                    window_sums > _MAX_WEIGHT * size
                ).view(np.uint64)[valid_starts]


class HammingIndex:
    """Multi-index hash table for Hamming radius search. Each block is indexed under all values close enough to match."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _BLOCKS
        ).astype(np.int32)
        keys = (self._keys(fingerprints)[:, :, None] ^ flip_masks).ravel()
        self.radius = radius
        self.fingerprints = fingerprints
        self.entries = (np.argsort(keys) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        self.counts = np.bincount(keys, minlength=_BLOCKS * _BLOCK_VALUES).astype(
            np.min_scalar_type(len(fingerprints))
        )
        self.offsets = counts_to_offsets(self.counts).astype(np.int32)

    @staticmethod
    def _keys(fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints.view(np.uint16).reshape(
            -1, _BLOCKS
        ) + _BLOCK_VALUES * np.arange(_BLOCKS, dtype=np.int32)

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored fingerprint indices of every pair within the radius. Pairs may be duplicated."""
        keys = self._keys(queries).ravel()
        counts = self.counts.take(keys)
        hits = np.flatnonzero(counts > 0)
        counts = counts[hits].astype(np.intp)
        query_indices = np.repeat(hits // _BLOCKS, counts)
        entries = self.entries[concat_ranges(self.offsets[keys[hits]], counts)]
        within_radius = (
            np.bitwise_count(queries[query_indices] ^ self.fingerprints[entries])
            <= self.radius
        )
        return query_indices[within_radius], entries[within_radius]


class ShingleIndex:
    """Inverted index to find passages that may contain a given weight of an item's shingles, with no false negatives."""

    def __init__(self, items: Passages, width: int):
        starts, hashes = items.shingle_hashes(width)
        order = np.argsort(hashes, kind="stable")
        order = order[changes(hashes[order], items.rows[starts[order]])]
        starts = starts[order]
        byte_offsets = counts_to_offsets(items.words.ends - items.words.starts + 1)
        self.width = width
        self.lengths = items.words.counts
        self.hashes = hashes[order]
        self.items = items.rows[starts]
        self.weights = byte_offsets[starts + width] - byte_offsets[starts] - 1
        self.filter = np.zeros(_FILTER_MASK + 1, bool)
        self.filter[hashes & _FILTER_MASK] = True

    def candidates(
        self, passages: Passages, min_weights: np.ndarray
    ) -> Iterable[tuple[int, int, int]]:
        """Return candidate (row, item, start) tuples.

        Every candidate starts at a shared shingle, since advancing a passage to its first one loses no overlap.
        """
        starts, hashes = passages.shingle_hashes(self.width)
        filter_hits = np.flatnonzero(self.filter[hashes & _FILTER_MASK])
        lower, upper = (
            np.searchsorted(self.hashes, hashes[filter_hits], side)
            for side in ("left", "right")
        )
        starts = np.repeat(starts[filter_hits], upper - lower)
        entries = concat_ranges(lower, upper - lower)
        order = np.argsort(self.items[entries], kind="stable")
        starts, entries = starts[order], entries[order]
        items = self.items[entries]
        cumulative_weights = counts_to_offsets(self.weights[entries])
        sort_keys = items * (len(passages.rows) + self.lengths.max(initial=0)) + starts
        window_ends = np.searchsorted(
            sort_keys, sort_keys + self.lengths[items] - self.width, "right"
        )
        is_candidate = (
            cumulative_weights[window_ends] - cumulative_weights[:-1]
            >= min_weights[items]
        )
        return zip(
            passages.rows[starts[is_candidate]].tolist(),
            items[is_candidate].tolist(),
            starts[is_candidate].tolist(),
        )


class BenchmarkIndex:
    """Search index for one benchmark part, combining a shingle index with one Hamming index per window size."""

    def __init__(self, items: pa.Table, config: MatchConfig):
        passages = Passages(items["text"].combine_chunks())
        offsets = passages.words.offsets
        self.matching = config
        self.ids = items["item_id"].to_pylist()
        self.lengths = passages.words.counts
        self.shingles = [
            config.shingles(passages.between(start, end))
            for start, end in zip(offsets, offsets[1:])
        ]
        self.weights = np.array(
            [_weight(shingles) for shingles in self.shingles], np.int64
        )
        self.shingle_index = ShingleIndex(passages, config.shingle_words)
        sizes = np.array([window_size(length) for length in self.lengths], np.int64)
        windows_by_size: dict[int, list] = {
            size: [] for size in np.unique(sizes[self.lengths > 0]).tolist()
        }
        for size, starts, fingerprints in passages.fingerprints(list(windows_by_size)):
            matches_size = sizes[passages.rows[starts]] == size
            windows_by_size[size].append(
                (starts[matches_size], fingerprints[matches_size])
            )
        self.tables = {}
        for size, batches in windows_by_size.items():
            starts, fingerprints = map(np.concatenate, zip(*batches))
            item_indices = passages.rows[starts]
            self.tables[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                starts - offsets[item_indices],
            )

    def _candidates(self, passages: Passages) -> set[tuple[int, int, int]]:
        """Return candidate (row, item, start) tuples, where start is the word position the item would begin at."""
        candidates = set(
            self.shingle_index.candidates(
                passages, np.floor(self.matching.min_similarity * self.weights)
            )
        )
        for size, starts, fingerprints in passages.fingerprints(list(self.tables)):
            index, items, window_offsets = self.tables[size]
            query_indices, entries = index.near(fingerprints)
            hits = starts[query_indices]
            candidates.update(
                zip(
                    passages.rows[hits].tolist(),
                    items[entries].tolist(),
                    (hits - window_offsets[entries]).tolist(),
                )
            )
        return candidates

    def matches(self, chunk: pa.RecordBatch) -> list[tuple]:
        """Return the most similar passage for each matching document and item, breaking ties by earliest start."""
        passages = Passages(chunk["text"])
        best_matches = {}
        for row, item, start in sorted(self._candidates(passages)):
            best_similarity, (doc_start, doc_end) = (
                best_matches.get((row, item), (0, 0))[0],
                passages.words.offsets[row : row + 2],
            )
            if best_similarity < 1:
                words = passages.between(
                    max(start, doc_start), min(start + self.lengths[item], doc_end)
                )
                shingles = self.matching.shingles(words)
                item_shingles = self.shingles[item]
                containment = _weight(shingles & item_shingles) / self.weights[item]
                if (
                    containment >= self.matching.min_similarity
                    and (similarity := weighted_jaccard(shingles, item_shingles))
                    > best_similarity
                ):
                    best_matches[row, item] = (similarity, max(start - doc_start, 0))
        return [
            (chunk["doc_id"][row].as_py(), self.ids[item], *match)
            for (row, item), match in best_matches.items()
        ]


def _scan(texts: DataFrame, items: pa.Table, config: MatchConfig) -> DataFrame:
    broadcast_items = texts.sparkSession.sparkContext.broadcast(items)
    build_batch = make_batch_builder(_MATCH_SCHEMA)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for chunk in iter_chunks(batches):
            index = index or BenchmarkIndex(broadcast_items.value, config)
            if matches := index.matches(chunk):
                yield build_batch(list(zip(*matches)))

    return texts.mapInArrow(scan_partition, _MATCH_SCHEMA)


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each matching (``doc_id``, ``item_id``) pair with its best passage's ``similarity`` and ``start_word``.

    Matching ignores case and ASCII punctuation. Items and documents with no words never match, nor do rows with a null
    ``doc_id``. An item shorter than a shingle must match exactly. Duplicate rows and items count once. ``similarity``
    is the weighted Jaccard similarity, which can be below the threshold for an edited or partial quote.
    """
    valid_text = make_valid_utf8("text")
    texts = select_documents_with_id(documents).withColumn("text", valid_text)
    items = (
        benchmark.select(col("item_id").cast("bigint"), valid_text.alias("text"))
        .where("text != ''")
        .distinct()
    )
    with scratch_tables(documents.sparkSession) as store:
        # Sort items by length so that each part needs only a few window sizes.
        size = octet_length("text")
        items = with_exclusive_running_totals(
            items, [size, "item_id", "text"], {"before": size}, store
        )
        items = store(
            items.withColumn("part", floor(col("before") / config.part_bytes))
        )
        parts = sorted(
            row["part"] for row in items.select("part").distinct().collect()
        ) or [0]
        part_matches = [
            store(_scan(texts, items.where(col("part") == part).toArrow(), config))
            for part in parts
        ]
        return stored(union_all(part_matches).distinct(), "matches")


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count ``n_items``, and most similar item."""
    matches = benchmark_matches(documents, benchmark, config).groupBy("doc_id")
    matches = matches.agg(
        count("*").alias("n_items"),
        F.max(struct("similarity", "item_id")).alias("best"),
    )
    joined = (
        documents.select(col("doc_id").cast("bigint"))
        .join(matches, "doc_id", "left")
        .fillna({"n_items": 0})
    )
    similarity = coalesce("best.similarity", lit(0.0)).alias("similarity")
    return joined.select(
        "doc_id",
        expr("n_items > 0 AS contaminated"),
        "n_items",
        similarity,
        "best.item_id",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents found by ``benchmark_matches``, preserving all columns."""
    return exclude_by_ids(documents, benchmark_matches(documents, benchmark, config))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark passage."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
