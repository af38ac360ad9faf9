"""Remove repeated passages using prefix-partitioned suffix trees.

The suffix tree of a corpus is far too large for one machine, but the subtrees under different prefixes can be built
independently. A prefix is extended until few enough suffixes start with it (Mansour et al., "ERA: efficient serial and
parallel suffix tree construction for very long strings"). The tree is word-level, and its depth is capped at the
minimum repeat length. A longer repeat appears as a chain of deep (maximum-depth) nodes, one for each of its suffixes.
Exact duplicate texts are inserted only once, and the repeats found in the original are propagated to its duplicates.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, regexp_count

from homestage.llm.anchors import AnchorConfig, shared_stretches
from homestage.llm.arrays import (
    changes,
    find,
    mix64,
    counts_to_offsets,
    parent_indices,
    sliding_reduce,
    window_starts,
)
from homestage.llm.blocks import (
    BLOCK_SCHEMA,
    group_by_bucket,
    concat_records,
    hash_partition,
    batch_parts,
    map_buckets,
    pack_blocks,
    records,
    unpack_blocks,
)
from homestage.llm.corpus import (
    Store,
    filter_by_ids,
    broadcast,
    select_documents_with_id,
    read_documents,
    scratch_tables,
    split_exact_duplicates,
    shuffle_partitions,
)
from homestage.llm.spans import (
    SPANS_TYPE,
    Span,
    between,
    remove_spans,
    merge_spans_locally,
    merged,
    spans_by_document,
)
from homestage.llm.texts import (
    WORD_PATTERN,
    Texts,
    make_batch_builder,
    iter_chunks,
    map_chunks,
)
from homestage.operators.dedupe import keep_first
from homestage.operators.joins import lookup, union_all
from homestage.runtime import stored

# Limits the broadcast size: a prefix is extended only if at least this fraction of all suffixes start with it.
_MIN_FREQUENT_SHARE = 2**-20
# Subtrees are built in waves, each of which shuffles at most this multiple of the corpus size before compression.
_WAVE_SIZE = 3
_CHUNK_BYTES = 1 << 21
_RANGE_GROWTH = 3
# Approximate number of leaves that a task partitions or merges at a time.
_MAX_BUFFERED_LEAVES = 500_000

# ``split_node`` identifies a deep node whose leaves are spread over several groups, and is 0 for all other nodes.
_LEAF_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("split_node", "i8")])
_DEEP_LEAF_DTYPE = np.dtype(
    [*_LEAF_DTYPE.descr, ("source_id", "i8"), ("source_start", "i4")]
)
_REPEAT_SCHEMA = "doc_id bigint, start int, end int, source_id bigint, source_start int"


@dataclass(frozen=True)
class PrefixPlan:
    """Suffix partitioning plan that holds the sorted hashes of the frequent prefixes at each evaluated length."""

    depth: int
    groups: int
    frequent: tuple[np.ndarray, ...] = ()

    def length(self, level: int) -> int:
        return min(1 << level, self.depth)

    def prefixes(
        self, word_hashes: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each suffix's shortest infrequent prefix, and the indices of suffixes without one."""
        prefixes = np.zeros(len(starts), np.uint64)
        unassigned = np.arange(len(starts))
        for level, frequent in enumerate(self.frequent):
            prefixes[unassigned] = sliding_reduce(word_hashes, self.length(level))[
                starts[unassigned]
            ]
            unassigned = unassigned[find(frequent, prefixes[unassigned])[0]]
        return prefixes, unassigned


def _extract_segments(chunk: pa.RecordBatch, depth: int) -> Sequence:
    """Extract each segment in ``stretches`` as a separate text, with one space after every word."""
    rows = []
    columns = (
        chunk["doc_id"],
        chunk["text"].cast(pa.large_binary()),
        chunk["stretches"],
    )
    for doc_id, text, segments in zip(*(column.to_pylist() for column in columns)):
        words = (text or b"").split()
        for segment in segments:
            start = segment["start"]
            count = segment["windows"]
            rows.append(
                (
                    doc_id,
                    start,
                    count,
                    b" ".join([*words[start : start + count + depth - 1], b""]),
                )
            )
    return list(zip(*rows))


def _common_prefixes(
    chunk: pa.RecordBatch, plan: PrefixPlan, levels: int, share: float
) -> Sequence:
    """Return the level, hash and count of each repeated prefix that starts over ``share`` of the chunk's suffixes."""
    texts = Texts.of(chunk["text"])
    words = texts.words()
    hashes, (starts, _) = texts.hashes(words), window_starts(words.offsets, plan.depth)
    threshold = max(1, share * len(starts))
    results = []
    for level in range(levels):
        prefixes = sliding_reduce(hashes, plan.length(level))[starts]
        distinct, counts = np.unique(prefixes, return_counts=True)
        common = distinct[counts > threshold]
        counts = counts[counts > threshold]
        results.append((np.full(len(common), level), common.view(np.int64), counts))
        starts = starts[find(common, prefixes)[0]]
    return [np.concatenate(column) for column in zip(*results)]


def plan_prefixes(
    segments: DataFrame, n_suffixes: int, depth: int, group_size: int
) -> PrefixPlan:
    """Double the length of frequent prefixes until none accounts for much more than a quarter of a group.

    All lengths are counted in one pass. Each chunk omits its locally rare prefixes, so a total can be undercounted by
    about half the limit. This only affects group sizes: identical windows map to the same node under any plan.
    """
    spark = segments.sparkSession
    levels = (depth - 1).bit_length() + 1
    plan = PrefixPlan(
        depth, max(shuffle_partitions(spark), math.ceil(n_suffixes / group_size))
    )
    limit = max(group_size // 4, int(n_suffixes * _MIN_FREQUENT_SHARE))
    count_chunk = partial(
        _common_prefixes, plan=plan, levels=levels, share=limit / max(n_suffixes, 1) / 2
    )
    counts = map_chunks(
        segments.select("text"),
        count_chunk,
        "level int, prefix bigint, suffixes bigint",
        _CHUNK_BYTES,
    )
    totals = counts.groupBy("level", "prefix").agg(F.sum("suffixes").alias("suffixes"))
    hot_keys = totals.where(col("suffixes") > limit).toArrow()
    for level in range(levels):
        frequent = np.sort(
            hot_keys["prefix"]
            .to_numpy()[hot_keys["level"].to_numpy() == level]
            .view(np.uint64)
        )
        plan = replace(plan, frequent=(*plan.frequent, frequent))
        if not len(frequent):
            break
    return plan


def _select_wave_suffixes(
    chunk: pa.RecordBatch, plan: PrefixPlan, wave: int, waves: int
) -> tuple:
    """Return the leaves, groups and byte ranges of the suffixes assigned to this wave, plus the chunk's bytes."""
    texts = Texts.of(chunk["text"])
    words = texts.words()
    starts, counts = window_starts(words.offsets, plan.depth)
    rows = parent_indices(counts)
    positions = chunk["base"].to_numpy()[rows] + starts - words.offsets[rows]
    leaves = records(
        _LEAF_DTYPE,
        len(starts),
        doc_id=chunk["doc_id"].to_numpy()[rows],
        start=positions,
    )
    prefixes, skewed = plan.prefixes(texts.hashes(words), starts)
    leaves["split_node"][skewed] = prefixes[skewed].view(np.int64) | 1
    prefixes[skewed] += mix64(leaves["doc_id"][skewed] + positions[skewed])
    groups = mix64(prefixes) % np.uint64(plan.groups)

    selected = np.flatnonzero(groups % np.uint64(waves) == wave)
    ranges = np.column_stack(
        [
            words.starts[starts[selected]],
            words.ends[starts[selected] + plan.depth - 1] + 1,
        ]
    )
    return leaves.take(selected), groups[selected], ranges, texts.data


def _partition_suffixes(
    batches: Iterable[pa.RecordBatch], plan: PrefixPlan, wave: int, waves: int
) -> Iterator[Sequence]:
    """Yield the leaves and leading words of a wave's suffixes, combining multiple chunks into one row per group."""
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = (
        _select_wave_suffixes(chunk, plan, wave, waves)
        for chunk in iter_chunks(batches)
    )
    for buffered in batch_parts(parts, _MAX_BUFFERED_LEAVES, lambda part: len(part[0])):
        leaves, groups, ranges, data = zip(*buffered)
        texts = Texts(b"".join(data), counts_to_offsets([*map(len, data)]))
        group_ids, order, counts = group_by_bucket(np.concatenate(groups))
        ranges = np.concatenate(
            [bounds + offset for bounds, offset in zip(ranges, texts.offsets)]
        ).take(order, axis=0)
        paths = [
            compress(b"".join(texts.cut(*bounds.T)))
            for bounds in np.split(ranges, np.cumsum(counts)[:-1])
        ]
        yield group_ids, pack_blocks(concat_records(leaves).take(order), counts), paths


def deep_nodes(paths: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a subtree top-down and return the leaves under its internal nodes at ``depth``, with their node IDs.

    ``paths`` holds the first ``depth`` words of each suffix, with a space after every word. Each step splits the
    suffixes under a node by their next range of words. A suffix that is alone on its branch becomes a leaf and is not
    read any further. Branching is less common at greater depths, so each range is longer than the previous one.
    """
    word_ends = np.flatnonzero(np.frombuffer(paths, np.uint8) == ord(" ")).reshape(
        -1, depth
    )
    levels = np.unique(
        np.minimum(_RANGE_GROWTH ** np.arange(depth.bit_length() + 1), depth)
    )
    offsets = np.append(0, word_ends[:, levels - 1] + 1)
    labels = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, paths))],
    )
    leaves = np.arange(len(word_ends))
    nodes = np.zeros(len(word_ends), np.int64)
    for step in range(len(levels)):
        edges = labels.take(leaves * len(levels) + step).dictionary_encode()
        branches = nodes * len(edges) + edges.indices.to_numpy()
        _, nodes, sizes = np.unique(branches, return_inverse=True, return_counts=True)
        is_internal = sizes[nodes] > 1
        leaves = leaves[is_internal]
        nodes = nodes[is_internal]
    return leaves, nodes


def _build_subtrees(group: pa.Table, depth: int, n_buckets: int) -> Sequence:
    """Return each deep node's repeated leaves, with its first leaf as their source, plus all leaves of split nodes.

    The output is hash-partitioned by ``doc_id`` into ``n_buckets`` buckets.
    """
    paths = map(zstandard.ZstdDecompressor().decompress, group["paths"].to_pylist())
    leaf_idx, nodes = deep_nodes(b"".join(paths), depth)
    leaves = unpack_blocks(group["block"], _LEAF_DTYPE)
    deep_leaves = leaves.take(leaf_idx)
    order = np.lexsort((deep_leaves["start"], deep_leaves["doc_id"]))
    deep_leaves, nodes = deep_leaves.take(order), nodes[order]
    first_idx = np.full(len(leaves), len(deep_leaves))
    positions = np.arange(len(deep_leaves))
    np.minimum.at(first_idx, nodes, positions)
    dup_idx = np.flatnonzero(
        (first_idx[nodes] < positions) & (deep_leaves["split_node"] == 0)
    )
    split = leaves[leaves["split_node"] != 0]
    rows, sources = (
        concat_records([deep_leaves.take(idx), split])
        for idx in (dup_idx, first_idx[nodes[dup_idx]])
    )
    fields = {name: rows[name] for name in _LEAF_DTYPE.names}
    rows = records(
        _DEEP_LEAF_DTYPE,
        len(rows),
        **fields,
        source_id=sources["doc_id"],
        source_start=sources["start"],
    )
    return hash_partition(rows, mix64(rows["doc_id"]), n_buckets)


def _find_split_node_sources(blocks: DataFrame) -> np.ndarray:
    """Collect the first leaf of each split node, sorted by node. There is at most one per frequent prefix."""
    schema = "doc_id bigint, start int, split_node bigint"
    build_batch = make_batch_builder(schema)

    def get_first_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
        leaves = unpack_blocks(batch["block"], _DEEP_LEAF_DTYPE)
        leaves = leaves.take(np.flatnonzero(leaves["split_node"]))
        leaves = leaves.take(
            np.lexsort((leaves["start"], leaves["doc_id"], leaves["split_node"]))
        )
        return build_batch(
            [leaves[name][changes(leaves["split_node"])] for name in _LEAF_DTYPE.names]
        )

    candidates = blocks.mapInArrow(
        lambda batches: map(get_first_leaves, batches), schema
    )
    sources = (
        keep_first(candidates, ["split_node"], ["doc_id", "start"])
        .toArrow()
        .sort_by("split_node")
    )
    return records(
        _LEAF_DTYPE,
        len(sources),
        **{name: sources[name].to_numpy() for name in _LEAF_DTYPE.names},
    )


def _merge_leaves_into_passages(
    bucket: pa.Table, split_sources: np.ndarray, depth: int
) -> Sequence:
    """Merge consecutive deep leaves with consecutive sources into passages. The bucket must hold whole documents."""
    leaves = unpack_blocks(bucket["block"], _DEEP_LEAF_DTYPE)
    split, nodes = find(split_sources["split_node"], leaves["split_node"])
    leaves["source_id"][split] = split_sources["doc_id"][nodes]
    leaves["source_start"][split] = split_sources["start"][nodes]
    order = np.lexsort((leaves["start"], leaves["doc_id"]))
    is_repeat = (leaves["doc_id"] != leaves["source_id"]) | (
        leaves["start"] != leaves["source_start"]
    )
    leaves = leaves.take(order[is_repeat[order]])
    doc_ids = leaves["doc_id"]
    starts = leaves["start"]
    source_ids = leaves["source_id"]
    is_boundary = changes(doc_ids, source_ids, starts - leaves["source_start"]) | (
        starts > np.roll(starts, 1) + 1
    )
    first_idx = np.flatnonzero(is_boundary)
    ends = np.maximum.reduceat(starts, first_idx) + depth
    return (
        doc_ids[first_idx],
        starts[first_idx],
        ends,
        source_ids[first_idx],
        leaves["source_start"][first_idx],
    )


def _tree_repeats(
    documents: DataFrame, size: int, depth: int, group_size: int, store: Store
) -> DataFrame:
    """Find maximal repeats with a suffix tree. ``size`` is the total size of the documents' text in bytes."""
    spark = documents.sparkSession
    texts = documents.withColumn("base", lit(0))
    shared = store(
        shared_stretches(
            texts, size, AnchorConfig(depth, (depth + 1) // 2, by_words=True)
        )
    )
    schema = "doc_id bigint, base int, suffixes int, text binary"
    segments = store(
        map_chunks(
            texts.join(shared, ["doc_id", "base"]),
            lambda c: _extract_segments(c, depth),
            schema,
        )
    )
    n_suffixes, segment_bytes = (
        segments.agg(F.sum("suffixes"), F.sum(F.length("text"))).fillna(0).first()
    )
    waves = (
        math.ceil(depth * segment_bytes / (_WAVE_SIZE * size)) if segment_bytes else 1
    )
    plan = broadcast(spark, plan_prefixes(segments, n_suffixes, depth, group_size))
    n_buckets = max(shuffle_partitions(spark), n_suffixes // _MAX_BUFFERED_LEAVES)

    def build_wave(wave: int) -> DataFrame:
        schema = f"{BLOCK_SCHEMA}, paths binary"
        build_batch = make_batch_builder(schema)
        groups = segments.mapInArrow(
            lambda batches: map(
                build_batch, _partition_suffixes(batches, plan.value, wave, waves)
            ),
            schema,
        )
        return store(
            map_buckets(
                groups,
                lambda group: _build_subtrees(group, depth, n_buckets),
                BLOCK_SCHEMA,
            )
        )

    leaves = union_all(map(build_wave, range(waves)))
    sources = broadcast(
        spark,
        (
            _find_split_node_sources(leaves)
            if len(plan.value.frequent[-1])
            else records(_LEAF_DTYPE, 0)
        ),
    )
    return store(
        map_buckets(
            leaves,
            lambda bucket: _merge_leaves_into_passages(bucket, sources.value, depth),
            _REPEAT_SCHEMA,
        )
    )


def _propagate_repeats_to_duplicates(
    documents: DataFrame, copies: DataFrame, repeats: DataFrame, depth: int
) -> DataFrame:
    """Return each exact duplicate's maximal repeats: its original's repeats plus the passages first seen there."""
    originals = copies.selectExpr("original_id AS doc_id").distinct()
    n_windows = regexp_count("text", lit(WORD_PATTERN)) - depth + 1
    text_ends = (
        filter_by_ids(documents, originals)
        .select("doc_id", n_windows.alias("start"))
        .distinct()
    )
    boundaries = repeats.join(originals, "doc_id", "left_semi").unionByName(
        text_ends, allowMissingColumns=True
    )
    gap_start = (
        lag("end", default=depth - 1).over(
            Window.partitionBy("doc_id").orderBy("start")
        )
        - depth
        + 1
    )
    stack_expr = f"stack(2, start, end, source_id, source_start, free, start + {depth - 1}, doc_id, free)"
    passages = boundaries.withColumn("free", gap_start).selectExpr(
        "doc_id AS original_id",
        f"{stack_expr} AS (start, end, source_id, source_start)",
    )
    valid_passages = passages.where(col("end") - col("start") >= depth)
    return lookup(copies, valid_passages, ["original_id"], "inner").select(
        repeats.columns
    )


def maximal_repeats(
    documents: DataFrame, min_words: int = 20, group_size: int = 100_000
) -> DataFrame:
    """Find passages of at least ``min_words`` words that also start earlier, in the same or a smaller ``doc_id``.

    Words ``start`` to ``end`` (zero-based, end-exclusive) of ``doc_id`` first occur at ``source_start`` of
    ``source_id``. A passage extends while each of its windows first occurs in that source, so adjacent passages with
    different sources can overlap. Words are compared exactly. A task builds the subtrees of about ``group_size``
    suffixes at a time, using 1 KB per suffix. Suffixes that share no anchor with another are filtered out first.
    """
    if min_words < 1 or group_size < 1:
        raise ValueError("min_words and group_size must be positive")
    documents = select_documents_with_id(documents)
    with scratch_tables(documents.sparkSession) as store:
        distinct_docs, size, copies = split_exact_duplicates(documents, store)
        repeats = _tree_repeats(distinct_docs, size, min_words, group_size, store)
        return stored(
            repeats.union(
                _propagate_repeats_to_duplicates(documents, copies, repeats, min_words)
            ),
            "repeats",
        )


def _remove_word_spans(text: bytes, spans: Iterable[Span]) -> tuple:
    words = text.split()
    ranges = merged(spans, len(words))
    cleaned = b" ".join(b" ".join(part) for part in between(words, ranges) if part)
    n_removed = sum(end - start for start, end in ranges)
    return (
        cleaned.decode(errors="replace") if ranges else None,
        len(words),
        n_removed,
        hashlib.sha256(cleaned).hexdigest(),
        ranges,
    )


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 20, group_size: int = 100_000
) -> DataFrame:
    """Remove the words covered by ``maximal_repeats``, keeping the first occurrence of each passage.

    If words are removed, ``text`` becomes the remaining words joined by spaces. Other texts, including nulls, are
    unchanged. Adds or overwrites ``n_words``, ``n_removed``, ``removed`` (the word ranges) and ``kept_sha256`` (the
    hash of the remaining words joined by spaces). Duplicate rows don't count as repeats of each other.
    """
    spans = spans_by_document(
        merge_spans_locally(maximal_repeats(documents, min_words, group_size))
    )
    schema = f"text string, n_words bigint, n_removed bigint, kept_sha256 string, removed {SPANS_TYPE}"
    return remove_spans(documents, spans, _remove_word_spans, schema)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and remove the words of every 20-word passage that duplicates an earlier one."""
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


WORDS_OUTSIDE_REPEATS_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""
