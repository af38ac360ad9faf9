"""Cluster near-duplicate documents using min-max hashing and locality-sensitive hashing (LSH).

Each permutation of the shingles yields two signature values, the minimum and the maximum (Ji et al., "Min-max hash for
Jaccard similarity"). Each matches between two sets with probability equal to their Jaccard similarity, so the estimate
is unbiased at half the hashing cost, and has lower variance because the two are sampled without replacement.

Documents whose signatures match in a band share an LSH bucket. The result is equivalent to an all-pairs comparison
within each bucket, without materializing the pairs:

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Compare each bucket member with the bucket's most central member. This resolves clusters of true duplicates.
3. In buckets that still span multiple connected components, prune documents that share too few shingles with other
   components. This eliminates documents that only have boilerplate in common.
4. Compare the remaining documents outside each bucket's largest component with the bucket, in tiles of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from homestage.llm.arrays import (
    chain,
    changes,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    sliding_reduce,
    segment_sums,
    window_starts,
)
from homestage.llm.corpus import (
    Store,
    select_id_and_text,
    select_documents_with_id,
    read_documents,
    scratch_tables,
    exclude_by_ids,
)
from homestage.llm.texts import Texts, make_batch_builder, to_list_array, map_chunks
from homestage.operators.graph import connected_components
from homestage.operators.joins import lookup
from homestage.runtime import stored


@dataclass(frozen=True)
class MinMaxHashing:
    """Link documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``percent``%.

    With the defaults, a pair exactly at the threshold is missed (no band matches) with probability 5e-6.
    """

    shingle_words: int = 5
    percent: int = 75
    permutations: int = 64
    band_size: int = 4
    tile_shingles: int = 200_000
    seed: int = 0

    def __post_init__(self):
        if self.permutations % self.band_size or not 0 < self.percent <= 100:
            raise ValueError(
                "band_size must divide permutations, and percent must be from 1 to 100"
            )

    def links(self, overlap, size, other_size):
        """Check the Jaccard threshold given two sets' overlap and sizes. Accepts Spark columns or NumPy arrays."""
        return (100 + self.percent) * overlap >= self.percent * (size + other_size)

    def shingle_sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, with per-text offsets."""
        texts = Texts.of(pc.ascii_lower(column))
        words = texts.words()
        padded_offsets = counts_to_offsets(
            np.where(words.counts > 0, np.maximum(words.counts, self.shingle_words), 0)
        )
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = texts.hashes(words)
        starts, counts = window_starts(padded_offsets, self.shingle_words)
        shingles = mix64(sliding_reduce(padded, self.shingle_words)[starts])
        offsets = counts_to_offsets(counts)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        distinct_mask = changes(shingles, parent_indices(counts))
        return shingles[distinct_mask], counts_to_offsets(
            segment_sums(distinct_mask, offsets)
        )

    def signatures(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one signature column per non-empty set: the per-permutation minima, followed by the maxima."""
        coefficients = np.random.default_rng(self.seed).integers(
            1 << 32, size=(self.permutations, 2), dtype=np.uint32
        )
        values = shingles.astype(np.uint32)
        min_max = np.empty((2, self.permutations, len(starts)), np.uint32)
        for i, (multiplier, increment) in enumerate(coefficients):
            permuted = values * (multiplier | np.uint32(1))
            permuted += increment
            min_max[0, i] = np.minimum.reduceat(permuted, starts)
            min_max[1, i] = np.maximum.reduceat(permuted, starts)
        return min_max.reshape(2 * self.permutations, len(starts))

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature. Values within a band come from different permutations."""
        n_bands = len(signatures) // self.band_size
        values = (
            mix64(signatures)
            .reshape(n_bands, self.band_size, signatures.shape[1])
            .swapaxes(0, 1)
        )
        return reduce(
            chain,
            values,
            np.broadcast_to(mix64(np.arange(n_bands))[:, None], values.shape[1:]),
        ).T


def _compute_signatures(documents: DataFrame, hashing: MinMaxHashing) -> DataFrame:
    def hash_chunk(chunk: pa.RecordBatch) -> Sequence:
        shingles, offsets = hashing.shingle_sets(chunk["text"])
        sizes = np.diff(offsets)
        digests = [
            hashlib.sha256(s).digest() if len(s) else None
            for s in np.split(shingles, offsets[1:-1])
        ]
        buckets = hashing.buckets(hashing.signatures(shingles, offsets[:-1][sizes > 0]))
        bucket_keys = to_list_array(
            buckets.ravel().view(np.int64),
            counts_to_offsets((sizes > 0) * buckets.shape[1]),
        )
        return chunk["doc_id"], sizes, digests, bucket_keys

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return map_chunks(select_id_and_text(documents), hash_chunk, schema)


def _with_shingle_sets(
    candidates: DataFrame, documents: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> Sequence:
        shingles, offsets = hashing.shingle_sets(chunk["text"])
        return (
            chunk["doc_id"],
            chunk["buckets"],
            chunk["neighbors"],
            to_list_array(shingles.view(np.int64), offsets),
        )

    texts = candidates.join(
        select_documents_with_id(documents), "doc_id"
    ).dropDuplicates(["doc_id"])
    return map_chunks(
        texts,
        shingle_chunk,
        "doc_id bigint, buckets array<bigint>, neighbors bigint, shingles array<bigint>",
    )


def _explode_buckets(candidates: DataFrame) -> DataFrame:
    return candidates.withColumn("bucket", explode("buckets")).drop("buckets")


def _candidates(representatives: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with their shared ``buckets`` and summed bucket sizes (``neighbors``)."""
    entries = _explode_buckets(representatives.select("doc_id", "buckets"))
    collisions = lookup(
        entries,
        entries.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
        "inner",
    )
    return collisions.groupBy("doc_id").agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("neighbors")
    )


def _assign_bucket_centers(candidates: DataFrame) -> DataFrame:
    """Return each (``bucket``, ``doc_id``) pair with the bucket's ``center``, excluding the center's own row."""
    entries = _explode_buckets(candidates)
    centers = entries.groupBy("bucket").agg(
        F.max(struct("neighbors", "doc_id"))["doc_id"].alias("center")
    )
    return lookup(entries.drop("neighbors"), centers, ["bucket"]).where(
        "doc_id != center"
    )


def _links_to_centers(
    members: DataFrame, shingle_sets: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    centers = members.groupBy("doc_id").agg(collect_set("center").alias("centers"))
    pairs = centers.join(shingle_sets, "doc_id").select(
        "doc_id", "shingles", explode("centers").alias("center")
    )
    pairs = lookup(
        pairs, shingle_sets.toDF("center", "center_shingles"), ["center"], "inner"
    )
    array_cols = (
        array_intersect("shingles", "center_shingles"),
        "shingles",
        "center_shingles",
    )
    similar_pairs = pairs.where(
        hashing.links(*(F.size(col).cast("bigint") for col in array_cols))
    )
    return similar_pairs.select(F.col("center").alias("a"), F.col("doc_id").alias("b"))


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Set ``component_id`` to the connected component of ``node_col``. Isolated nodes use their own ID."""
    joined = lookup(
        df, components.select(F.col("node").alias(node_col), "group"), [node_col]
    )
    return joined.withColumn("component_id", coalesce("group", node_col)).drop("group")


def _filter_cross_component(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Keep rows whose ``key`` occurs in more than one component."""
    spans_components = (F.min("component_id") < F.max("component_id")).alias("spans")
    return lookup(
        df,
        df.groupBy(key).agg(spans_components, *aggregates).where("spans").drop("spans"),
        [key],
        "inner",
    )


def _cross_component_shingles(
    members: DataFrame, shingle_sets: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    """Return the shingles each member shares with other components, dropping members with too few to match.

    Only these shingles can appear in a cross-component intersection, so overlaps equal those of the full sets.
    """
    member_sets = (
        members.select("doc_id", "component_id").distinct().join(shingle_sets, "doc_id")
    )
    n_shingles = F.size("shingles").cast("bigint").alias("n_shingles")
    shingles = member_sets.select(
        "doc_id", "component_id", n_shingles, explode("shingles").alias("shingle")
    )
    shared_shingles = _filter_cross_component(shingles, "shingle").groupBy(
        "doc_id", "n_shingles"
    )
    shared_shingles = shared_shingles.agg(
        collect_list("shingle").alias("shingles"), count("*").alias("n_outward")
    )
    return shared_shingles.where(
        hashing.links(F.col("n_outward"), F.col("n_shingles"), F.col("n_outward"))
    )


def _split_into_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each bucket into tiles that pair every member with every ``probe``.

    A probe is a member outside the bucket's largest component.
    """
    weights = members.groupBy("bucket", "component_id").agg(
        F.sum("n_outward").alias("weight")
    )
    grid_shapes = weights.groupBy("bucket").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("main"),
        ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("rows"),
        ceil(F.sum("weight") / tile_shingles).alias("columns"),
    )

    def assign_tiles(is_probe: bool, hashed_axis: str, replicated_axis: str) -> Column:
        def build_assignment(index: Column) -> Column:
            coords = {
                hashed_axis: pmod(xxhash64("doc_id"), hashed_axis),
                replicated_axis: index,
            }
            return struct(
                coords["rows"].alias("row"),
                coords["columns"].alias("column"),
                lit(is_probe).alias("probe"),
            )

        return transform(sequence(lit(0), F.col(replicated_axis) - 1), build_assignment)

    member_tiles = assign_tiles(False, "columns", "rows")
    all_tiles = concat(member_tiles, assign_tiles(True, "rows", "columns"))
    assignments = inline(
        when(F.col("component_id") == F.col("main"), member_tiles).otherwise(all_tiles)
    )
    tiled = lookup(members, grid_shapes.where("rows > 0"), ["bucket"], "inner")
    return tiled.select("bucket", "doc_id", "component_id", assignments)


def _link_tile(tile: pa.Table, hashing: MinMaxHashing) -> Sequence:
    """Return edges connecting the components that have a similar pair in this tile, skipping redundant edges."""
    shingles = tile["shingles"].combine_chunks()
    offsets = counts_to_offsets(shingles.value_lengths().to_numpy())
    encoded = shingles.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    is_probe = tile["probe"].to_numpy()
    components = tile["component_id"].to_numpy().copy()
    members = np.flatnonzero(~is_probe)
    counts = np.diff(offsets)[members]
    member_codes = codes[concat_ranges(offsets[members], counts)].astype(np.intp)
    member_offsets = counts_to_offsets(counts)
    edges = []
    for probe in np.flatnonzero(is_probe):
        if (components[members] == components[probe]).all():
            continue
        in_probe = np.zeros(len(encoded.dictionary), np.int32)
        in_probe[codes[offsets[probe] : offsets[probe + 1]]] = 1
        overlaps = segment_sums(
            in_probe[member_codes], member_offsets, np.int32
        ).astype(np.int64)
        matched_components = np.unique(
            components[members[hashing.links(overlaps, sizes[probe], sizes[members])]]
        )
        edges += [
            (components[probe], other)
            for other in matched_components
            if other != components[probe]
        ]
        components[np.isin(components, matched_components)] = components[probe]
    return np.array(edges, np.int64).reshape(-1, 2).T.copy()


def _remaining_links(
    members: DataFrame, shingle_sets: DataFrame, hashing: MinMaxHashing, store: Store
) -> DataFrame:
    """Find edges between components that still share a bucket."""
    unresolved = store(_filter_cross_component(members, "bucket"))
    shared_shingles = store(
        _cross_component_shingles(unresolved, shingle_sets, hashing)
    )
    candidates = _filter_cross_component(
        unresolved.join(shared_shingles.drop("shingles"), "doc_id"),
        "bucket",
        F.min("n_shingles").alias("least"),
    )
    candidates = store(
        candidates.where(
            hashing.links(F.col("n_outward"), F.col("n_shingles"), F.col("least"))
        )
    )
    tiles = (
        _split_into_tiles(candidates, hashing.tile_shingles)
        .join(shared_shingles, "doc_id")
        .groupBy("bucket", "row", "column")
    )
    schema = "a bigint, b bigint"
    build_batch = make_batch_builder(schema)
    return store(
        tiles.applyInArrow(
            lambda tile: pa.table(build_batch(_link_tile(tile, hashing))), schema
        )
    )


def near_duplicate_components(
    documents: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Each connected component is identified by its smallest ``doc_id``, and that document is kept. Matching ignores ASCII
    case. A text shorter than a shingle counts as one shingle, and a text without words matches nothing. Rows with a
    null ID have no component and are kept. Every edge is verified against the full shingle sets.
    """
    with scratch_tables(documents.sparkSession) as store:
        signatures = store(_compute_signatures(documents, hashing))
        by_digest = signatures.dropna(subset=["doc_id", "digest"]).groupBy("digest")
        representatives = by_digest.agg(
            F.min("doc_id").alias("doc_id"), first("buckets").alias("buckets")
        )
        candidates = store(
            _with_shingle_sets(_candidates(representatives), documents, hashing)
        )
        shingle_sets, members = candidates.select("doc_id", "shingles"), store(
            _assign_bucket_centers(candidates.drop("shingles"))
        )
        components = store(
            connected_components(
                _links_to_centers(members, shingle_sets, hashing)
            ).drop("members")
        )
        members = _with_component(members.drop("center"), components, "doc_id")
        remaining_edges = _remaining_links(members, shingle_sets, hashing, store)

        digest_components = _with_component(
            representatives.select("digest", "doc_id"), components, "doc_id"
        ).drop("doc_id")
        if not remaining_edges.isEmpty():
            digest_components = _with_component(
                digest_components, connected_components(remaining_edges), "component_id"
            )
        component_id = when(
            F.col("doc_id").isNotNull(), coalesce("component_id", "doc_id")
        )
        clustered = lookup(
            signatures.drop("buckets"), digest_components, ["digest"]
        ).withColumn("component_id", component_id)
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
        return stored(
            clustered.select("doc_id", "n_shingles", "component_id", is_kept),
            "components",
        )


def drop_near_duplicates(
    documents: DataFrame, hashing: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` marks as kept, preserving all columns."""
    return exclude_by_ids(
        documents, near_duplicate_components(documents, hashing).where("NOT kept")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 75% Jaccard similarity on five-word shingles, marking each cluster's lowest ID as kept."""
    return near_duplicate_components(read_documents(spark, data_dir))
