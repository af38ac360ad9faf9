"""Deduplicate long byte substrings across documents using matching statistics on run-length indexes.

Spark groups text segments that share anchors by ``family``. In each group, the earliest document is indexed and later
documents are queried against it; a matching statistic of ``min_bytes`` marks a duplicate. A window missing from the
earliest document may still be duplicated among the later ones. These unresolved windows form a much smaller corpus,
which is reprocessed with whole windows as anchors until none remain. Only the first of a set of identical documents
is processed, and identical segments within a group are queried once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit, size, substring

from homestage.llm.anchors import MAX_DOCS_PER_SALT, AnchorConfig, shared_stretches
from homestage.llm.arrays import (
    changes,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    window_starts,
)
from homestage.llm.corpus import (
    select_documents_with_id,
    read_documents,
    scratch_tables,
    split_exact_duplicates,
    total_text_bytes,
)
from homestage.llm.run_length_index import RunLengthIndex
from homestage.llm.spans import (
    SPANS_TYPE,
    Span,
    between,
    remove_spans,
    merged,
    spans_by_document,
)
from homestage.llm.texts import Texts, map_chunks
from homestage.operators.joins import union_all
from homestage.runtime import stored

_CHUNK_BYTES = 1 << 20

# Each row is a byte range: a confirmed duplicate if ``text`` is null, otherwise still unresolved.
_MATCH_SCHEMA = "doc_id bigint, start int, end int, text binary"


def _match_groups(chunk: pa.RecordBatch, window_size: int) -> Sequence:
    """Classify byte ranges as duplicate or unresolved. Expects complete groups, sorted by ``family`` and ``doc_id``."""
    is_group_start = changes(chunk["family"].to_numpy())
    doc_ids = chunk["doc_id"].to_numpy()
    group_ids = np.cumsum(is_group_start) - 1
    is_later_doc = doc_ids > doc_ids[is_group_start][group_ids]
    index = RunLengthIndex(
        Texts.of(chunk["text"].filter(~is_later_doc)), group_ids[~is_later_doc]
    )
    text_ids = chunk["text"].dictionary_encode("encode").indices.to_numpy()
    segment_ids = (group_ids * len(chunk) + text_ids) * 2 + is_later_doc
    _, unique_rows, segment_ids = np.unique(
        segment_ids, return_index=True, return_inverse=True
    )
    segments = chunk["text"].take(unique_rows)
    is_query = is_later_doc[unique_rows]
    patterns = Texts.of(segments.filter(is_query))
    match_lengths = index.matching_statistics(
        patterns, group_ids[unique_rows[is_query]], window_size
    )

    texts = Texts.of(segments)
    starts, counts = window_starts(texts.offsets, window_size)
    parent_ids = parent_indices(counts)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[is_query[parent_ids]] = (
        match_lengths[window_starts(patterns.offsets, window_size)[0]] >= window_size
    )
    run_starts = np.flatnonzero(changes(parent_ids, is_duplicate))
    sizes = np.diff(run_starts, append=len(starts)) + window_size - 1
    parent_ids = parent_ids[run_starts]
    starts = starts[run_starts]
    is_duplicate = is_duplicate[run_starts]
    unresolved_texts = pa.array(
        texts.cut(starts, starts + sizes * ~is_duplicate),
        pa.binary(),
        mask=is_duplicate,
    )

    # Also emit the earliest document of a salted group, since it must still be compared across the other salts.
    should_emit = is_later_doc | chunk["crowded"].to_numpy(zero_copy_only=False)
    spans_per_segment = np.bincount(parent_ids, minlength=len(unique_rows))
    counts = spans_per_segment[segment_ids] * should_emit
    rows = parent_indices(counts)
    span_indices = concat_ranges(
        counts_to_offsets(spans_per_segment)[segment_ids], counts
    )
    doc_offsets = (
        chunk["base"].to_numpy()[rows]
        + (starts - texts.offsets[parent_ids])[span_indices]
    )
    return (
        doc_ids[rows],
        doc_offsets,
        doc_offsets + sizes[span_indices],
        unresolved_texts.take(span_indices),
    )


def _find_matches(
    fragments: DataFrame, shared: DataFrame, window_size: int
) -> DataFrame:
    exploded = fragments.join(shared, ["doc_id", "base"]).select(
        "doc_id", "base", "text", inline("stretches")
    )
    text = substring("text", col("start") + 1, col("windows") + window_size - 1)
    segments = exploded.select(
        "family", "doc_id", "crowded", expr("base + start AS base"), text.alias("text")
    )
    sorted_df = segments.repartition("family").sortWithinPartitions("family", "doc_id")
    return map_chunks(
        sorted_df,
        lambda c: _match_groups(c, window_size),
        _MATCH_SCHEMA,
        _CHUNK_BYTES,
        together="family",
    )


def repeated_byte_spans(
    documents: DataFrame,
    min_bytes: int = 50,
    max_docs_per_salt: int = MAX_DOCS_PER_SALT,
) -> DataFrame:
    """Return each document's UTF-8 byte ``spans`` covering substrings of ``min_bytes`` also found in a lower ``doc_id``.

    Bytes are compared exactly. At most ``max_docs_per_salt`` documents sharing a passage are compared in one group, so
    each pass reduces the copies of a very common passage by roughly that factor.
    """
    if min_bytes < 1 or max_docs_per_salt < 2:
        raise ValueError("min_bytes must be positive and crowd at least 2")
    with scratch_tables(documents.sparkSession) as store:
        unique_docs, pending_bytes, duplicates = split_exact_duplicates(
            select_documents_with_id(documents), store
        )
        fragments = unique_docs.select(
            "doc_id", col("text").cast("binary"), lit(0).alias("base")
        )
        ngram_size, pass_results = max(1, min_bytes * 16 // 25), []
        while pending_bytes or not pass_results:
            anchor_config = AnchorConfig(
                min_bytes, ngram_size, by_words=False, seed=len(pass_results)
            )
            shared = store(
                shared_stretches(
                    fragments, pending_bytes, anchor_config, max_docs_per_salt
                )
            )
            pass_results.append(store(_find_matches(fragments, shared, min_bytes)))
            fragments = (
                pass_results[-1]
                .where("text IS NOT NULL")
                .select("doc_id", "text", col("start").alias("base"))
            )
            pending_bytes, ngram_size = total_text_bytes(fragments), min_bytes
        matched_spans = union_all(pass_results).where("text IS NULL").drop("text")
        full_doc_spans = duplicates.where(col("size") >= min_bytes).selectExpr(
            "doc_id", "0 AS start", "size AS end"
        )
        return stored(
            spans_by_document(matched_spans.unionByName(full_doc_spans)), "spans"
        )


def _remove_byte_spans(text: bytes, spans: Iterable[Span]) -> tuple:
    merged_spans = merged(spans, len(text))
    parts = between(text, merged_spans)
    remaining = b"".join(parts)
    decoded_text = (
        "".join(part.decode(errors="ignore") for part in parts)
        if merged_spans
        else None
    )
    return (
        decoded_text,
        len(text),
        len(text) - len(remaining),
        hashlib.sha256(remaining).hexdigest(),
        merged_spans,
    )


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    max_docs_per_salt: int = MAX_DOCS_PER_SALT,
) -> DataFrame:
    """Remove ``repeated_byte_spans`` from each document. Repeats within a document or its duplicate rows are preserved.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (the merged byte ranges) and ``kept_sha256`` (the hash of the remaining
    bytes), replacing any columns with these names. Partial characters at span boundaries are also dropped from the new
    ``text``, so it is valid UTF-8. It may become empty; null text stays null.
    """
    schema = f"text string, n_bytes bigint, n_removed bigint, kept_sha256 string, removed {SPANS_TYPE}"
    return remove_spans(
        documents,
        repeated_byte_spans(documents, min_bytes, max_docs_per_salt),
        _remove_byte_spans,
        schema,
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that occurs in an earlier document and return per-document removal statistics."""
    cleaned = remove_repeated_bytes(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_spans = size("removed").cast("bigint").alias("n_spans")
    return cleaned.select("doc_id", "n_bytes", "n_removed", n_spans, "kept_sha256")
