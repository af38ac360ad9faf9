"""Count tokens once and derive all document length statistics from the histogram.

A corpus of ``n`` tokens has fewer than ``sqrt(2n) + 1`` distinct lengths, so the histogram is both exact and small.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, make_valid_utf8

from homestage.llm.corpus import read_documents, scratch_tables
from homestage.llm.running_totals import with_exclusive_running_totals
from homestage.runtime import stored

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other characters and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The tokenizer's built-in regex engine overflows its stack on a run of a million spaces.
_LONG_TEXT = 500_000


def read_ranks(vocabulary: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a BPE rank file, defaulting to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``."""
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Give the path of a vocabulary, or set TOKENIZER_DIR.")
    lines = (
        Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def token_counter(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Callable[[str], int]:
    """Return a token counting function. Very long texts are pre-split with ``regex``, which gives the same count."""

    @cache
    def get_encoder(pat_str: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "given", pat_str=pat_str, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def count_tokens(text: str) -> int:
        if len(text) < _LONG_TEXT:
            return len(get_encoder(pattern)(text))
        encode_piece = get_encoder("(?s).+")
        return sum(
            len(encode_piece(piece[0])) for piece in regex.finditer(pattern, text)
        )

    return count_tokens


def encoded_lengths(
    documents: DataFrame, vocabulary: str | None = None, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` (0 for null text) for each row. Only the driver reads the vocabulary file."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def compute_lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = token_counter(ranks.value, pattern)
        for batch in batches:
            lengths = [count_tokens(text.as_py() or "") for text in batch["text"]]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": pa.array(lengths, pa.int64())}
            )

    texts = documents.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(compute_lengths, "doc_id bigint, n_tokens bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Return the row count (``documents``) and reverse cumulative sums for each distinct ``n_tokens``.

    ``documents_from`` and ``tokens_from`` cover this length and all greater ones. With this length as the context
    limit, ``truncated_tokens`` is the corpus size after truncation and ``quantile`` the fraction of documents that fit.
    """
    tokens = col("n_tokens") * col("documents")
    with scratch_tables(lengths.sparkSession) as store:
        counts = store(lengths.groupBy("n_tokens").agg(count("*").alias("documents")))
        total_documents, total_tokens = counts.agg(
            F.sum("documents"), F.sum(tokens)
        ).first()
        sum_columns = {"documents_from": col("documents"), "tokens_from": tokens}
        histogram = (
            with_exclusive_running_totals(
                counts, [desc("n_tokens")], sum_columns, store
            )
            .withColumns(
                {name: col(name) + row_value for name, row_value in sum_columns.items()}
            )
            .withColumn("total_documents", lit(total_documents).cast("bigint"))
            .withColumn("total_tokens", lit(total_tokens).cast("bigint"))
            .withColumn(
                "truncated_tokens",
                expr("total_tokens - tokens_from + n_tokens * documents_from"),
            )
            .withColumn(
                "quantile",
                expr(
                    "(total_documents - documents_from + documents) / total_documents"
                ),
            )
        )
        return stored(histogram, "lengths")


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` that fits at least that share of documents."""
    exploded = histogram.withColumn(
        "share", explode(lit([float(p) for p in probabilities]))
    )
    return (
        exploded.where("quantile >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count the ``truncated_documents`` and all tokens retained (``truncated_tokens``)."""

    def total_over_limit(suffix_sum: str) -> str:
        return f"max(if(n_tokens > context_limit, {suffix_sum}, 0))"

    retained_sql = f"max(total_tokens) - {total_over_limit('tokens_from')} + context_limit * {total_over_limit('documents_from')}"
    by_limit = histogram.withColumn(
        "context_limit", explode(lit(list(limits)))
    ).groupBy("context_limit")
    n_truncated = expr(total_over_limit("documents_from"))
    return by_limit.agg(
        n_truncated.alias("truncated_documents"),
        expr(retained_sql).alias("truncated_tokens"),
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count documents by token length, with the totals and quantile for each length as a context limit."""
    return length_histogram(
        encoded_lengths(read_documents(spark, data_dir), vocabulary)
    )
