"""Readers for the corpus tables in a data directory, plus shared helpers and scratch storage for the operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, crc32, lit, octet_length

from homestage.functions.fingerprints import digest
from homestage.operators.joins import lookup
from homestage.runtime import spooled, repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# A broadcast hash table with this many ids takes about 64 MB.
_MOST_BROADCAST_IDS = 2_000_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

T = TypeVar("T")
Store = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def select_documents_with_id(
    documents: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, dropping rows with a null ``doc_id``."""
    return select_id_and_text(documents, *extra_cols).where(col("doc_id").isNotNull())


def _join_on_ids(documents: DataFrame, other: DataFrame, how: str) -> DataFrame:
    ids = other.select("doc_id")
    if ids.count() <= _MOST_BROADCAST_IDS:
        ids = F.broadcast(ids)
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], how)


def exclude_by_ids(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join on ``doc_id`` with materialized ``excluded_ids``, broadcast if small to avoid shuffling text."""
    return _join_on_ids(documents, excluded_ids, "left_anti")


def filter_by_ids(documents: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Semi-join on ``doc_id`` with materialized ``included_ids``, broadcast if small to avoid shuffling text."""
    return _join_on_ids(documents, included_ids, "left_semi")


def split_exact_duplicates(
    documents: DataFrame, store: Store
) -> tuple[DataFrame, int, DataFrame]:
    """Return the documents deduplicated by exact text, an upper bound on their size in bytes, and the duplicates.

    Each duplicate has its ``doc_id``, its ``size`` in bytes, and an ``original_id``: the lowest id whose text has the
    same SHA-256. An id with conflicting texts is treated as neither a duplicate nor an original.
    """
    text = coalesce("text", lit(""))
    hashed = store(
        documents.select(
            "doc_id", digest(text).alias("content"), octet_length(text).alias("size")
        )
    )
    agg_exprs = (
        F.min("content").alias("content"),
        F.max("content").alias("last"),
        F.max("size").alias("size"),
    )
    consistent_ids = hashed.groupBy("doc_id").agg(*agg_exprs).where("content = last")
    originals = consistent_ids.groupBy("content").agg(
        F.min("doc_id").alias("original_id"), count("*").alias("holders")
    )
    duplicates = lookup(
        consistent_ids, originals.where("holders > 1"), ["content"], "inner"
    ).where("doc_id > original_id")
    duplicates = store(duplicates.select("doc_id", "original_id", "size"))
    total_bytes = (
        hashed.select("size")
        .union(duplicates.select(-col("size")))
        .agg(F.sum("size"))
        .first()[0]
    )
    return exclude_by_ids(documents, duplicates), total_bytes or 0, duplicates


def total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value with cloudpickle to include class definitions that executors may be unable to import."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame as a table on shared storage. The tables are deleted on exit.

    A materialized step no longer needs its shuffle files, so within this context Spark deletes them after each step
    instead of waiting for garbage collection.
    """
    with ExitStack() as stack:
        stack.callback(
            spark.conf.set, _SHUFFLE_CLEANUP, spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        yield lambda df: stack.enter_context(spooled(df))
