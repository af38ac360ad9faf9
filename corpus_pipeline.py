"""Build a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a SparkSession, the previous stage's output and the data directory, and preserves all input
columns. Every stage handles empty input, nulls in any column and duplicate rows. Rows with a null ``doc_id`` pass
through unchanged until the mixing stage, which drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from homestage.functions.columns import quoted
from homestage.llm.corpus import read_table
from homestage.llm.curriculum import (
    assign_schedules_round_robin,
    plan_curriculum,
    apply_curriculum,
)
from homestage.llm.decontamination import drop_contaminated
from homestage.llm.near_duplicates import drop_near_duplicates
from homestage.llm.quality_outliers import drop_low_quality
from homestage.llm.repeated_bytes import remove_repeated_bytes
from homestage.runtime import repartition_small_scan, stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    return drop_low_quality(repartition_small_scan(docs, "doc_id"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(repartition_small_scan(docs, "doc_id"))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and recompute ``n_chars``. No rows are dropped."""
    packed = repartition_small_scan(docs, "doc_id").select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    n_chars = when(col("n_removed") > 0, length("text").cast("bigint")).otherwise(
        col("rest.n_chars")
    )
    cleaned = remove_repeated_bytes(packed).select(
        "text", col("rest").withField("n_chars", n_chars).alias("rest")
    )
    return cleaned.select("rest.*", "text").select(*map(quoted, docs.columns))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(
        repartition_small_scan(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them into training order."""
    return apply_curriculum(
        docs,
        plan_curriculum(
            repartition_small_scan(docs, "doc_id"), assign_schedules_round_robin(docs)
        ),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_strings),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each stage's output to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
