"""Mix sources according to target weights that change during training, using only built-in Spark functions.

A source's ``schedule`` lists its weights at evenly spaced points from the start to the end of training, with linear
interpolation in between. Its integral is the source's cumulative demand for words. Each source's documents are ordered
randomly, and each document is scheduled at the moment the cumulative demand reaches its midpoint. Sorting all
documents by that moment produces a stream whose mixture follows the schedules throughout training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from homestage.llm.corpus import (
    select_documents_with_id,
    read_documents,
    read_table,
    scratch_tables,
)
from homestage.llm.running_totals import with_exclusive_running_totals
from homestage.llm.texts import WORD_PATTERN
from homestage.operators.joins import null_safe_join
from homestage.runtime import stored

# Decreasing, constant and increasing schedules, with mean weights of 5, 2 and 1.
DEFAULT_SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0), (0.25, 0.75, 2.25))


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES
) -> DataFrame:
    """Assign a ``schedule`` to each ``source`` round-robin, ordering sources by code point with nulls last."""
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    sources = documents.select(col("source").cast("string")).distinct()
    with scratch_tables(documents.sparkSession) as store:
        ranked = with_exclusive_running_totals(
            sources, [asc_nulls_last("source")], {"rank": lit(1)}, store
        )
        schedule = get(schedule_array, (col("rank") % len(schedules)).cast("int"))
        return stored(ranked.select("source", schedule.alias("schedule")), "schedules")


def _with_cumulative_demand(schedules: DataFrame) -> DataFrame:
    """Add the cumulative ``demand`` at each schedule point (trapezoidal rule) and the mean ``weight``."""
    validated = """CASE WHEN NOT coalesce(size(schedule) > 0 AND forall(schedule, w -> w >= 0), false)
                      THEN raise_error('A schedule needs weights, none of them null or negative')
                      WHEN size(schedule) = 1 THEN concat(schedule, schedule) ELSE schedule END"""
    integral = "aggregate(slice(schedule, 1, i + 1), 0D, (a, b) -> a + b) - (schedule[0] + w) / 2"
    return (
        schedules.groupBy("source")
        .agg(F.max(expr(validated).cast("array<double>")).alias("schedule"))
        .withColumn("demand", expr(f"transform(schedule, (w, i) -> {integral})"))
        .withColumn("weight", expr("element_at(demand, -1) / (size(demand) - 1)"))
    )


def _target_word_count(sources: DataFrame, share: float, max_epochs: float) -> Column:
    """Allocate words to sources in proportion to weight, redistributing any excess over a source's cap."""
    cap = max_epochs * col("source_size").cast("double")
    weight = coalesce("weight", lit(0.0))
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = words_per_weight * weight > cap
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            share * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(cap, words_per_weight * weight)
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def _inverse_demand(word_count: Column) -> Column:
    """Return the training progress (0 to 1) at which a source has consumed ``word_count`` of its ``target`` words."""
    demand = col("demand")
    num_segments = size("demand") - 1
    level = word_count / col("target") * demand[num_segments]
    segment = least(size(F.filter(demand, lambda x: x <= level)), num_segments) - 1
    remainder = level - demand[segment]
    start_weight = col("schedule")[segment]
    end_weight = col("schedule")[segment + 1]
    weight = sqrt(
        greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * remainder,
            lit(0.0),
        )
    )
    return (
        segment + coalesce(try_divide(2 * remainder, start_weight + weight), lit(0.0))
    ) / num_segments


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch, plus a row with a null ``epoch`` for each unsampled document.

    The mixture has ``share`` times the corpus word count. Each ``source`` is sampled to within half a document of its
    ``target``, which is capped at ``max_epochs`` times its ``source_size``. Each sample has a ``moment`` (training
    progress from 0 to 1) and a ``position`` (the total ``size``, in words, of all preceding samples).

    A null source is treated as its own source. Documents with no words, or whose source has no schedule, are never
    sampled. Rows are deduplicated by id, and null ids are dropped. The result depends on ``seed``, not on partitioning.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = select_documents_with_id(
        documents, col("source").cast("string")
    ).withColumn("size", word_count)
    with scratch_tables(documents.sparkSession) as store:
        doc_sizes = store(
            doc_sizes.groupBy("doc_id").agg(
                F.min("source").alias("source"), F.max("size").alias("size")
            )
        )
        sampling_order = ["source", xxhash64("doc_id", lit(seed)), "doc_id"]
        doc_offsets = store(
            with_exclusive_running_totals(
                doc_sizes, sampling_order, {"before": col("size")}, store
            )
        )
        sources = doc_offsets.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.min("before").alias("first")
        )
        sources = store(
            null_safe_join(
                sources, _with_cumulative_demand(schedules), ["source"], "left"
            )
        )
        doc_offsets = null_safe_join(
            doc_offsets,
            sources.withColumn(
                "target", _target_word_count(sources, share, max_epochs)
            ),
            ["source"],
        )

        midpoint = col("before") - col("first") + col("size") / 2
        num_epochs = ceil(try_divide(col("target") - midpoint, "source_size")).cast(
            "int"
        )
        epoch = explode_outer(
            when((col("size") > 0) & (num_epochs > 0), sequence(lit(0), num_epochs - 1))
        )
        moment = when(
            col("epoch").isNotNull(),
            _inverse_demand(col("epoch") * col("source_size") + midpoint),
        )
        samples = doc_offsets.withColumn("epoch", epoch).withColumn("moment", moment)
        samples = store(
            samples.select(
                "doc_id", "source", "size", "source_size", "target", "epoch", "moment"
            )
        )
        training_order = ["moment", "doc_id", "epoch"]
        positioned = with_exclusive_running_totals(
            samples.where("epoch IS NOT NULL"),
            training_order,
            {"position": col("size")},
            store,
        )
        return stored(
            positioned.unionByName(
                samples.where("epoch IS NULL"), allowMissingColumns=True
            ),
            "curriculum",
        )


def apply_curriculum(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one document row per sample in the plan, sorted by ``position`` within and across partitions.

    The plan's ``epoch``, ``moment`` and ``position`` overwrite any existing columns with those names.
    """
    plan_cols = ("epoch", "moment", "position")
    samples = plan.where("epoch IS NOT NULL").select("doc_id", *plan_cols)
    sampled_docs = (
        documents.drop(*plan_cols)
        .repartition("doc_id")
        .dropDuplicates(["doc_id"])
        .join(samples, "doc_id")
    )
    return sampled_docs.repartitionByRange("position").sortWithinPartitions("position")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with round-robin mean weights of 5, 2 and 1, and report the words sampled from each document."""
    plan = plan_curriculum(
        read_documents(spark, data_dir),
        assign_schedules_round_robin(read_table(spark, data_dir, "documents")),
    )
    return plan.groupBy("doc_id", "size", "source_size", "target").agg(
        (count("epoch") * col("size")).alias("taken"),
        F.min("position").alias("first_position"),
    )
