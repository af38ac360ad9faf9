"""Detect missing batches and volume anomalies per feed. The load itself treats an empty batch as normal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    get,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    when,
)

from homestage.model.deliveries import batch_date_range
from homestage.sources.datasets import read_listings

BASELINE_DAYS = 7
VOLUME_FACTOR = 2


def daily_volumes(listings: DataFrame) -> DataFrame:
    """Count each feed's records per day from its first batch to the latest batch of any feed, zero-filling gaps."""
    _, latest_date = batch_date_range(listings)
    batches = listings.groupBy("feed", col("batch_date").alias("delivered")).agg(
        count("*").alias("records")
    )
    next_batch = lead("delivered").over(Window.partitionBy("feed").orderBy("delivered"))
    date_ranges = batches.withColumn(
        "until", coalesce(date_sub(next_batch, 1), lit(latest_date))
    )
    date_spine = date_ranges.withColumn(
        "batch_date", explode(sequence("delivered", "until"))
    )
    return date_spine.selectExpr(
        "feed", "batch_date", "if(batch_date = delivered, records, 0) AS records"
    )


def flag_volume_anomalies(
    volumes: DataFrame, days: int = BASELINE_DAYS, factor: float = VOLUME_FACTOR
) -> DataFrame:
    """Add a baseline (``usual``, the median of the preceding ``days`` days) and a ``verdict`` to ``daily_volumes``.

    The verdict is 'missing' for no records, 'low' or 'high' when over ``factor`` times off the baseline, and 'ok'
    otherwise. A feed's first ``days`` days have no baseline, so they are never flagged as low or high.
    """
    trailing_window = (
        Window.partitionBy("feed").orderBy("batch_date").rowsBetween(-days, -1)
    )
    recent_counts = sort_array(collect_list("records").over(trailing_window))
    median = (get("recent", (days - 1) // 2) + get("recent", days // 2)) / 2
    record_count = col("records")
    baseline = col("usual")
    status = (
        when(record_count == 0, "missing")
        .when(record_count * factor < baseline, "low")
        .when(record_count > baseline * factor, "high")
        .otherwise("ok")
    )
    with_baseline = volumes.withColumn("recent", recent_counts).withColumn(
        "usual", when(size("recent") == days, median)
    )
    return with_baseline.withColumn("verdict", status).drop("recent")


def batch_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's daily record count with the preceding week's median, including days without a batch."""
    return flag_volume_anomalies(daily_volumes(read_listings(spark, data_dir)))
