"""Compute global running totals without moving the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from homestage.llm.corpus import Store


def with_exclusive_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    store: Store,
) -> DataFrame:
    """Add a column for each entry in ``values`` with its sum over all preceding rows, sorted by ``order_by``.

    ``order_by`` must have no ties. Rows are range-partitioned, and each partition offsets its local running sums by
    the totals of the preceding partitions. The partitioned data is materialized first because Spark resamples the
    range boundaries on each evaluation. The offsets have one row per shuffle partition, so they can be broadcast.
    """

    def sum_preceding(value: Column | str, window: Window) -> Column:
        return coalesce(
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    partitioned = store(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = totals.withColumns(
        {name: sum_preceding(name, Window.orderBy("_range")) for name in values}
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    running_totals = {
        name: col(name) + sum_preceding(value, partition_window)
        for name, value in values.items()
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )
