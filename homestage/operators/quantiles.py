"""Exact medians and percentiles for groups of any size.

Spark's ``percentile`` keeps all of a group's distinct values in one task's memory. This module keeps them as rows:

    value_ranks(prices, ["market"], "price").groupBy("market").agg(median(), percentile(95))
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from homestage.functions.columns import ColumnOrName, as_column
from homestage.operators.sequences import OrderedGroups
from homestage.runtime import checkpoint


def value_ranks(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Build a cumulative histogram with one row per group and distinct non-null ``value``.

    ``weight`` counts the rows with that value, ``below`` those with a smaller value and ``total`` all of them.
    """
    values = df.select(*keys, as_column(value).alias("value")).where(
        col("value").isNotNull()
    )
    histogram = checkpoint(
        values.groupBy(*keys, "value").agg(count("*").alias("weight"))
    )
    groups = OrderedGroups.of(histogram, keys, ["value"])
    return (
        groups.with_sum_before("below", "weight")
        .with_total("total", F.sum("weight"))
        .rows()
    )


def _value_at(rank: Column, condition: Column | None) -> Column:
    """Return the value at the 1-based ``rank`` in a group's ascending order."""
    contains_rank = (col("below") < rank) & (rank <= col("below") + col("weight"))
    return F.max(
        when(
            contains_rank if condition is None else condition & contains_rank,
            col("value"),
        )
    )


def median(condition: Column | None = None) -> Column:
    """Aggregate ``value_ranks`` to the median, averaging the two middle values for an even count.

    ``condition`` selects one of several ranked groups that are aggregated into the same output row.
    """
    lower = _value_at(expr("(total + 1) DIV 2"), condition)
    upper = _value_at(expr("total DIV 2 + 1"), condition)
    return (lower.cast("double") + upper.cast("double")) / 2


def percentile(percent: int, condition: Column | None = None) -> Column:
    """Aggregate ``value_ranks`` to the nearest-rank percentile: the smallest value >= ``percent`` % of the values."""
    return _value_at(
        expr(f"greatest((total * {percent:d} + 99) DIV 100, 1)"), condition
    )


def value_count(condition: Column | None = None) -> Column:
    """Aggregate ``value_ranks`` to the number of values, including duplicates."""
    return F.sum(
        "weight" if condition is None else when(condition, col("weight")).otherwise(0)
    )
