"""Deduplication and top-N per key. Rows are also reduced before the shuffle, so hot keys add no extra cost."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from homestage.functions.columns import ColumnOrName, as_column, quoted, struct_of


def _deduplicate(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    aggregates: dict[str, Column],
) -> DataFrame:
    columns = df.columns
    selected = agg_func(
        struct_of(name for name in columns if name not in keys), struct(*order_by)
    ).alias("_chosen")
    aggregated = df.groupBy(*keys).agg(
        selected, *(expr.alias(name) for name, expr in aggregates.items())
    )
    select_exprs = [
        quoted(name) if name in keys else f"_chosen.{quoted(name)}" for name in columns
    ]
    return aggregated.selectExpr(*select_exprs, *map(quoted, aggregates))


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ascending ``order_by``. Nulls sort first, and null keys are grouped together.

    ``aggregates`` are computed over all of the key's rows in the same pass.
    """
    return _deduplicate(max_by, df, keys, order_by, aggregates)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``. Nulls sort first; see ``nulls_last``."""
    return _deduplicate(min_by, df, keys, order_by, aggregates)


def nulls_last(column: ColumnOrName) -> Column:
    """Build an ascending sort key that orders nulls last."""
    return struct(as_column(column).isNull(), as_column(column))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark plans this as a window group limit, which each task applies before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)
