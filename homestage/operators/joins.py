"""Joins that handle null and skewed keys, and an upsert built on them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, lit, when, zip_with

from homestage.functions.columns import all_not_null, quoted, struct_of


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named key columns using null-safe equality, keeping the left side's key columns.

    Spark reshuffles both sides of such a join, even one that was just grouped by the join keys. Adaptive
    query execution needs that plan shape to split a skewed key across tasks; it cannot do so for a
    plain join against an aggregate. A side that turns out to be small is still broadcast.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_key)}"
        for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed or null, to ``lookup_df``. Null keys never match."""
    return null_safe_join(df, lookup_df.where(all_not_null(*keys)), keys, how)


def filter_by_keys(
    df: DataFrame, increment: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys present in ``increment``, so that later steps scale with the increment's size."""
    return lookup(df, increment.select(*keys).distinct(), keys, "left_semi")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with matched rows fully replaced and new rows inserted. ``source`` must be unique by key."""
    return null_safe_join(target, source.select(*keys), keys, "left_anti").unionByName(
        source
    )


def upsert_changes(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``source`` that would change ``target``, with ``change`` set to 'insert' or 'update'.

    Updates also have ``changed_columns``, a comma-separated list of the columns that differ.
    """
    row_struct = struct_of(source.columns)
    diff_exprs = [
        f"NOT ({quoted(name)} <=> _old.{quoted(name)})" for name in source.columns
    ]
    changed_columns = zip_with(
        expr(f"array({', '.join(diff_exprs)})"), lit(source.columns), when
    )
    is_new = col("_old").isNull()
    change_metadata = {
        "change": when(is_new, "insert").otherwise("update"),
        "changed_columns": when(~is_new, array_join(changed_columns, ",")),
    }
    joined = null_safe_join(
        source, target.select(*keys, row_struct.alias("_old")), keys, "left"
    )
    return (
        joined.where(is_new | (row_struct != col("_old")))
        .withColumns(change_metadata)
        .drop("_old")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
