"""Upserts into catalog tables whose format supports ``MERGE INTO``, such as Delta Lake or Apache Iceberg."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from homestage.functions.columns import quoted


def merge_into_catalog(
    source: DataFrame, table: str, keys: Sequence[str], table_format: str
) -> None:
    """Upsert ``source`` into ``table``, creating the table if needed. Empty input is a no-op.

    ``source`` must have one row per key. Key matching is null-safe, and matched rows are fully overwritten.
    """
    if source.isEmpty():
        return
    if not source.sparkSession.catalog.tableExists(table):
        source.write.saveAsTable(table, table_format)
        return
    merge_condition = " AND ".join(
        f"{table}.{quoted(key)} <=> incoming.{quoted(key)}" for key in keys
    )
    merge_writer = source.alias("incoming").mergeInto(table, expr(merge_condition))
    merge_writer.whenMatched().updateAll().whenNotMatched().insertAll().merge()
