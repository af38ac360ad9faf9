"""Publish only the rows that a load inserted or updated, instead of exporting all eight tables downstream."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_json

from homestage.functions.columns import struct_of
from homestage.model.formats import NUMBERED_LISTINGS
from homestage.operators.joins import union_all
from homestage.plans.staging import seed_warehouse
from homestage.runtime import run_concurrently, work_folder
from homestage.sources.datasets import read_listings
from homestage.sources.tables import Merge


def publish_changes(merges: Mapping[str, Merge], root: str) -> DataFrame:
    """Write each table's changed rows to ``<root>/<table>``, then read them back and list them by table and key."""

    def publish_table(table_name: str, merge: Merge) -> DataFrame:
        changes = merge.changed_rows()
        changes.write.parquet(f"{root}/{table_name}")
        published = merge.table.spark.read.schema(changes.schema).parquet(
            f"{root}/{table_name}"
        )
        key = to_json(struct_of(merge.table.keys), {"ignoreNullFields": "false"})
        return published.select(
            lit(table_name).alias("table_name"),
            key.alias("row_key"),
            "change",
            "changed_columns",
        )

    spark = next(iter(merges.values())).table.spark
    return union_all(
        run_concurrently(
            spark, *(partial(publish_table, *entry) for entry in merges.items())
        )
    )


def load_change_feed(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Load all listings into a copy of the warehouse and publish the inserted and updated rows."""
    root = work_folder(spark, "change-feed")
    warehouse = seed_warehouse(spark, data_dir, root)
    merges = warehouse.load(
        read_listings(spark, data_dir), NUMBERED_LISTINGS.precedence()
    )
    return publish_changes(merges, export_dir or f"{root}/changes")
