"""Merge variants for the properties table: dry run, conditional upsert and backfill."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from homestage.functions.columns import struct_of
from homestage.model.deliveries import ARRIVAL_ORDER, update_time
from homestage.model.formats import NUMBERED_LISTINGS
from homestage.model.tables import PROPERTIES
from homestage.operators.joins import null_safe_join
from homestage.plans.staging import seed_warehouse
from homestage.plans.warehouse import Warehouse, build_merge_source
from homestage.runtime import checkpoint, work_folder
from homestage.sources.datasets import read_listings, read_table
from homestage.sources.tables import KeyedTable, Merge

KEYS = PROPERTIES.keys


def preview_merge(listings: DataFrame, target: DataFrame) -> DataFrame:
    """Classify each row that a load would merge as 'insert', 'update' or 'same'."""
    values = struct_of(name for name in PROPERTIES.columns if name not in KEYS)
    source = build_merge_source(PROPERTIES, listings, NUMBERED_LISTINGS.precedence())
    joined = null_safe_join(
        source.select(*KEYS, values.alias("new")),
        target.select(*KEYS, values.alias("old")),
        KEYS,
        "left",
    )
    action = when(col("old").isNull(), "insert").when(col("old") == col("new"), "same")
    return joined.select(
        *KEYS,
        action.otherwise("update").alias("action"),
        col("old.prop_status").alias("old_status"),
        col("new.prop_status").alias("new_status"),
    )


def merge_unless_older(table: KeyedTable, source: DataFrame, version: Column) -> Merge:
    """Upsert the ``source`` rows whose ``version`` is at least the target row's. Null counts as oldest."""
    target_versions = table.read().select(*table.keys, version.alias("_stored"))
    joined = null_safe_join(source, target_versions, table.keys, "left")
    return table.merge(
        checkpoint(joined.where(col("_stored").isNull() | (version >= col("_stored"))))
    )


def backfill(
    warehouse: Warehouse, listings: DataFrame, start_date: date, end_date: date
) -> dict[str, Merge]:
    """Reload the batches in an inclusive date range, overwriting matching rows even if they are newer."""
    batches = listings.where(col("batch_date").between(start_date, end_date))
    return warehouse.load(batches, NUMBERED_LISTINGS.precedence())


def trace_merge(merge: Merge, *columns: str) -> DataFrame:
    """Return the properties table right after ``merge``, with each row's ``origin`` and previous update time."""
    values = struct(*columns, update_time())
    before = merge.rows_before().select(
        struct_of(KEYS).alias("key"), values.alias("old")
    )
    merged = merge.merged_rows().select(
        struct_of(KEYS).alias("key"), values.alias("new")
    )
    origin = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("updated")
    )
    joined = before.join(merged, "key", "full").withColumn(
        "now", coalesce("new", "old")
    )
    return joined.select(
        "key.*",
        "now.*",
        origin.alias("origin"),
        col("old.update_time").alias("time_before"),
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of all listings, showing which property rows would be inserted, updated or unchanged."""
    return preview_merge(
        read_listings(spark, data_dir), read_table(spark, data_dir, "staged_properties")
    )


def newer_only_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all listings into a copy of the properties table, skipping records older than the target row."""
    listings = read_listings(spark, data_dir)
    warehouse = seed_warehouse(
        spark, data_dir, work_folder(spark, "newer-only"), [PROPERTIES]
    )
    warehouse.check_overflows(listings)
    latest_rows = build_merge_source(
        PROPERTIES, listings, struct(update_time(), *ARRIVAL_ORDER)
    )
    merge = merge_unless_older(warehouse.table(PROPERTIES), latest_rows, update_time())
    return trace_merge(merge, "last_update", "prop_status", "listing_id").drop(
        "update_time", "time_before"
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 2, 1),
    end_date: date = date(2024, 2, 14),
) -> DataFrame:
    """Load all listings, backfill a date range, and flag the rows rolled back to an older version."""
    listings = read_listings(spark, data_dir)
    warehouse = Warehouse(spark, work_folder(spark, "backfill"), [PROPERTIES])
    warehouse.load(listings, NUMBERED_LISTINGS.precedence())
    backfill_merge = backfill(warehouse, listings, start_date, end_date)[
        PROPERTIES.name
    ]
    return trace_merge(backfill_merge, "prop_status", "last_update").select(
        *KEYS,
        "prop_status",
        "last_update",
        (col("origin") != "kept").alias("reloaded"),
        coalesce(col("update_time") < col("time_before"), lit(False)).alias(
            "rolled_back"
        ),
    )
