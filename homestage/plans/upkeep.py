"""Warehouse maintenance between loads: catalog registration, compaction and schema evolution."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, substring

from homestage.functions.columns import quoted, struct_of
from homestage.functions.fingerprints import digest, row_json
from homestage.model.formats import (
    NUMBERED_LISTINGS,
    PAGED_LISTINGS,
    AddedColumn,
    FeedFormat,
)
from homestage.model.tables import PROPERTIES, add_columns
from homestage.operators import envelopes
from homestage.operators.cutoff import fixed_cutoff
from homestage.operators.joins import null_safe_join, union_all
from homestage.operators.normalize import Entity
from homestage.plans.curation import curate
from homestage.plans.records import parse_pages
from homestage.plans.staging import seed_warehouse, stage_curated
from homestage.plans.warehouse import Warehouse, merge_report, build_merge_source
from homestage.runtime import checkpoint, run_concurrently, spooled, work_folder
from homestage.sources.datasets import read_listings, read_pages
from homestage.sources.folders import Folder
from homestage.sources.tables import Merge
from homestage.sources.zones import Zone, curated_zone, quarantine_zone

MONTH_STARTS = (date(2024, 2, 1), date(2024, 3, 1))
ENERGY_COLUMNS = (
    AddedColumn("energy_grade", "energy.grade", "string"),
    AddedColumn("energy_solar", "energy.solar", "boolean"),
)


def split_by_period(
    listings: DataFrame, period_starts: Sequence[date]
) -> list[DataFrame]:
    """Split listings by batch date at each period start, including the period before the first."""
    bounds = [
        lit(True),
        *(col("batch_date") >= start for start in period_starts),
        lit(False),
    ]
    return [
        listings.where(started & ~ended) for started, ended in zip(bounds, bounds[1:])
    ]


def compact_and_verify(warehouse: Warehouse) -> DataFrame:
    """Compact every table and report row counts, file counts and any changes to the data.

    ``changed_rows`` counts rows visible only before or only after compaction, compared by a hash of all columns.
    """
    spark = warehouse.spark

    def compact_table(entity: Entity) -> DataFrame:
        table = warehouse.table(entity).as_stored()
        folder = Folder(spark, table.path)

        def read_row_hashes(weight: int) -> DataFrame:
            df = table.read()
            return df.select(
                digest(row_json(df.columns)).alias("row"), lit(weight).alias("weight")
            )

        files_before = len(folder.data_files())
        with spooled(read_row_hashes(1)) as before:
            table.compact()
            reader = spark.read.schema(table.schema).option("recursiveFileLookup", True)
            row_diffs = (
                before.union(read_row_hashes(-1))
                .groupBy("row")
                .agg(F.sum("weight").alias("balance"))
            )
            counts = {
                "live_rows": before.count(),
                "stored_rows": (
                    reader.parquet(table.path).count() if folder.exists() else 0
                ),
                "changed_rows": row_diffs.where("balance != 0").count(),
                "files_before": files_before,
                "files_after": len(folder.data_files()),
            }
        metric_columns = [
            lit(count).cast("bigint").alias(name) for name, count in counts.items()
        ]
        return spark.range(0, 1, 1, 1).select(
            lit(entity.name).alias("table_name"), *metric_columns
        )

    return union_all(
        run_concurrently(
            spark, *(partial(compact_table, entity) for entity in warehouse.entities)
        )
    )


def backfill_added_columns(
    warehouse: Warehouse,
    entity: Entity,
    curated: Zone,
    feed_format: FeedFormat,
    dates: Sequence[date] | None = None,
    feeds: Sequence[str] | None = None,
) -> Merge:
    """Backfill added columns from previously loaded curated batches. ``entity`` must already declare the columns.

    A stored row is updated from the highest-precedence record for its key, and only if all other columns match.
    The backfill therefore never changes other values or inserts keys.
    """
    table = warehouse.table(entity)
    added_columns = [column.name for column in feed_format.added_columns]
    other_columns = struct_of(
        name for name in entity.columns if name not in added_columns
    )
    source = build_merge_source(
        entity,
        envelopes.accepted(parse_pages(curated.read(dates, feeds), feed_format)),
        feed_format.precedence(),
    )
    joined = null_safe_join(
        source,
        table.read().select(*table.keys, other_columns.alias("_stored")),
        table.keys,
    )
    with spooled(
        joined.where(other_columns == col("_stored")).drop("_stored")
    ) as updates:
        return table.merge(updates)


def hash_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a 128-bit ``key`` hash per row, plus a 64-bit ``row`` hash to distinguish versions of the same key."""
    key_hash = digest(row_json(keys))
    row_hash = digest(row_json(df.columns))
    return df.select(
        substring(key_hash, 1, 16).alias("key"), substring(row_hash, 1, 8).alias("row")
    )


def merge_registered_tables(
    spark: SparkSession, data_dir: str, period_starts: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Register a copy of the warehouse once, load the listings month by month, and count rows through the catalog.

    Each registered table is read once per load. Only key and row hashes are kept for comparison with the next load.
    """
    warehouse = seed_warehouse(spark, data_dir, work_folder(spark, "served"))
    database = f"staging_{uuid.uuid4().hex}"
    warehouse.register(database)
    exit_stack = ExitStack()

    def snapshot_hashes(entity: Entity) -> DataFrame:
        df = spark.table(f"{database}.{quoted(entity.name)}")
        return exit_stack.enter_context(spooled(hash_rows(df, entity.keys)))

    def compare_snapshots(
        entity: Entity, before: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        after = snapshot_hashes(entity)
        counts = after.join(
            before.withColumnRenamed("row", "old").hint("merge"), "key", "left"
        ).select(
            lit(entity.name).alias("table_name"),
            F.count("*").alias("row_count"),
            count_if(col("row") != col("old")).alias("changed"),
        )
        return after, checkpoint(counts)

    with exit_stack:
        loads, snapshots = [], run_concurrently(
            spark, *(partial(snapshot_hashes, entity) for entity in warehouse.entities)
        )
        for listings in split_by_period(read_listings(spark, data_dir), period_starts):
            merges = warehouse.load(listings, NUMBERED_LISTINGS.precedence())
            jobs = (
                partial(compare_snapshots, entity, before)
                for entity, before in zip(warehouse.entities, snapshots)
            )
            snapshots, counts = zip(*run_concurrently(spark, *jobs))
            loads.append((merges, union_all(counts)))
    reports = (
        counts.join(merge_report(merges), "table_name").withColumn(
            "load_no", lit(load_no)
        )
        for load_no, (merges, counts) in enumerate(loads, start=1)
    )
    return union_all(reports).selectExpr(
        "load_no", "table_name", "row_count", "changed", "inserted", "updated matched"
    )


def compact_warehouse(
    spark: SparkSession, data_dir: str, period_starts: Sequence[date] = MONTH_STARTS
) -> DataFrame:
    """Load the listings month by month into a copy of the warehouse, and compact it before the last month."""
    warehouse = seed_warehouse(spark, data_dir, work_folder(spark, "compaction"))
    *earlier_periods, last_period = split_by_period(
        read_listings(spark, data_dir), period_starts
    )
    for listings in earlier_periods:
        warehouse.load(listings, NUMBERED_LISTINGS.precedence())
    report = compact_and_verify(warehouse)
    final_counts = merge_report(
        warehouse.load(last_period, NUMBERED_LISTINGS.precedence())
    )
    return report.join(
        final_counts.select("table_name", col("rows_after").alias("final_rows")),
        "table_name",
    )


def evolve_table_schema(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[AddedColumn] = ENERGY_COLUMNS,
    migration_date: date = date(2024, 4, 6),
) -> DataFrame:
    """Load logged pages into a copy of the properties table, adding and backfilling columns at ``migration_date``."""
    root = work_folder(spark, "evolution")
    pages = read_pages(spark, data_dir)
    curated = curated_zone(spark, f"{root}/curated")
    parse_quarantine = quarantine_zone(spark, f"{root}/unreadable")
    type_quarantine = quarantine_zone(spark, f"{root}/mistyped")
    _, warehouse = run_concurrently(
        spark,
        lambda: curate(pages, curated, parse_quarantine, fixed_cutoff(None)),
        lambda: seed_warehouse(spark, data_dir, root, [PROPERTIES]),
    )
    dates = [
        row.batch_date
        for row in curated.files().select("batch_date").distinct().collect()
    ]
    earlier_dates = [day for day in dates if day < migration_date]
    later_dates = [day for day in dates if day >= migration_date]
    stage_curated(curated, warehouse, type_quarantine, earlier_dates)

    evolved_entity = add_columns(PROPERTIES, columns)
    feed_format = replace(PAGED_LISTINGS, added_columns=tuple(columns))
    warehouse = replace(warehouse, entities=[evolved_entity])
    backfill_added_columns(
        warehouse, evolved_entity, curated, feed_format, earlier_dates
    )
    stage_curated(curated, warehouse, type_quarantine, later_dates, form=feed_format)
    added_columns = [quoted(column.name) for column in columns]
    return (
        warehouse.table(evolved_entity)
        .read()
        .select(*evolved_entity.keys, "listing_id", "last_update", *added_columns)
    )
