"""Archive typed listings in a curated zone, from which any batch can be read or staged again."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    to_json,
)

from homestage.functions.columns import struct_of
from homestage.functions.json_text import json_array, json_field
from homestage.model.deliveries import batch_date_range
from homestage.model.formats import NUMBERED_LISTINGS
from homestage.model.listing import DATA_KEY, FOR_SALE
from homestage.operators import envelopes
from homestage.plans.records import parse_pages
from homestage.runtime import work_folder
from homestage.sources.datasets import read_listings
from homestage.sources.zones import BATCH_KEYS, Zone, curated_zone

# Record ids are unique, so an id range bounds the size of each page and of each task's shard of a batch.
IDS_PER_PAGE = 200
PAGES_PER_SHARD = 250


def archive_listings(listings: DataFrame, curated: Zone) -> None:
    """Write listings as JSON envelopes, paginated by id range. Each record keeps its ``record_id``."""
    record_json = to_json(
        struct_of(name for name in listings.columns if name not in BATCH_KEYS)
    )
    records = listings.select(
        *BATCH_KEYS,
        expr(f"record_id DIV {IDS_PER_PAGE * PAGES_PER_SHARD}").alias("share"),
        expr(f"record_id DIV {IDS_PER_PAGE}").alias("page"),
        "record_id",
        record_json.alias("record"),
    )
    body = concat(lit(f'{{"{DATA_KEY}":'), json_array(collect_list("record")), lit("}"))
    pages = records.repartition(*BATCH_KEYS, "share").groupBy(
        *BATCH_KEYS, "share", "page"
    )
    curated.write(
        pages.agg(F.min("record_id").alias("response_id"), body.alias("body"))
    )


def read_batch(curated: Zone, batch_date: date, feed: str) -> DataFrame:
    """Read one archived batch as typed listings, scanning only its files. A missing batch returns no rows."""
    return envelopes.accepted(
        parse_pages(curated.read([batch_date], [feed]), NUMBERED_LISTINGS)
    )


def scan_with_corruption_report(zone: Zone, report_root: str) -> DataFrame:
    """Count each batch's records, properties and corrupt files, and write a report listing those files."""
    report_zone = Zone(zone.spark, report_root, "path string, fault string")
    report_zone.write(zone.damaged_files().withColumnRenamed("source_file", "path"))

    corrupt_files = report_zone.read().select(col("path").alias("source_file"))
    records = envelopes.explode_objects(
        zone.read(skip_damaged=corrupt_files), DATA_KEY
    ).select(*BATCH_KEYS, json_field("record", "property_id").alias("property_id"))
    scan_results = records.unionByName(
        report_zone.read().select(*BATCH_KEYS, "path"), allowMissingColumns=True
    )
    return scan_results.groupBy(*BATCH_KEYS).agg(
        count_if(col("path").isNull()).alias("records"),
        count_distinct("property_id").alias("properties"),
        count("path").alias("damaged_files"),
    )


def create_archive_zone(spark: SparkSession, data_dir: str, root: str) -> Zone:
    """Create a curated zone under ``root`` containing all listings from ``data_dir``."""
    curated = curated_zone(spark, f"{root}/curated")
    archive_listings(read_listings(spark, data_dir), curated)
    return curated


def select_batch(
    spark: SparkSession,
    data_dir: str,
    feed: str = FOR_SALE,
    batch_date: date | None = None,
) -> DataFrame:
    """Archive all listings and read one batch back, defaulting to the latest batch of the for-sale feed."""
    curated = create_archive_zone(spark, data_dir, work_folder(spark, "archive"))
    if batch_date is None:
        _, batch_date = batch_date_range(
            read_listings(spark, data_dir).where(col("feed") == feed)
        )
    return read_batch(curated, batch_date, feed).select(
        "record_id",
        *BATCH_KEYS,
        "property_id",
        "last_update",
        "price",
        "address.city",
        array_size("agents").alias("agent_count"),
    )
