"""Derive distinct, current and stale listings from feeds with duplicate and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    lit,
)

from homestage.functions.columns import all_not_null
from homestage.model.deliveries import ARRIVAL_ORDER, content_hash, update_time
from homestage.model.listing import SOLD
from homestage.operators.dedupe import keep_last
from homestage.operators.joins import lookup
from homestage.sources.datasets import read_listings, read_tables

STALE_AFTER_DAYS = 30


def deduplicate_versions(listings: DataFrame) -> DataFrame:
    """Deduplicate by content, adding delivery counts and batch date ranges. Content is shuffled only as a hash."""
    versions = listings.groupBy(
        content_hash(listings).alias("content"), "property_id", "last_update"
    ).agg(
        F.min("record_id").alias("record_id"),
        count("*").alias("deliveries"),
        F.min("batch_date").alias("first_batch"),
        F.max("batch_date").alias("last_batch"),
    )
    return versions.select(
        "record_id",
        "property_id",
        "last_update",
        "deliveries",
        "first_batch",
        "last_batch",
    )


def newest_versions(listings: DataFrame) -> DataFrame:
    """Return each property's latest record by update time. Late-arriving older versions don't replace it."""
    records = listings.where(all_not_null("property_id")).select(
        "property_id",
        "record_id",
        "batch_date",
        "feed",
        "market",
        "listing_id",
        "prop_status",
        "price",
        update_time(),
    )
    return keep_last(
        records, ["property_id"], ["update_time", *ARRIVAL_ORDER], deliveries=count("*")
    )


def find_stale(
    listings: DataFrame, threshold_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Return listings that never sold and were last seen more than ``threshold_days`` before the latest batch."""
    records = listings.where(all_not_null("listing_id")).select(
        "listing_id", "property_id", "market", "feed", "price", *ARRIVAL_ORDER
    )
    latest = keep_last(
        records, ["listing_id"], ARRIVAL_ORDER, sold=bool_or(col("feed") == SOLD)
    )
    max_batch_date = listings.select(F.max("batch_date")).scalar()
    with_days_unseen = latest.withColumn(
        "days_unseen", datediff(max_batch_date, "batch_date")
    )
    stale = with_days_unseen.where(~col("sold") & (col("days_unseen") > threshold_days))

    # Any record for the property after a listing's last record must belong to a different listing.
    property_last_seen = records.groupBy("property_id").agg(
        F.max("batch_date").alias("home_last_seen")
    )
    return lookup(stale, property_last_seen, ["property_id"]).select(
        "listing_id",
        "property_id",
        "market",
        "feed",
        "price",
        col("batch_date").alias("last_seen"),
        "days_unseen",
        coalesce(col("home_last_seen") > col("batch_date"), lit(False)).alias(
            "relisted"
        ),
    )


def find_retired_photos(listings: DataFrame, photos: DataFrame) -> DataFrame:
    """Return staged photos missing from their property's latest version. Versions with null ``photos`` are ignored."""
    records = listings.select(
        "property_id", update_time(), *ARRIVAL_ORDER, col("photos.href").alias("shown")
    )
    latest = keep_last(
        records.where(all_not_null("property_id", "shown")),
        ["property_id"],
        ["update_time", *ARRIVAL_ORDER],
    )
    joined = lookup(
        photos.select("property_id", "href", "tag"), latest, ["property_id"], "inner"
    )
    is_in_latest = coalesce(array_contains("shown", col("href")), lit(False))
    return joined.where(~is_in_latest).select(
        "property_id", "href", "tag", col("batch_date").alias("absent_on")
    )


def distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate nested listing records across deliveries."""
    return deduplicate_versions(read_listings(spark, data_dir))


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each property across all deliveries."""
    return newest_versions(read_listings(spark, data_dir))


def stale_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that disappeared from the feeds without a sale, since the load never closes listings."""
    return find_stale(read_listings(spark, data_dir))


def retired_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged photos that were removed from their listing, since the load never deletes rows."""
    return find_retired_photos(
        *read_tables(spark, data_dir, "listings", "staged_photos")
    )
