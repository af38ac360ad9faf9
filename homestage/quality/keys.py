"""Check the warehouse for key collisions and referential integrity violations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    length,
    lit,
    struct,
    when,
)

from homestage.functions.columns import all_not_null, quoted, join_sorted_distinct
from homestage.functions.id_lists import MISSING_ID, split_ids
from homestage.model import tables
from homestage.operators.joins import lookup, union_all
from homestage.operators.normalize import Entity
from homestage.sources.datasets import read_listings, read_staged

# (referencing table, referencing column, referenced table, referenced column)
FOREIGN_KEYS = (
    ("properties", "address_id", "addresses", "address_id"),
    ("properties", "agent_id", "agents", "agent_id"),
    ("properties", "office_id", "offices", "office_id"),
    ("properties", "mls_id", "mls", "mls_id"),
    ("photos", "property_id", "properties", "property_id"),
    ("phones", "office_id", "offices", "office_id"),
    ("addresses", "neighborhoods", "neighborhoods", "neighborhood_id"),
)
_ID_LIST_COLUMNS = ("neighborhoods",)


def find_feed_overlap(listings: DataFrame) -> DataFrame:
    """Find properties delivered by multiple feeds on the same day and summarize how their records differ."""
    group_keys = ["property_id", "batch_date"]
    listing_counts = (
        listings.where(all_not_null("property_id"))
        .groupBy(*group_keys, "feed", "listing_id", "price", "prop_status")
        .agg(count("*").alias("copies"))
    )
    # Overlaps are rare, so filter to them before computing the expensive distinct counts.
    overlap_flags = listings.groupBy(*group_keys).agg(
        (F.min("feed") != F.max("feed")).alias("contested")
    )
    overlapping = lookup(
        listing_counts, overlap_flags.where("contested"), group_keys, "left_semi"
    )
    return overlapping.groupBy(*group_keys).agg(
        join_sorted_distinct(collect_set("feed")).alias("feeds"),
        F.sum("copies").alias("records"),
        count_distinct("price").alias("prices"),
        count_distinct("prop_status").alias("statuses"),
        (count_distinct("listing_id", "feed") > count_distinct("listing_id")).alias(
            "same_listing"
        ),
    )


def find_conflicts(listings: DataFrame, entity: Entity) -> DataFrame:
    """Find keys delivered with conflicting values on the same day. The entity must have a single-column key."""
    (key,) = entity.keys
    value_columns = [column for column in entity.columns if column != key]
    variants = (
        entity.candidates(listings, ["batch_date"])
        .select(key, "batch_date", *value_columns)
        .distinct()
    )

    def label_conflict(column: str):
        field = entity.derived.get(column, column).removeprefix(f"{entity.source}.")
        value = col(quoted(column))
        is_partly_null = ~count(value).isin(lit(0), count("*"))
        return when((F.min(value) != F.max(value)) | is_partly_null, field)

    conflicts = variants.groupBy(col(key).alias("entity_id"), "batch_date").agg(
        count("*").alias("variants"),
        join_sorted_distinct(array(*map(label_conflict, value_columns))).alias(
            "differing"
        ),
    )
    return conflicts.where(col("variants") > 1).select(
        lit(entity.name).alias("table_name"), "*"
    )


def find_orphans(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Return the orphaned values of each foreign key and the number of rows referencing each value.

    All foreign keys are checked in a single aggregation over the referencing and referenced values.
    """
    key_dfs = []
    for source, column, target, target_column in FOREIGN_KEYS:
        fk_name = lit(f"{source}.{column}").alias("link")
        fk_value = col(column)
        if column in _ID_LIST_COLUMNS:
            fk_value = explode(array_except(split_ids(column), lit([MISSING_ID])))
        for table, value, exists in (source, fk_value, False), (
            target,
            col(target_column),
            True,
        ):
            key_dfs.append(
                warehouse[table].select(
                    fk_name, value.alias("missing_key"), lit(exists).alias("found")
                )
            )
    grouped_keys = (
        union_all(key_dfs)
        .where(all_not_null("missing_key"))
        .groupBy("link", "missing_key")
    )
    key_counts = grouped_keys.agg(
        count("*").alias("referring_rows"), bool_or("found").alias("found")
    )
    return key_counts.where(~col("found")).drop("found")


def find_address_collisions(listings: DataFrame) -> DataFrame:
    """Find address keys shared by multiple units or by different combinations of address components."""
    addresses = listings.where(all_not_null(*tables.ADDRESS_PARTS)).select(
        expr(tables.ADDRESS_ID).alias("address_id"),
        *tables.ADDRESS_PARTS,
        "address.unit",
        "property_id",
    )
    # For a given key, the component lengths uniquely identify the components.
    part_lengths = [length(part) for part in ("line", "city", "county")]
    address_counts = addresses.groupBy("address_id").agg(
        count_distinct(struct("unit")).alias("units"),
        count_distinct(*part_lengths).alias("splits"),
        count_distinct("property_id").alias("properties"),
    )
    return address_counts.where((col("units") > 1) | (col("splits") > 1))


def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find properties that multiple feeds deliver on the same day, causing duplicate keys in a single merge."""
    return find_feed_overlap(read_listings(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the agents, MLS entries and neighborhoods where deduplication discards information."""
    listings = read_listings(spark, data_dir)
    return union_all(
        find_conflicts(listings, entity)
        for entity in (tables.AGENTS, tables.MLS, tables.NEIGHBORHOODS)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse's foreign keys, which are not enforced during loads."""
    return find_orphans(read_staged(spark, data_dir))


def address_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address keys that collapse different units or addresses into one warehouse row."""
    return find_address_collisions(read_listings(spark, data_dir))
