"""Audit the records that are dropped or never loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    min_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from homestage.functions.columns import evaluate_once, all_not_null
from homestage.model import tables
from homestage.model.deliveries import update_time
from homestage.model.formats import PAGED_LISTINGS
from homestage.operators import envelopes
from homestage.operators.cutoff import SUCCESS, is_after_cutoff, previous_success_cutoff
from homestage.operators.joins import lookup
from homestage.sources.datasets import (
    read_listings,
    read_pages,
    read_table,
    read_tables,
)
from homestage.sources.zones import BATCH_KEYS

TOO_OLD = "too_old"
STAGEABLE = "stageable"
# Possible outcomes for a page element, in the order the load evaluates them.
RECORD_OUTCOMES = (
    envelopes.NOT_OBJECT,
    envelopes.BAD_DATE,
    TOO_OLD,
    envelopes.WRONG_TYPE,
    tables.NO_AGENTS,
    STAGEABLE,
)


def reconcile_batches(pages: DataFrame, cutoff: Column) -> DataFrame:
    """Count the pages and elements in each batch, with elements broken down by outcome."""
    parsed_pages = pages.select(
        *BATCH_KEYS,
        evaluate_once(envelopes.page_elements("body", PAGED_LISTINGS.data_key)).alias(
            "all"
        ),
    )
    # Keep each page without elements as a single row with a null position.
    elements = parsed_pages.withColumn("bad_page", col("all").isNull()).select(
        *BATCH_KEYS, "bad_page", posexplode_outer("all").alias("pos", "record")
    )
    record_time = when(
        envelopes.is_object("record"), PAGED_LISTINGS.json_time("record")
    )
    reason = (
        when(~envelopes.is_object("record"), envelopes.NOT_OBJECT)
        .when(col("time").isNull(), envelopes.BAD_DATE)
        .when(~is_after_cutoff("time", cutoff), TOO_OLD)
    )
    typed_records = envelopes.parse_typed(
        elements.withColumn("time", record_time).withColumn("reason", reason),
        PAGED_LISTINGS.schema,
    )
    outcome = coalesce(
        "reason", when(size("typed.agents") > 0, STAGEABLE).otherwise(tables.NO_AGENTS)
    )
    return (
        typed_records.withColumn("fate", when(all_not_null("pos"), outcome))
        .groupBy(*BATCH_KEYS)
        .agg(
            count_if(coalesce("pos", lit(0)) == 0).alias("pages"),
            count_if("bad_page").alias("bad_pages"),
            count("pos").alias("elements"),
            *(count_if(col("fate") == name).alias(name) for name in RECORD_OUTCOMES),
        )
    )


def find_lost_versions(listings: DataFrame, cutoff: Column) -> DataFrame:
    """Find versions, identified by listing ID and update time, for which no delivery passes its batch's cutoff."""
    records = listings.select(
        "listing_id", update_time(), "batch_date", cutoff.alias("cutoff")
    )
    versions = (
        records.where(all_not_null("listing_id", "update_time"))
        .groupBy("listing_id", "update_time")
        .agg(
            F.min("batch_date").alias("first_batch"),
            min_by("cutoff", "batch_date").alias("cutoff"),
            datediff(F.min("batch_date"), col("update_time").cast("date")).alias(
                "days_late"
            ),
            count("*").alias("deliveries"),
            bool_or(is_after_cutoff("update_time", "cutoff")).alias("passed"),
        )
    )
    return versions.where(~col("passed")).drop("passed")


def find_unloaded_batches(
    listings: DataFrame, runs: DataFrame, properties: DataFrame
) -> DataFrame:
    """Count the total and never-loaded listing versions for each batch date without a successful run.

    A version counts as loaded if it is in ``properties`` or passes the cutoff on a date with a successful run.
    """
    success_dates = (
        runs.where(col("outcome") == SUCCESS)
        .select("batch_date", lit(True).alias("ran"))
        .distinct()
    )
    records = listings.select("listing_id", update_time(), "batch_date").where(
        all_not_null("listing_id", "update_time")
    )
    run_succeeded = all_not_null("ran")
    versions = (
        lookup(records, success_dates, ["batch_date"])
        .groupBy("listing_id", "update_time")
        .agg(
            bool_or(
                run_succeeded
                & is_after_cutoff("update_time", previous_success_cutoff(runs))
            ).alias("loaded"),
            # The set is bounded: at most one entry per day for each version.
            collect_set(when(~run_succeeded, col("batch_date"))).alias("missed_on"),
        )
    )
    staged = properties.select(
        "listing_id", update_time(), lit(True).alias("staged")
    ).distinct()
    missed = lookup(
        versions.withColumn("batch_date", explode("missed_on")),
        staged,
        ["listing_id", "update_time"],
    )
    never_loaded = count_if(~col("loaded") & ~all_not_null("staged")).alias(
        "never_loaded"
    )
    return missed.groupBy("batch_date").agg(count("*").alias("versions"), never_loaded)


def count_outcomes(listings: DataFrame) -> DataFrame:
    """Count the candidate rows kept or dropped by the load's rules, per dimension table and feed."""
    table_outcomes = [
        struct(
            lit(entity.name).alias("table_name"), entity.outcomes().alias("outcomes")
        )
        for entity in tables.TABLES
        if entity is not tables.PROPERTIES
    ]
    return (
        listings.select("feed", inline(array(*table_outcomes)))
        .select("table_name", "feed", explode("outcomes").alias("outcome"))
        .groupBy("table_name", "feed", "outcome")
        .agg(count("*").alias("items"))
    )


def batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged page and record counts from raw responses through to stageable records."""
    cutoff = previous_success_cutoff(read_table(spark, data_dir, "load_runs"))
    return reconcile_batches(read_pages(spark, data_dir), cutoff)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving listing versions that the cutoff permanently excludes."""
    cutoff = previous_success_cutoff(read_table(spark, data_dir, "load_runs"))
    return find_lost_versions(read_listings(spark, data_dir), cutoff)


def unloaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify failed batch dates worth backfilling by counting the listing versions that no later run loaded."""
    return find_unloaded_batches(
        *read_tables(spark, data_dir, "listings", "load_runs", "staged_properties")
    )


def dropped_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the load's filters silently drop from each table, by reason."""
    return count_outcomes(read_listings(spark, data_dir))
