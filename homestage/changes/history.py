"""Listing history as a type 2 slowly changing dimension (SCD2) for point-in-time queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from homestage.functions.columns import all_not_null
from homestage.model.deliveries import split_at_date_midpoint
from homestage.operators.dedupe import keep_last
from homestage.operators.joins import filter_by_keys
from homestage.runtime import checkpoint, work_folder
from homestage.sources.datasets import read_listings
from homestage.sources.tables import KeyedTable, Merge

STATE_COLUMNS = ("price", "prop_status", "office_id")
HISTORY_SCHEMA = """
    listing_id string, version int, price bigint, prop_status string, office_id string, valid_from date,
    valid_to date, is_current boolean
"""


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, HISTORY_SCHEMA, ("listing_id", "version"))


def _daily_states(listings: DataFrame) -> DataFrame:
    """Return each listing's end-of-day state for every batch date it appears in."""
    records = listings.where(all_not_null("listing_id")).selectExpr(
        "listing_id",
        "batch_date AS valid_from",
        "record_id",
        "price",
        "prop_status",
        "office.id AS office_id",
    )
    return keep_last(records, ["listing_id", "valid_from"], ["record_id"]).drop(
        "record_id"
    )


def merge_history(history: KeyedTable, listings: DataFrame) -> Merge:
    """Merge new batches into the SCD2 table: insert a version for each state change and close the previous one.

    Dates on or before the ``valid_from`` of a listing's current version are ignored, so the load is idempotent.
    Each listing has at most one row per day here, which bounds the window partition size.
    """
    current = (
        history.read()
        .where("is_current")
        .select("listing_id", "valid_from", "version", *STATE_COLUMNS)
    )
    states = _daily_states(listings).unionByName(
        filter_by_keys(current, listings, ["listing_id"]), allowMissingColumns=True
    )
    is_stored = col("version").isNotNull()

    listing_window = Window.partitionBy("listing_id").orderBy("valid_from")
    unbounded_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_stored = F.max(when(is_stored, struct("valid_from", "version"))).over(
        unbounded_window
    )
    is_new = coalesce(col("valid_from") > col("last_stored.valid_from"), lit(True))
    has_changed = (
        ~lag(struct(*STATE_COLUMNS))
        .over(listing_window)
        .eqNullSafe(struct(*STATE_COLUMNS))
    )
    version_starts = (
        states.withColumn("last_stored", last_stored)
        .where(is_stored | is_new)
        .withColumn("changed", has_changed)
        .where("changed")
    )

    version_number = (
        coalesce("last_stored.version", lit(1)) + row_number().over(listing_window) - 1
    )
    versions = version_starts.withColumns(
        {"number": version_number, "valid_to": lead("valid_from").over(listing_window)}
    )
    upserts = versions.where(~is_stored | col("valid_to").isNotNull()).withColumns(
        {"version": col("number"), "is_current": col("valid_to").isNull()}
    )
    return history.merge(checkpoint(upserts))


def get_state_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the version of each listing that was valid on the ``as_of`` date."""
    return history.where(
        (col("valid_from") <= as_of) & (col("is_current") | (col("valid_to") > as_of))
    )


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 table from the earlier batches, merge in the later batches and return the result."""
    history = history_table(spark, work_folder(spark, "listing-history"))
    for batches in split_at_date_midpoint(read_listings(spark, data_dir)):
        merge_history(history, batches)
    return history.read()
