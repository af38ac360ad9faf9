"""Summary tables maintained incrementally from a stream of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from homestage.functions.columns import positive_or_null, all_not_null
from homestage.model.deliveries import update_time
from homestage.model.listing import SOLD
from homestage.operators.dedupe import keep_last
from homestage.operators.joins import filter_by_keys
from homestage.runtime import spooled, work_folder
from homestage.sources.datasets import read_listings
from homestage.sources.tables import KeyedTable
from homestage.streaming.runs import for_each_micro_batch, upsert_aggregates, replay

LATE_AFTER_DAYS = 3
MAX_GAP_DAYS = 30

_VERSION_COLUMNS = (
    "listing_id",
    "record_id",
    "property_id",
    "feed",
    "prop_status",
    "price",
)


def latest_versions_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = """
        listing_id string, record_id bigint, property_id string, feed string, prop_status string,
        price bigint, update_time timestamp_ntz, deliveries bigint, increment bigint
    """
    return KeyedTable(spark, path, schema, ("listing_id",))


def compute_latest_version_updates(
    existing_df: DataFrame, listings_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the rows to upsert for the listings in a micro-batch, skipping rows that the batch already wrote."""
    order_cols = ["update_time", "record_id"]
    records_df = listings_df.where(all_not_null("listing_id")).select(
        *_VERSION_COLUMNS, update_time()
    )
    incoming_df = records_df.withColumn("deliveries", lit(1))
    combined_df = incoming_df.unionByName(
        filter_by_keys(existing_df, records_df, ["listing_id"]),
        allowMissingColumns=True,
    )
    latest_df = keep_last(
        combined_df,
        ["listing_id"],
        order_cols,
        total=F.sum("deliveries"),
        written=F.max("increment"),
    )
    pending_df = latest_df.where(~col("written").eqNullSafe(batch_id))
    return pending_df.withColumns(
        {"deliveries": col("total"), "increment": lit(batch_id)}
    )


def track_latest_versions(
    listings_df: DataFrame, table: KeyedTable, checkpoint_path: str
) -> DataStreamWriter:
    """Upsert each listing's latest record. The table is the only state, so no watermark drops late records."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spooled(
            compute_latest_version_updates(table.read(), batch_df, batch_id)
        ) as updates_df:
            table.merge(updates_df)

    return for_each_micro_batch(listings_df, upsert_batch, checkpoint_path)


def daily_updates_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "market string, feed string, day date, on_time bigint, late bigint, reduced bigint, max_price bigint"
    return KeyedTable(spark, path, schema, ("market", "feed", "day"))


def count_daily_updates(
    listings_df: DataFrame, table: KeyedTable, checkpoint_path: str
) -> DataStreamWriter:
    """Count updates by event date. Lateness is based on ``batch_date``, never on processing order."""
    records_df = listings_df.withColumn("day", update_time().cast("date")).where(
        all_not_null("day")
    )
    is_on_time = datediff("batch_date", "day") <= LATE_AFTER_DAYS
    counts_df = records_df.groupBy("market", "feed", "day").agg(
        count_if(is_on_time).alias("on_time"),
        count_if(~is_on_time).alias("late"),
        count_if(is_on_time & col("client_display_flags.price_reduced")).alias(
            "reduced"
        ),
        F.max(when(is_on_time, col("price"))).alias("max_price"),
    )
    return upsert_aggregates(counts_df, table, checkpoint_path)


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the sessions table. ``increment`` holds the ID of the micro-batch that last wrote each row."""
    schema = """
        property_id string, first_batch date, last_batch date, deliveries bigint, min_price bigint,
        max_price bigint, sold boolean, increment bigint
    """
    return KeyedTable(spark, path, schema, ("property_id", "first_batch"))


def extend_sessions(
    sessions_df: DataFrame, listings_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the sessions that a micro-batch of newer records extends or starts; none if it was already applied.

    Records are pre-aggregated to one session per property and day before adjacent sessions are merged,
    which bounds the size of the window partitions.
    """
    daily_df = (
        listings_df.where(all_not_null("property_id"))
        .groupBy("property_id", col("batch_date").alias("first_batch"))
        .agg(
            count("*").alias("deliveries"),
            F.min(positive_or_null("price")).alias("min_price"),
            F.max(positive_or_null("price")).alias("max_price"),
            bool_or(col("feed") == SOLD).alias("sold"),
        )
        .withColumn("last_batch", col("first_batch"))
    )
    property_window = Window.partitionBy("property_id").orderBy(
        "first_batch", "last_batch"
    )
    preceding_window = property_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = property_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    combined_df = daily_df.unionByName(
        filter_by_keys(sessions_df, listings_df, ["property_id"]),
        allowMissingColumns=True,
    ).withColumns(
        {
            "gap": datediff("first_batch", F.max("last_batch").over(preceding_window)),
            "stored_through": coalesce(
                F.max("increment").over(unbounded_window), lit(-1)
            ),
        }
    )
    return (
        combined_df.where(col("stored_through") < batch_id)
        .withColumn("spell", count_if(col("gap") > MAX_GAP_DAYS).over(property_window))
        .groupBy("property_id", "spell")
        .agg(
            *(F.min(name).alias(name) for name in ("first_batch", "min_price")),
            *(F.max(name).alias(name) for name in ("last_batch", "max_price", "sold")),
            F.sum("deliveries").alias("deliveries"),
            F.max(when(col("increment").isNull(), batch_id)).alias("increment"),
        )
        .where(all_not_null("increment"))
    )


def track_sessions(
    listings_df: DataFrame, table: KeyedTable, checkpoint_path: str
) -> DataStreamWriter:
    """Upsert each property's sessions of continuous presence in the feeds. Records must arrive in date order."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with spooled(extend_sessions(table.read(), batch_df, batch_id)) as updates_df:
            table.merge(updates_df)

    return for_each_micro_batch(listings_df, upsert_batch, checkpoint_path)


def stream_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all listings as a stream, with one restart, and return each listing's latest version."""
    work_dir = work_folder(spark, "newest-versions")
    table = latest_versions_table(spark, f"{work_dir}/table")
    listings_df = read_listings(spark, data_dir).select(
        *_VERSION_COLUMNS, "batch_date", "last_update"
    )
    replay(
        listings_df,
        work_dir,
        lambda stream, checkpoint_path: track_latest_versions(
            stream, table, checkpoint_path
        ),
    )
    return table.read().drop("increment")


def stream_update_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all listings as a stream, with one restart, and return update counts per market, feed and day."""
    work_dir = work_folder(spark, "daily-updates")
    table = daily_updates_table(spark, f"{work_dir}/table")
    flags = struct("client_display_flags.price_reduced").alias("client_display_flags")
    listings_df = read_listings(spark, data_dir).select(
        "batch_date", "market", "feed", "last_update", "price", flags
    )
    replay(
        listings_df,
        work_dir,
        lambda stream, checkpoint_path: count_daily_updates(
            stream, table, checkpoint_path
        ),
    )
    return table.read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize all listings as a stream, with one restart, to distinguish ongoing listings from relistings."""
    work_dir = work_folder(spark, "spells")
    table = sessions_table(spark, f"{work_dir}/table")
    listings_df = read_listings(spark, data_dir).select(
        "property_id", "batch_date", "feed", "price"
    )
    replay(
        listings_df,
        work_dir,
        lambda stream, checkpoint_path: track_sessions(stream, table, checkpoint_path),
    )
    return table.read().drop("increment")
