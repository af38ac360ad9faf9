"""Emit exactly-once alerts for price changes and new properties in a stream of listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, get, struct, when
from pyspark.sql.streaming import DataStreamWriter

from homestage.functions.columns import all_not_null
from homestage.model.deliveries import ARRIVAL_ORDER, get_first_delivery, update_time
from homestage.operators.dedupe import keep_first
from homestage.operators.joins import lookup, filter_by_keys
from homestage.operators.sequences import OrderedGroups
from homestage.runtime import spooled, work_folder
from homestage.sources.datasets import read_listings, read_tables
from homestage.sources.tables import KeyedTable
from homestage.streaming.runs import for_each_micro_batch, replay


def price_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = """
        record_id bigint, listing_id string, batch_date date, update_time timestamp_ntz, old_price bigint,
        new_price bigint, direction string
    """
    return KeyedTable(spark, path, schema, ("record_id",))


def last_prices_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        "listing_id string, update_time timestamp_ntz, price bigint",
        ("listing_id",),
    )


def filter_newer_prices(listings: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Keep priced records newer than all prior ones for their listing, adding the previous price as ``old_price``."""
    records = listings.select(
        "listing_id", update_time(), *ARRIVAL_ORDER, "price"
    ).where(all_not_null("listing_id", "update_time") & (col("price") > 0))
    # Stored prices have a null batch date, so they sort before the new records.
    all_prices = records.unionByName(
        filter_by_keys(last_prices, listings, ["listing_id"]), allowMissingColumns=True
    )
    versions = keep_first(all_prices, ["listing_id", "update_time"], ARRIVAL_ORDER)
    ordered = OrderedGroups.of(versions, ["listing_id"], ["batch_date", "update_time"])
    with_previous = ordered.with_max_before(
        "newest", struct("update_time", "price")
    ).rows()
    is_newer = col("newest").isNull() | (col("update_time") > col("newest.update_time"))
    return with_previous.where(all_not_null("record_id") & is_newer).withColumn(
        "old_price", col("newest.price")
    )


def alert_price_changes(
    listings: DataFrame,
    alerts: KeyedTable,
    last_prices: KeyedTable,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Append an alert for each price change, ignoring stale records. Records must arrive in date order.

    Alerts are committed before prices, so a retried micro-batch produces either the same alerts or none.
    """

    def process_batch(records: DataFrame, _batch_id: int) -> None:
        with spooled(filter_newer_prices(records, last_prices.read())) as newer_prices:
            direction = when(col("price") < col("old_price"), "cut").otherwise("raise")
            changes = newer_prices.where(col("price") != col("old_price"))
            alerts.merge(
                changes.withColumns({"new_price": col("price"), "direction": direction})
            )
            last_prices.merge(
                newer_prices.select("listing_id", "update_time", "price"),
                ["update_time"],
            )

    return for_each_micro_batch(listings, process_batch, checkpoint_path)


def announcements_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = """
        property_id string, record_id bigint, batch_date date, feed string, market string, price bigint,
        agent_id string, staged_agent_name string
    """
    return KeyedTable(spark, path, schema, ("property_id",))


def announce_new_properties(
    listings: DataFrame,
    properties: DataFrame,
    agents: DataFrame,
    announcements: KeyedTable,
    checkpoint_path: str,
) -> DataStreamWriter:
    """Append the first record of each property that is not already in ``properties`` or ``announcements``."""
    agent_names = agents.select("agent_id", col("name").alias("staged_agent_name"))

    def process_batch(records: DataFrame, _batch_id: int) -> None:
        first_agent = get("agents.id", 0).alias("agent_id")
        first_records = get_first_delivery(
            records, ["property_id"], "feed", "market", "price", first_agent
        )
        all_known_ids = properties.select("property_id").union(
            announcements.read().select("property_id")
        )
        known_ids = filter_by_keys(all_known_ids, records, ["property_id"]).distinct()
        with spooled(
            lookup(
                first_records.join(known_ids, "property_id", "left_anti"),
                agent_names,
                ["agent_id"],
            )
        ) as new_properties:
            announcements.merge(new_properties)

    return for_each_micro_batch(listings, process_batch, checkpoint_path)


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all listings, with a restart, and return the price change alerts."""
    root = work_folder(spark, "price-alerts")
    alerts = price_alerts_table(spark, f"{root}/alerts")
    prices = last_prices_table(spark, f"{root}/prices")
    records = read_listings(spark, data_dir).select(
        "listing_id", *ARRIVAL_ORDER, "last_update", "price"
    )
    replay(
        records,
        root,
        lambda stream, checkpoint: alert_price_changes(
            stream, alerts, prices, checkpoint
        ),
    )
    return alerts.read()


def stream_new_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all listings, with a restart, and return the properties that are not in the warehouse."""
    root = work_folder(spark, "new-properties")
    announcements = announcements_table(spark, f"{root}/announcements")
    listings, *staged = read_tables(
        spark, data_dir, "listings", "staged_properties", "staged_agents"
    )
    agents = arrays_zip(col("agents.id").alias("id")).alias("agents")
    records = listings.select(
        "property_id", *ARRIVAL_ORDER, "feed", "market", "price", agents
    )
    replay(
        records,
        root,
        lambda stream, checkpoint: announce_new_properties(
            stream, *staged, announcements, checkpoint
        ),
    )
    return announcements.read()
