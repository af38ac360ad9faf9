"""Track price changes, status transitions and agent office moves over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    lower,
    min_by,
    struct,
    trim,
    trunc,
    when,
    zip_with,
)

from homestage.functions.columns import all_not_null
from homestage.functions.times import SECONDS_PER_DAY, seconds_between
from homestage.model.deliveries import update_time
from homestage.operators.dedupe import keep_first
from homestage.operators.sequences import OrderedGroups
from homestage.sources.datasets import read_listings, read_table


def extract_price_changes(properties: DataFrame) -> DataFrame:
    """Return each listing's price sequence, dropping consecutive duplicates such as those from multiple agents."""
    prices = properties.select("listing_id", update_time(), "price").where(
        all_not_null("listing_id", "update_time") & (col("price") > 0)
    )
    order_columns = ["update_time", "price"]
    price_changes = (
        OrderedGroups.of(prices, ["listing_id"], order_columns)
        .with_previous("previous", ["price"])
        .where(~col("price").eqNullSafe(col("previous.price")))
        .with_sum_before("steps_before", lit(1))
        .with_total("first_price", min_by("price", struct(*order_columns)))
    )
    return price_changes.rows().select(
        "listing_id",
        (col("steps_before") + 1).cast("int").alias("step"),
        "update_time",
        "price",
        col("previous.price").alias("previous_price"),
        (col("price") / col("previous.price")).alias("change_ratio"),
        "first_price",
    )


def count_transitions(listings: DataFrame) -> DataFrame:
    """Count transitions by market and status pair, with the mean number of days spent in the previous status."""
    records = listings.select(
        "listing_id",
        update_time(),
        "record_id",
        "market",
        lower(trim("raw.status")).alias("status"),
    ).where(all_not_null("listing_id", "update_time") & (col("status") != ""))
    transitions = (
        OrderedGroups.of(records, ["listing_id"], ["update_time", "record_id"])
        .with_previous("last_record", ["status"])
        .where(~col("status").eqNullSafe(col("last_record.status")))
        .with_previous("last_stay", ["status", "update_time"])
        .where(all_not_null("last_stay"))
    )
    total_seconds = F.sum(seconds_between("last_stay.update_time", "update_time")).cast(
        "double"
    )
    return (
        transitions.rows()
        .groupBy(
            "market",
            col("last_stay.status").alias("from_status"),
            col("status").alias("to_status"),
        )
        .agg(
            count("*").alias("transitions"),
            (total_seconds / count("*") / SECONDS_PER_DAY).alias("mean_days"),
        )
    )


def find_office_moves(listings: DataFrame) -> DataFrame:
    """Return the months in which a primary agent's top office by listing count changed."""
    records = listings.select(
        zip_with("agents.primary", "agents.id", when).alias("primary_ids"),
        trunc("batch_date", "month").alias("month"),
        col("office.id").alias("office_id"),
        "listing_id",
    ).where(all_not_null("listing_id", "office_id"))
    agent_listings = records.withColumn("agent_id", explode("primary_ids")).where(
        all_not_null("agent_id")
    )
    office_counts = agent_listings.groupBy("agent_id", "month", "office_id").agg(
        count_distinct("listing_id").alias("listings")
    )
    main_offices = keep_first(
        office_counts, ["agent_id", "month"], [-col("listings"), "office_id"]
    )

    # Each agent has one row per month at this point.
    agent_window = Window.partitionBy("agent_id").orderBy("month")
    return main_offices.select(
        "agent_id",
        "month",
        lag("month").over(agent_window).alias("previous_month"),
        lag("office_id").over(agent_window).alias("from_office_id"),
        col("office_id").alias("to_office_id"),
        "listings",
    ).where(col("from_office_id") != col("to_office_id"))


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each listing's price history from the properties table, which stores one row per price."""
    return extract_price_changes(read_table(spark, data_dir, "staged_properties"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listing status transitions in each market."""
    return count_transitions(read_listings(spark, data_dir))


def agent_office_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find agents whose main office changed since their previous active month."""
    return find_office_moves(read_listings(spark, data_dir))
