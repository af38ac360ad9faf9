"""Check the delivered listings for missing values and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType

from homestage.model.deliveries import get_latest_delivery
from homestage.model.tables import ADDRESS_PARTS
from homestage.operators.joins import lookup
from homestage.operators.quantiles import median, value_count, value_ranks
from homestage.runtime import checkpoint
from homestage.sources.datasets import read_listings
from homestage.sources.zones import BATCH_KEYS

# The fields that the load's keys and filters depend on.
CRITICAL_FIELDS = (
    "property_id",
    "listing_id",
    "list_date",
    "last_update",
    "price",
    "agents",
    "office.id",
    "mls.id",
    *ADDRESS_PARTS,
)
OUTLIER_FACTOR = 8
MIN_PEERS = 5


def _is_blank(field: str, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return trim(field) == ""
    return size(field) == 0 if isinstance(data_type, ArrayType) else lit(False)


def measure_completeness(
    listings: DataFrame, fields: Sequence[str] = CRITICAL_FIELDS
) -> DataFrame:
    """Report null counts, blank counts and fill rate per batch and field, with the previous batch's fill rate."""
    counts = [
        struct(
            lit(field).alias("field"),
            count("*").alias("records"),
            count_if(col(field).isNull()).alias("nulls"),
            count_if(_is_blank(field, schema_field.dataType)).alias("blanks"),
        )
        for field, schema_field in zip(fields, listings.select(*fields).schema)
    ]
    batches = (
        listings.groupBy(*BATCH_KEYS)
        .agg(array(*counts).alias("counts"))
        .select(*BATCH_KEYS, inline("counts"))
    )
    fill_rates = batches.withColumn(
        "filled_share", expr("(records - nulls - blanks) / records")
    )
    # Each (feed, field) partition has one row per day.
    window = Window.partitionBy("feed", "field").orderBy("batch_date")
    return fill_rates.withColumn("previous_share", lag("filled_share").over(window))


def flag_prices(
    listings: DataFrame, factor: float = OUTLIER_FACTOR, min_peers: int = MIN_PEERS
) -> DataFrame:
    """Return listings whose latest price is non-positive or over ``factor`` times off the market and feed median."""
    peer_keys = ["market", "feed"]
    prices = checkpoint(
        get_latest_delivery(listings, ["listing_id"], *peer_keys, "price").select(
            "listing_id", *peer_keys, "price"
        )
    )
    price = col("price")
    median_price = col("median_price")
    ranks = value_ranks(prices.where(price > 0), peer_keys, "price")
    medians = ranks.groupBy(*peer_keys).agg(
        median().alias("median_price"), value_count().alias("peers")
    )
    reason = (
        when(price <= 0, "not_positive")
        .when(col("peers") < min_peers, None)
        .when(price > median_price * factor, "too_high")
        .when(price < median_price / factor, "too_low")
    )
    checked_prices = lookup(prices, medians, peer_keys).withColumn("reason", reason)
    return checked_prices.where(col("reason").isNotNull()).drop("peers")


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track per batch how often the fields that keys and filters depend on are missing or blank."""
    return measure_completeness(read_listings(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices that are implausible for their market and feed before they reach reports."""
    return flag_prices(read_listings(spark, data_dir))
