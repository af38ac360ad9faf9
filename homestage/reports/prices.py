"""Property prices by area, rental yields and nearby comparables. All medians are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode, lit, when

from homestage.functions.columns import ColumnOrName, all_not_null
from homestage.functions.id_lists import split_ids
from homestage.functions.times import descending_time_key
from homestage.model.deliveries import get_latest_delivery, square_feet, update_time
from homestage.model.listing import FOR_RENT, FOR_SALE, SOLD
from homestage.operators.dedupe import keep_first
from homestage.operators.joins import lookup
from homestage.operators.neighbors import nearest_neighbors
from homestage.operators.quantiles import median, value_count, value_ranks
from homestage.runtime import checkpoint
from homestage.sources.datasets import read_listings, read_tables

AREA_LEVELS = ("state_code", "county", "city")
COMPARABLES = 5
COMPARABLE_RADIUS_M = 2_000


def get_latest_priced_listings(
    listings: DataFrame, *columns: ColumnOrName
) -> DataFrame:
    """Return the latest record for each feed and property, keeping it only if its price is positive."""
    return get_latest_delivery(
        listings, ["feed", "property_id"], "price", *columns
    ).where(col("price") > 0)


def roll_up_prices(listings: DataFrame) -> DataFrame:
    """Roll up prices per feed by state, county and city. Use ``depth`` to distinguish subtotals from null keys."""
    latest = get_latest_priced_listings(
        listings, *(f"address.{level}" for level in AREA_LEVELS)
    )
    exploded = latest.withColumn(
        "depth", explode(lit(list(range(len(AREA_LEVELS) + 1))))
    )
    area_columns = {
        level: when(col("depth") > index, col(level))
        for index, level in enumerate(AREA_LEVELS)
    }
    group_keys = ["depth", "feed", *AREA_LEVELS]
    return (
        value_ranks(exploded.withColumns(area_columns), group_keys, "price")
        .groupBy(*group_keys)
        .agg(
            value_count().alias("properties"),
            F.min("value").alias("min_price"),
            F.max("value").alias("max_price"),
            median().alias("median_price"),
        )
    )


def price_neighborhoods(
    properties: DataFrame, addresses: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Compute the median asking price and price per square foot of for-sale properties by neighborhood."""
    area_sqft = square_feet("building_size", "building_units").alias("area")
    for_sale = properties.where(
        (col("prop_status") == "for_sale") & (col("price") > 0)
    ).select(
        "property_id",
        descending_time_key(update_time()).alias("age"),
        "price",
        area_sqft,
        "address_id",
    )
    latest = keep_first(
        for_sale.where(all_not_null("property_id", "area")),
        ["property_id"],
        ["age", "price", "area", "address_id"],
    )
    with_neighborhoods = lookup(
        latest, addresses.select("address_id", "neighborhoods"), ["address_id"], "inner"
    ).select(
        explode(array_distinct(split_ids("neighborhoods"))).alias("neighborhood_id"),
        col("price").cast("double"),
        (col("price") / col("area")).alias("per_sqft"),
    )
    unpivoted = with_neighborhoods.unpivot(
        "neighborhood_id", ["price", "per_sqft"], "measure", "amount"
    )
    is_price = col("measure") == "price"
    medians = (
        value_ranks(unpivoted, ["neighborhood_id", "measure"], "amount")
        .groupBy("neighborhood_id")
        .agg(
            value_count(is_price).alias("properties"),
            median(is_price).alias("median_price"),
            median(~is_price).alias("median_price_per_sqft"),
        )
    )
    return neighborhoods.select("neighborhood_id", "name", "city").join(
        medians, "neighborhood_id"
    )


def gross_yields(listings: DataFrame) -> DataFrame:
    """Compute gross rental yield (annualized median rent / median asking price) by market and bedroom count."""
    latest = get_latest_priced_listings(
        listings.where(col("feed").isin(FOR_RENT, FOR_SALE)), "market", "beds"
    )
    is_rental = col("feed") == FOR_RENT
    return (
        value_ranks(
            latest.where(all_not_null("beds")), ["market", "beds", "feed"], "price"
        )
        .groupBy("market", "beds")
        .agg(
            value_count(is_rental).alias("rentals"),
            value_count(~is_rental).alias("offers"),
            median(is_rental).alias("median_rent"),
            median(~is_rental).alias("median_price"),
        )
        .where(all_not_null("median_rent", "median_price"))
        .withColumn("gross_yield", 12 * col("median_rent") / col("median_price"))
    )


def find_comparables(
    listings: DataFrame,
    max_comparables: int = COMPARABLES,
    radius_m: float = COMPARABLE_RADIUS_M,
) -> DataFrame:
    """Find the nearest sold properties of the same type for each for-sale property, regardless of market."""
    latest = get_latest_delivery(
        listings,
        ["property_id"],
        "feed",
        "prop_type",
        "price",
        "address.lat",
        "address.lon",
    )
    lat, lon = col("lat"), col("lon")
    has_valid_coordinates = (
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    valid_listings = latest.where(
        has_valid_coordinates & all_not_null("prop_type") & (col("price") > 0)
    )
    points = checkpoint(
        valid_listings.selectExpr(
            "property_id AS id", "feed", "prop_type", "lat", "lon", "price AS value"
        )
    )
    for_sale, sold = (points.where(col("feed") == feed) for feed in (FOR_SALE, SOLD))
    return nearest_neighbors(
        for_sale, sold, ["prop_type"], max_comparables, radius_m
    ).selectExpr(
        "id AS property_id",
        "place",
        "neighbor_id AS comparable_id",
        "cast(distance_m AS int) AS distance_m",
        "value AS comparable_price",
    )


def market_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing counts and prices for each feed by state, county and city, with subtotals."""
    return roll_up_prices(read_listings(spark, data_dir))


def neighborhood_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare asking prices across neighborhoods using the staged warehouse tables."""
    staged_tables = read_tables(
        spark, data_dir, "staged_properties", "staged_addresses", "staged_neighborhoods"
    )
    return price_neighborhoods(*staged_tables)


def rent_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross rental yields from the for-rent and for-sale feeds."""
    return gross_yields(read_listings(spark, data_dir))


def nearby_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest sold properties of the same type within 2 km of each for-sale property."""
    return find_comparables(read_listings(spark, data_dir))
