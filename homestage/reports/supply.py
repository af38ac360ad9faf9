"""Listing inventory and time-on-market reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from homestage.functions.columns import positive_or_null, all_not_null
from homestage.functions.times import wall_time
from homestage.model.deliveries import ARRIVAL_ORDER, batch_date_range
from homestage.model.listing import FOR_SALE, SOLD
from homestage.operators.quantiles import median, value_count, value_ranks
from homestage.sources.datasets import read_listings

# A for-sale listing expires this many days after it last appears in the feed.
OFFER_LAPSES_AFTER_DAYS = 31


def _offers_and_sales(listings: DataFrame) -> DataFrame:
    return listings.where(all_not_null("listing_id") & col("feed").isin(FOR_SALE, SOLD))


def _first_record_in_feed(feed: str, *columns: str) -> Column:
    """Return an aggregate expression that selects a listing's earliest record in ``feed``."""
    return F.min(when(col("feed") == feed, struct(*ARRIVAL_ORDER, *columns)))


def time_on_market(listings: DataFrame) -> DataFrame:
    """Summarize days on market and sale-to-ask ratio by market, measured from each listing's first for-sale record."""
    first_records = (
        _offers_and_sales(listings)
        .groupBy("listing_id")
        .agg(
            _first_record_in_feed(FOR_SALE, "list_date", "price").alias("offer"),
            _first_record_in_feed(SOLD, "last_update", "price", "market").alias("sale"),
        )
    )
    list_date, sale_date = (
        wall_time(field).cast("date")
        for field in ("offer.list_date", "sale.last_update")
    )
    sales = first_records.select(
        "sale.market",
        datediff(sale_date, list_date).cast("double").alias("days"),
        (positive_or_null("sale.price") / positive_or_null("offer.price")).alias(
            "sale_to_ask"
        ),
    ).where(col("days") >= 0)
    unpivoted = sales.unpivot("market", ["days", "sale_to_ask"], "measure", "amount")
    is_days = col("measure") == "days"
    return (
        value_ranks(unpivoted, ["market", "measure"], "amount")
        .groupBy("market")
        .agg(
            value_count(is_days).alias("sales"),
            median(is_days).alias("median_days"),
            value_count(is_days & (col("value") <= 30)).alias("within_30_days"),
            median(~is_days).alias("median_sale_to_ask"),
        )
    )


def offer_periods(listings: DataFrame) -> DataFrame:
    """Return each listing's market and non-empty active interval ``[opens, closes)``, ended by sale or expiry."""

    def batch_date_in_feed(feed: str) -> Column:
        return when(col("feed") == feed, col("batch_date"))

    close_date = least(
        F.min(batch_date_in_feed(SOLD)),
        date_add(F.max(batch_date_in_feed(FOR_SALE)), OFFER_LAPSES_AFTER_DAYS),
    )
    return (
        _offers_and_sales(listings)
        .groupBy("listing_id")
        .agg(
            _first_record_in_feed(FOR_SALE, "market").alias("offer"),
            close_date.alias("closes"),
        )
        .selectExpr("listing_id", "offer.market", "offer.batch_date AS opens", "closes")
        .where(col("closes") > col("opens"))
    )


def count_inventory(listings: DataFrame) -> DataFrame:
    """Count opened, closed and active listings per market and calendar day.

    Each listing produces an open and a close event rather than one row per active day. The active count is a
    running sum of those events, forward-filled over days with no events.
    """
    start_date, end_date = (lit(day).cast("date") for day in batch_date_range(listings))
    periods = offer_periods(listings).withColumn("first_day", start_date)
    events = periods.selectExpr(
        "market",
        "stack(3, opens, 1L, 0L, closes, 0L, 1L, first_day, 0L, 0L) AS (since, opened, closed)",
    )
    agg_exprs = [F.sum("opened").alias("opened"), F.sum("closed").alias("closed")]
    daily_counts = (
        events.where(col("since") <= end_date)
        .groupBy("market", "since")
        .agg(*agg_exprs)
    )

    # After aggregation, each market has at most one row per date.
    market_window = Window.partitionBy("market").orderBy("since")
    intervals = daily_counts.withColumns(
        {
            "active": F.sum(col("opened") - col("closed")).over(market_window),
            "until": coalesce(date_sub(lead("since").over(market_window), 1), end_date),
        }
    )
    return intervals.withColumn("day", explode(sequence("since", "until"))).selectExpr(
        "market",
        "day",
        "if(day = since, opened, 0) AS opened",
        "if(day = since, closed, 0) AS closed",
        "active",
    )


def days_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sold listings to their first for-sale record and report time on market and sale-to-ask ratio."""
    return time_on_market(read_listings(spark, data_dir))


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active for-sale listings per market and day, including days with no batch."""
    return count_inventory(read_listings(spark, data_dir))
