"""Distinct counts, percentiles and frequent values computed with mergeable sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
)

from homestage.functions.columns import all_not_null
from homestage.reports.prices import get_latest_priced_listings
from homestage.runtime import checkpoint, work_folder
from homestage.sources.datasets import read_listings
from homestage.sources.tables import KeyedTable, Merge

# 2**14 HyperLogLog registers take at most 16 KB and give a standard error of about 0.8%.
REGISTER_BITS = 14
TRAILING_DAYS = (1, 7, 30)
PERCENTILES = (10, 50, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000
FREQUENT_SHARE = 0.01

# Number of hash buckets per field in the first pass of the frequent-value search.
_BUCKETS = 1 << 16


def _distinct_sketch(column: str) -> Column:
    # Hash the value first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(when(all_not_null(column), xxhash64(column)), REGISTER_BITS)


def _estimate_union(sketches: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketches, allowDifferentLgConfigK=True))


def estimate_market_counts(listings: DataFrame) -> DataFrame:
    """Estimate distinct properties, agents and offices per market, plus a grand total row with a null market."""
    exploded = listings.select(
        "market",
        col("property_id").alias("properties"),
        posexplode_outer("agents.id").alias("pos", "agents"),
        col("office.id").alias("offices"),
    )
    sketch_columns = ("properties", "agents", "offices")
    sketches = exploded.groupBy("market").agg(
        count_if(coalesce("pos", lit(0)) == 0).alias("records"),
        *(_distinct_sketch(name).alias(name) for name in sketch_columns),
    )
    agg_exprs = [
        coalesce(F.sum("records"), lit(0)).alias("records"),
        *(_estimate_union(col(name)).alias(name) for name in sketch_columns),
    ]
    return (
        sketches.groupBy("market")
        .agg(*agg_exprs)
        .unionByName(sketches.agg(*agg_exprs), allowMissingColumns=True)
    )


def summary_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the summary table, which stores a record count and a property ID sketch for each batch."""
    schema = "feed string, batch_date date, records bigint, sketch binary"
    return KeyedTable(spark, path, schema, ("feed", "batch_date"))


def store_summaries(summaries: KeyedTable, batches: DataFrame) -> Merge:
    """Summarize complete listing batches and upsert the results, replacing their existing summaries."""
    batch_summaries = batches.groupBy(*summaries.keys).agg(
        count("*").alias("records"), _distinct_sketch("property_id").alias("sketch")
    )
    return summaries.merge(checkpoint(batch_summaries))


def estimate_trailing_properties(summaries: DataFrame) -> DataFrame:
    """Estimate rolling distinct property counts per feed and batch date, using only the batch summaries."""
    exploded = summaries.withColumn(
        "age", explode(sequence(lit(0), lit(max(TRAILING_DAYS) - 1)))
    )
    trailing_counts = exploded.groupBy(
        "feed", date_add("batch_date", "age").alias("batch_date")
    ).agg(
        F.sum(when(col("age") == 0, col("records"))).alias("records"),
        *(
            _estimate_union(when(col("age") < days, col("sketch"))).alias(
                f"properties_{days}d"
            )
            for days in TRAILING_DAYS
        ),
    )
    return trailing_counts.where(all_not_null("records"))


def estimate_price_percentiles(listings: DataFrame) -> DataFrame:
    """Estimate percentiles of the latest prices by feed, state and property type, without interpolation."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    grouped = get_latest_priced_listings(
        listings, "address.state_code", "prop_type"
    ).groupBy("feed", "state_code", "prop_type")
    price_percentiles = percentile_approx("price", quantiles, PERCENTILE_ACCURACY)
    return grouped.agg(
        count("*").alias("properties"),
        *(
            price_percentiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )


def find_frequent_values(
    listings: DataFrame, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return exact counts of the markets, offices, agents and photos in at least ``share`` of the records.

    A frequent value always falls in a frequent hash bucket. Only values in those buckets are counted individually,
    which avoids shuffling the long tail of rare values. The broadcast has at most one row per field and bucket.
    """
    field_arrays = {
        "market": array("market"),
        "office": array("office.id"),
        "agent": col("agents.id"),
        "photo": col("photos.href"),
    }
    is_frequent = col("records") >= share * listings.count()
    field_structs = [
        struct(lit(name).alias("field"), column.alias("held"))
        for name, column in field_arrays.items()
    ]
    values = listings.select(inline(array(*field_structs))).select(
        "field", explode(array_distinct("held")).alias("value")
    )
    hashed = values.where(all_not_null("value")).withColumn(
        "bucket", pmod(xxhash64("value"), _BUCKETS)
    )
    frequent_buckets = (
        hashed.groupBy("field", "bucket")
        .agg(count("*").alias("records"))
        .where(is_frequent)
    )
    candidates = hashed.join(
        broadcast(frequent_buckets), ["field", "bucket"], "left_semi"
    )
    return (
        candidates.groupBy("field", "value")
        .agg(count("*").alias("records"))
        .where(is_frequent)
    )


def approx_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct property, agent and office counts per market and overall."""
    return estimate_market_counts(read_listings(spark, data_dir))


def approx_rolling_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store batch summaries and use them to estimate rolling 1-, 7- and 30-day distinct property counts."""
    summaries = summary_table(spark, work_folder(spark, "batch-summaries"))
    store_summaries(summaries, read_listings(spark, data_dir))
    return estimate_trailing_properties(summaries.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price distribution by feed, state and property type."""
    return estimate_price_percentiles(read_listings(spark, data_dir))


def frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offices, agents, markets and photos that occur in a large share of all records."""
    return find_frequent_values(read_listings(spark, data_dir))
