"""Cluster homes for sale into market segments with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, exp, lit, stddev_pop, struct

from homestage.learning import features
from homestage.model.deliveries import get_latest_delivery
from homestage.model.listing import FOR_SALE
from homestage.runtime import checkpoint, work_folder
from homestage.sources.datasets import read_listings

SEGMENTS = 8
SEGMENT_FEATURES = ("log_price", "log_size", "beds", "year_built")


def homes_on_sale(listings: DataFrame) -> DataFrame:
    """Return features from each property's latest for-sale listing, dropping rows with null or implausible values."""
    offers = listings.where(col("feed") == FOR_SALE)
    latest_offers = get_latest_delivery(
        offers, ["property_id"], "price", "building_size", "beds", "year_built"
    )
    valid_offers = latest_offers.where(
        col("price").between(*features.PLAUSIBLE_PRICES)
        & (col("building_size.size") > 0)
        & (col("building_size.units") == "sqft")
        & col("beds").between(*features.PLAUSIBLE_ROOMS)
        & col("year_built").between(*features.PLAUSIBLE_YEARS)
    )
    return valid_offers.selectExpr(
        "property_id",
        "price",
        "ln(price) AS log_price",
        "ln(building_size.size) AS log_size",
        "beds",
        "year_built",
    )


def assign_segments(
    homes: DataFrame, num_segments: int = SEGMENTS, seed: int = 0
) -> DataFrame:
    """Add each home's standardized features (mean 0, variance 1) as ``point`` and its cluster as ``segment``."""
    feature_stats = homes.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in SEGMENT_FEATURES)
    ).first()
    scaled = [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(SEGMENT_FEATURES, feature_stats)
    ]
    points = homes.withColumn("point", array(*scaled))
    if not any(stddev for _, stddev in feature_stats):
        # K-means requires at least two distinct points.
        return points.withColumn("segment", lit(0))
    vectors = points.withColumn("features", array_to_vector("point"))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    ).fit(vectors)
    return model.transform(vectors).drop("features")


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Summarize each segment's size, standardized centroid (``center``) and average home attributes."""
    return segmented.groupBy("segment").agg(
        count("*").alias("properties"),
        array(
            *(avg(col("point")[axis]) for axis in range(len(SEGMENT_FEATURES)))
        ).alias("center"),
        exp(avg("log_price")).alias("price"),
        exp(avg("log_size")).alias("square_feet"),
        avg("beds").alias("beds"),
        avg("year_built").alias("year_built"),
    )


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster homes for sale into eight segments by price, size, bedrooms and age, and write the centroids."""
    segmented = assign_segments(
        checkpoint(homes_on_sale(read_listings(spark, data_dir)))
    )
    describe_segments(segmented).write.parquet(work_folder(spark, "segments"))
    return segmented.select("property_id", "price", "segment")
