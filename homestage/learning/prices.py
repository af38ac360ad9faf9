"""Estimate asking prices using linear regression with residual corrections by market, type and postal code."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    substring_index,
    trim,
)

from homestage.learning import features
from homestage.model.deliveries import get_first_delivery, square_feet
from homestage.model.listing import FOR_SALE
from homestage.operators.joins import lookup
from homestage.runtime import checkpoint, work_folder
from homestage.sources.datasets import read_listings

# Each correction is fitted to the residuals of the previous step. Corrections are stored as tables, so the
# model scales with the number of locations without having to fit in a single process's memory.
CORRECTION_KEYS = {
    "market": ("market",),
    "type": ("prop_type",),
    "postal_code": ("market", "postal_code"),
}
# Pseudo-counts that shrink each correction toward zero, as if this many extra homes had a zero residual.
PRIOR_COUNTS = {"market": 1, "type": 1, "postal_code": 10}


def first_offers(listings: DataFrame) -> DataFrame:
    """Return each property's first for-sale listing with a plausible price, with raw features in ``facts``."""
    area = square_feet("building_size.size", "building_size.units")
    raw_features = features.to_double_array(
        log(
            features.null_if_out_of_range(area, features.PLAUSIBLE_SQUARE_FEET) / 1_500
        ),
        features.null_if_out_of_range("beds", features.PLAUSIBLE_ROOMS) - 3,
        features.null_if_out_of_range("baths", features.PLAUSIBLE_ROOMS) - 2,
        features.null_if_out_of_range("year_built", features.PLAUSIBLE_YEARS) - 1980,
        *features.display_flag_columns(
            ["is_foreclosure", "is_short_sale", "is_new_construction"]
        ),
    )
    postal_code = substring_index(trim("address.postal_code"), "-", 1).alias(
        "postal_code"
    )
    offers = listings.where(
        (col("feed") == FOR_SALE) & col("price").between(*features.PLAUSIBLE_PRICES)
    )
    return get_first_delivery(
        offers,
        ["property_id"],
        "market",
        "prop_type",
        postal_code,
        "price",
        raw_features.alias("facts"),
    )


def _apply_correction(
    homes: DataFrame, path: str, join_keys: Sequence[str]
) -> DataFrame:
    schema = homes.select(*join_keys, lit(0.0).alias("correction")).schema
    joined = lookup(
        homes, homes.sparkSession.read.schema(schema).parquet(path), join_keys
    )
    return joined.withColumn(
        "log_estimate", expr("log_estimate + coalesce(correction, 0)")
    ).drop("correction")


def train_price_model(offers: DataFrame, path: str) -> None:
    """Fit the model on the output of ``first_offers`` and save it to ``path``. Requires at least one row."""
    homes = offers.withColumns(
        {"features": features.feature_vector("facts"), "label": log("price")}
    )
    regression = LinearRegression(
        predictionCol="log_estimate", solver="normal", regParam=1e-3
    ).fit(homes)
    regression.save(f"{path}/regression")

    homes = regression.transform(homes)
    for name, keys in CORRECTION_KEYS.items():
        median_residual = percentile_approx(col("label") - col("log_estimate"), 0.5)
        shrinkage_factor = count("*") / (count("*") + PRIOR_COUNTS[name])
        homes.groupBy(*keys).agg(
            (median_residual * shrinkage_factor).alias("correction")
        ).write.parquet(f"{path}/{name}")
        homes = _apply_correction(homes, f"{path}/{name}", keys)


def estimate_prices(offers: DataFrame, path: str) -> DataFrame:
    """Score ``first_offers`` rows with the saved model, adding an ``estimate`` clamped to the plausible range."""
    homes = offers.withColumn("features", features.feature_vector("facts"))
    homes = (
        LinearRegressionModel.load(f"{path}/regression")
        .transform(homes)
        .drop("features")
    )
    for name, keys in CORRECTION_KEYS.items():
        homes = _apply_correction(homes, f"{path}/{name}", keys)
    min_log_price, max_log_price = (
        lit(math.log(price)) for price in features.PLAUSIBLE_PRICES
    )
    estimate = exp(least(greatest("log_estimate", min_log_price), max_log_price))
    return homes.select(*offers.columns, estimate.alias("estimate"))


def price_estimates(
    spark: SparkSession, data_dir: str, score_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Train on homes first listed before ``score_from`` and estimate prices for the rest."""
    offers = checkpoint(first_offers(read_listings(spark, data_dir)))
    is_scoring_row = col("batch_date") >= score_from
    if offers.where(~is_scoring_row).isEmpty():
        scored = offers.withColumn("estimate", lit(None).cast("double"))
    else:
        path = work_folder(spark, "price-model")
        train_price_model(offers.where(~is_scoring_row), path)
        scored = estimate_prices(offers.where(is_scoring_row), path)
    return scored.select("property_id", "market", "price", "estimate")
