"""Predict from a home's first listing record whether it will sell within ``HORIZON_DAYS``."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    datediff,
    exists,
    lit,
    log,
    log1p,
)

from homestage.functions.times import wall_time
from homestage.learning import features
from homestage.model.deliveries import get_first_delivery
from homestage.model.listing import FOR_SALE, SOLD
from homestage.runtime import checkpoint, work_folder
from homestage.sources.datasets import read_listings

HORIZON_DAYS = 30


def _sale_features() -> Column:
    """Build raw features from a single record's property attributes and listing status."""
    days_listed = datediff("batch_date", wall_time("list_date").cast("date"))
    return features.to_double_array(
        log1p(coalesce(array_size("photos.href"), lit(0))),
        features.null_if_out_of_range("year_built", features.PLAUSIBLE_YEARS) - 1980,
        log(
            features.null_if_out_of_range("price", features.PLAUSIBLE_PRICES) / 300_000
        ),
        log1p(features.null_if_out_of_range(days_listed, (0, 3_650))),
        *features.display_flag_columns(
            ["is_pending", "is_contingent", "price_reduced"]
        ),
    )


def labeled_offers(listings: DataFrame) -> DataFrame:
    """Return each property's first for-sale listing and ``facts``, labeled ``sold`` if it sold within the horizon."""
    offers = get_first_delivery(
        listings.where(col("feed") == FOR_SALE),
        ["property_id"],
        _sale_features().alias("facts"),
    )
    # The collected set is bounded: at most one entry per property per day.
    sale_days = collect_set("batch_date").alias("sale_days")
    sales = listings.where(col("feed") == SOLD).groupBy("property_id").agg(sale_days)
    is_sold = exists(
        "sale_days", lambda day: datediff(day, "batch_date").between(0, HORIZON_DAYS)
    )
    return offers.join(sales, "property_id", "left").select(
        "property_id",
        col("batch_date").alias("first_batch"),
        coalesce(is_sold, lit(False)).alias("sold"),
        "facts",
    )


def train_sale_model(offers: DataFrame, path: str) -> None:
    """Fit a logistic regression on ``labeled_offers`` rows and save it to ``path``. Requires at least one row."""
    training_df = offers.select(
        features.feature_vector("facts").alias("features"),
        col("sold").cast("double").alias("label"),
    )
    LogisticRegression(family="binomial", regParam=0.05, tol=1e-4).fit(
        training_df
    ).save(path)


def predict_sales(offers: DataFrame, path: str) -> DataFrame:
    """Score offers with the saved model, adding the ``probability`` of a sale within the horizon."""
    scored = LogisticRegressionModel.load(path).transform(
        offers.withColumn("features", features.feature_vector("facts"))
    )
    return scored.select(
        *offers.columns, vector_to_array("probability")[1].alias("probability")
    )


def sale_likelihood(
    spark: SparkSession,
    data_dir: str,
    score_from: date = date(2024, 2, 1),
    score_to: date = date(2024, 3, 1),
) -> DataFrame:
    """Train on homes first listed before ``score_from`` and score those listed from then through ``score_to``."""
    offers = checkpoint(
        labeled_offers(read_listings(spark, data_dir)).where(
            col("first_batch") <= score_to
        )
    )
    is_scoring_row = col("first_batch") >= score_from
    if offers.where(~is_scoring_row).isEmpty():
        return offers.drop("facts").withColumn("probability", lit(None).cast("double"))
    path = work_folder(spark, "sale-model")
    train_sale_model(offers.where(~is_scoring_row), path)
    return predict_sales(offers.where(is_scoring_row), path).drop("facts")
