"""Parse the JSON sale and tax histories of listings and fit a repeat-sales price index."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, lit, log

from homestage.functions.columns import evaluate_once, all_not_null
from homestage.functions.json_text import is_json, json_fields, starts_with_bracket
from homestage.functions.times import iso_date
from homestage.sources.datasets import read_listings, read_table

BASE_INDEX = 100.0


def _explode_history(df: DataFrame, history_column: str, schema: str) -> DataFrame:
    """Explode a history array into one parsed row per JSON object. Fields of the wrong type become null."""
    exploded = df.where(all_not_null("property_id")).select(
        "property_id", explode(history_column).alias("text")
    )
    json_objects = exploded.where(starts_with_bracket("text", "{") & is_json("text"))
    return json_objects.withColumn(
        "entry", evaluate_once(json_fields("text", schema))
    ).select("property_id", "entry.*")


def past_sales(df: DataFrame) -> DataFrame:
    """Return the ``sold_history`` entries that have a valid date, with the price as ``amount``."""
    entries = _explode_history(df, "sold_history", "date string, price bigint")
    sales = entries.select(
        "property_id",
        iso_date("date").alias("event_date"),
        col("price").alias("amount"),
    )
    return sales.where(all_not_null("event_date"))


def tax_bills(df: DataFrame) -> DataFrame:
    """Return the ``tax_history`` entries that have a valid year, dated January 1, with the tax as ``amount``."""
    entries = _explode_history(df, "tax_history", "year int, tax bigint").where(
        col("year").between(1, 9999)
    )
    return entries.selectExpr(
        "property_id", "make_date(year, 1, 1) AS event_date", "tax AS amount"
    )


def history_events(properties: DataFrame) -> DataFrame:
    """Return the distinct sale and tax events for each property."""
    sales = past_sales(properties).withColumn("kind", lit("sale"))
    taxes = tax_bills(properties).withColumn("kind", lit("tax"))
    return (
        sales.unionByName(taxes)
        .select("property_id", "kind", "event_date", "amount")
        .distinct()
    )


def resales_by_years(listings: DataFrame) -> DataFrame:
    """Count consecutive sale pairs and sum their log returns by purchase year and later resale year."""
    grouped_sales = (
        past_sales(listings)
        .where(col("amount") > 0)
        .groupBy("property_id", "event_date")
    )
    # After aggregation, each property has at most one row per date.
    property_window = Window.partitionBy("property_id").orderBy("event_date")
    resales = grouped_sales.agg(F.max("amount").alias("price")).select(
        F.year(lag("event_date").over(property_window)).alias("bought"),
        F.year("event_date").alias("sold"),
        log(col("price") / lag("price").over(property_window)).alias("gain"),
    )
    by_year_pair = resales.where(col("bought") < col("sold")).groupBy("bought", "sold")
    return by_year_pair.agg(count("*").alias("pairs"), F.sum("gain").alias("gain"))


def _solve_index_levels(resales: Sequence[Row]) -> pa.Table:
    """Solve the normal equations, which have one unknown per year regardless of the number of properties."""
    years = sorted({year for row in resales for year in (row.bought, row.sold)})
    year_to_index = {year: index for index, year in enumerate(years)}
    normal_matrix = np.zeros((len(years), len(years)))
    rhs = np.zeros(len(years))
    for row in resales:
        pair_indices = [year_to_index[row.bought], year_to_index[row.sold]]
        normal_matrix[np.ix_(pair_indices, pair_indices)] += row.pairs * np.array(
            [[1, -1], [-1, 1]]
        )
        rhs[pair_indices] += [-row.gain, row.gain]

    connected = np.arange(len(years)) == 0
    while (reachable := normal_matrix[connected].any(axis=0)).sum() > connected.sum():
        connected = reachable
    free_indices = np.flatnonzero(connected)[1:]
    log_levels = np.zeros(len(years))
    log_levels[free_indices] = np.linalg.solve(
        normal_matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return pa.table(
        {
            "sale_year": pa.array(years, pa.int32()),
            "pairs": normal_matrix.diagonal().astype(np.int64),
            "price_index": pa.array(BASE_INDEX * np.exp(log_levels), mask=~connected),
        }
    )


def fit_price_index(listings: DataFrame) -> DataFrame:
    """Fit a yearly least-squares repeat-sales index (Bailey, Muth and Nourse), with the earliest year set to 100.

    The index is null for years not connected to the base year by a chain of resales.
    """
    return listings.sparkSession.createDataFrame(
        _solve_index_levels(resales_by_years(listings).collect())
    )


def unpack_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the staged sale and tax histories into a typed child table."""
    return history_events(read_table(spark, data_dir, "staged_properties"))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yearly home price index to the properties that sold more than once."""
    return fit_price_index(read_listings(spark, data_dir))
