"""Entity resolution for homes relisted under a new property id."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from homestage.functions.columns import all_of, all_not_null
from homestage.operators.graph import linked_groups, token
from homestage.operators.similarity import similar_sets
from homestage.sources.datasets import read_listings

MIN_PHOTOS = 3
MIN_PHOTO_SIMILARITY = Fraction(3, 5)


def _normalize_text(field: str) -> Column:
    return regexp_replace(trim(lower(coalesce(field, lit("")))), " {2,}", " ")


def cluster_properties(listings: DataFrame) -> DataFrame:
    """Assign each property a ``home_id`` using connected components over shared addresses and MLS numbers."""
    mls_cols = ["mls.abbreviation", "mls.id"]
    addr_cols = ["address.line", "address.city", "address.postal_code"]
    mls_token = when(all_of(col(c) != "" for c in mls_cols), token("mls", *mls_cols))
    address_token = when(
        all_of(trim(c) != "" for c in addr_cols),
        token("address", *map(_normalize_text, [*addr_cols, "address.unit"])),
    )
    property_tokens = listings.where(all_not_null("property_id")).select(
        col("property_id").alias("node"),
        explode(array(mls_token, address_token)).alias("token"),
    )
    return linked_groups(property_tokens).toDF("property_id", "home_id", "members")


def match_by_photos(
    listings: DataFrame, min_similarity: Fraction = MIN_PHOTO_SIMILARITY
) -> DataFrame:
    """Return all property pairs whose photo sets meet the ``min_similarity`` threshold."""
    photos = listings.select(
        col("property_id").alias("owner"), explode("photos.href").alias("item")
    )
    pairs = similar_sets(
        photos.where(all_not_null("owner", "item")), min_similarity, MIN_PHOTOS
    )
    return pairs.selectExpr(
        "owner_a AS property_a",
        "owner_b AS property_b",
        "cast(shared AS int) AS shared",
        "similarity",
    )


def property_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group property ids that refer to the same home."""
    return cluster_properties(read_listings(spark, data_dir))


def relistings_by_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use shared photos to find homes relisted under a new property id."""
    return match_by_photos(read_listings(spark, data_dir))
