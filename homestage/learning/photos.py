"""Measure the reliability of each photo's first tag and predict tags for untagged photos."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    avg,
    col,
    count_if,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    upper,
)

from homestage.functions.columns import all_not_null
from homestage.model.deliveries import ARRIVAL_ORDER
from homestage.operators.dedupe import keep_first, keep_last
from homestage.runtime import checkpoint
from homestage.sources.datasets import read_listings

PHOTO_KEY = ("property_id", "href")
# The model stores one weight per tag and hash bucket, so these limits cap its size at 260 MB.
MAX_TAGS = 500
WORD_BUCKETS = 2**16


def _explode_photos(listings: DataFrame, **fields: str) -> DataFrame:
    """Explode to one row per photo and delivery, with its array position and the given fields. Drops null keys."""
    field_arrays = [
        col(f"photos.{path}").alias(name)
        for name, path in {"href": "href", **fields}.items()
    ]
    photos = listings.select(
        "property_id",
        *ARRIVAL_ORDER,
        posexplode(arrays_zip(*field_arrays)).alias("pos", "photo"),
    )
    return photos.select("property_id", *ARRIVAL_ORDER, "pos", "photo.*").where(
        all_not_null(*PHOTO_KEY)
    )


def summarize_tags(listings: DataFrame) -> DataFrame:
    """Count how often each label appears, comes first and is most probable in the latest version of each photo."""
    photos = keep_last(
        _explode_photos(listings, tags="tags"), PHOTO_KEY, [*ARRIVAL_ORDER, -col("pos")]
    )

    def tag_sort_key(tag: Column, index: Column) -> Column:
        return struct(tag["probability"], -index, tag["label"].alias("label"))

    best_label = array_max(transform("tags", tag_sort_key))["label"]
    tags = photos.select(
        col("tags.label").alias("labels"), best_label.alias("best"), "tags"
    ).select("labels", "best", posexplode("tags").alias("index", "tag"))
    label = col("tag.label")
    is_first_occurrence = array_position("labels", label) == col("index") + 1
    is_first_tag = col("index") == 0
    is_best = label.eqNullSafe(col("best"))
    return (
        tags.where(label.isNotNull())
        .groupBy(label.alias("label"))
        .agg(
            count_if(is_first_occurrence).alias("photos"),
            count_if(is_first_tag).alias("as_first"),
            count_if(is_first_occurrence & is_best).alias("as_best"),
            count_if(is_first_tag & ~is_best).alias("first_not_best"),
            avg("tag.probability").alias("mean_probability"),
        )
    )


def described_photos(listings: DataFrame) -> DataFrame:
    """Return each photo's earliest version with a description, tokenized into ``words``, and its ``known_tag``."""
    versions = _explode_photos(listings, description="description", tags="tags").where(
        all_not_null("description")
    )
    tagged = versions.withColumn("known_tag", get("tags.label", 0)).drop("tags")
    # Uppercase first so that 'ß' and 'SS' case-fold to the same token.
    words = regexp_extract_all(
        lower(upper("description")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    first_versions = keep_first(tagged, PHOTO_KEY, [*ARRIVAL_ORDER, "pos"])
    return first_versions.select(
        *PHOTO_KEY, "batch_date", "known_tag", words.alias("words")
    )


def train_tagger(photos: DataFrame) -> PipelineModel:
    """Train a naive Bayes pipeline on tagged rows from ``described_photos``. The model adds ``predicted_tag``."""
    if photos.select("known_tag").distinct().limit(MAX_TAGS + 1).count() > MAX_TAGS:
        raise ValueError(
            f"The photos have more than {MAX_TAGS} different tags, too many for one model."
        )
    indexer = StringIndexer(inputCol="known_tag", outputCol="label").fit(photos)
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=WORD_BUCKETS,
            binary=True,
        ),
        NaiveBayes(smoothing=0.01),
        IndexToString(
            inputCol="prediction", outputCol="predicted_tag", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(photos))


def photo_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize photo tags, including how often the first tag (the one loaded) isn't the most probable."""
    return summarize_tags(read_listings(spark, data_dir))


def tag_untagged_photos(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 3, 1)
) -> DataFrame:
    """Train on tagged photos before ``train_before`` and predict tags for all other photos with a description."""
    photos = checkpoint(described_photos(read_listings(spark, data_dir)))
    is_training_row = all_not_null("known_tag") & (col("batch_date") < train_before)
    if photos.where(is_training_row).isEmpty():
        scored = photos.withColumn("predicted_tag", lit(None).cast("string"))
    else:
        scored = train_tagger(photos.where(is_training_row)).transform(
            photos.where(~is_training_row)
        )
    return scored.select(*PHOTO_KEY, "known_tag", "predicted_tag")
