"""Test that the models score the expected rows, are accurate on held-out data and avoid target leakage."""

import math
import statistics
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from homestage.learning.photos import tag_untagged_photos
from homestage.learning.prices import price_estimates
from homestage.learning.sales import sale_likelihood
from homestage.learning.segments import listing_segments
from homestage.sources.datasets import read_listings
from tests.support.frames import (
    assert_same_rows,
    make_listing,
    make_listings_df,
    collect_dicts,
    query_duckdb,
    collect_sorted_tuples,
)

FIRST_PRICED_OFFERS_SQL = """
    SELECT property_id, market, price, batch_date >= '2024-03-01' AS scored
    FROM listings
    WHERE feed = 'list-for-sale' AND property_id IS NOT NULL AND price BETWEEN 10000 AND 20000000
    QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY batch_date, record_id) = 1
"""
SCORED_OFFERS_SQL = """
    SELECT property_id, first_batch,
           EXISTS (FROM listings s WHERE s.feed = 'list-sold' AND s.property_id = o.property_id
                                     AND s.batch_date - first_batch BETWEEN 0 AND 30) AS sold
    FROM (SELECT property_id, min(batch_date) AS first_batch FROM listings WHERE feed = 'list-for-sale' GROUP BY 1) o
    WHERE property_id IS NOT NULL AND first_batch BETWEEN '2024-02-01' AND '2024-03-01'
"""
SEGMENTED_HOMES_SQL = """-- with: last_in_feed
    SELECT property_id, [ln(price), ln(building_size.size), beds, year_built] AS traits
    FROM last_in_feed
    WHERE feed = 'list-for-sale' AND price BETWEEN 10000 AND 20000000 AND building_size.size > 0
      AND building_size.units = 'sqft' AND beds BETWEEN 0 AND 20 AND year_built BETWEEN 1800 AND 2030
"""
DESCRIBED_PHOTOS_SQL = """
    SELECT property_id, photo.href, photo.tags[1].label AS known_tag,
           known_tag IS NULL OR batch_date >= '2024-03-01' AS scored
    FROM (SELECT *, unnest(photos) AS photo, generate_subscripts(photos, 1) AS pos FROM listings)
    WHERE property_id IS NOT NULL AND photo.href IS NOT NULL AND photo.description IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY property_id, photo.href ORDER BY batch_date, record_id, pos) = 1
"""


@pytest.fixture(params=["large", "awkward"])
def folder(request, sample_root) -> tuple[str, bool]:
    """Return a data directory and whether it has enough signal for accuracy checks."""
    if request.param == "large":
        return str(sample_root / "sf0.1"), True
    return request.getfixturevalue("awkward_dir"), False


def load_training_and_scoring_rows(
    data_dir: str, sql: str
) -> tuple[list[dict], list[dict]]:
    splits = [], []
    for row in query_duckdb(data_dir, sql):
        splits[row.pop("scored")].append(row)
    return splits


def stored(listings_df, tmp_path) -> str:
    listings_df.write.parquet(str(tmp_path / "listings.parquet"))
    return str(tmp_path)


def test_price_estimates(spark, folder):
    data_dir, has_signal = folder
    training_rows, scoring_rows = load_training_and_scoring_rows(
        data_dir, FIRST_PRICED_OFFERS_SQL
    )
    rows = collect_dicts(price_estimates(spark, data_dir))
    estimates = [row.pop("estimate") for row in rows]
    assert_same_rows(rows, scoring_rows)
    assert all(0 < estimate < math.inf for estimate in estimates)

    def median_relative_error(predictions):
        return statistics.median(
            abs(prediction - row["price"]) / row["price"]
            for prediction, row in zip(predictions, rows)
        )

    if has_signal:
        baseline_price = statistics.median(row["price"] for row in training_rows)
        assert (
            median_relative_error(estimates)
            <= median_relative_error([baseline_price] * len(rows)) / 2
        )


def test_price_estimates_have_no_target_leakage(spark, sample_root, tmp_path):
    data_dir = str(sample_root / "sf0.01")
    masked_price = when(
        (col("batch_date") >= "2024-03-01") & col("price").between(10_000, 20_000_000),
        55_555,
    )
    masked_dir = stored(
        read_listings(spark, data_dir).withColumn(
            "price", masked_price.otherwise(col("price"))
        ),
        tmp_path,
    )
    before, after = (
        dict(
            collect_sorted_tuples(price_estimates(spark, d), "property_id", "estimate")
        )
        for d in (data_dir, masked_dir)
    )
    assert after == pytest.approx(before)


def test_sale_likelihood(spark, folder):
    data_dir, has_signal = folder
    rows = collect_dicts(sale_likelihood(spark, data_dir))
    scores = np.array([row.pop("probability") for row in rows])
    sold = np.array([row["sold"] for row in rows])
    assert_same_rows(rows, query_duckdb(data_dir, SCORED_OFFERS_SQL))
    assert ((scores >= 0) & (scores <= 1)).all()
    if has_signal:
        roc_auc = (1 + np.sign(scores[sold][:, None] - scores[~sold]).mean()) / 2
        assert roc_auc >= 0.57


def test_listing_segments(spark, folder):
    data_dir, has_signal = folder
    segment_by_property = dict(
        collect_sorted_tuples(
            listing_segments(spark, data_dir), "property_id", "segment"
        )
    )
    homes = query_duckdb(data_dir, SEGMENTED_HOMES_SQL)
    assert set(segment_by_property) == {home["property_id"] for home in homes} and set(
        segment_by_property.values()
    ) <= set(range(8))

    features = np.array([home["traits"] for home in homes])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids, labels = np.unique(
        [segment_by_property[home["property_id"]] for home in homes],
        return_inverse=True,
    )
    centroids = np.array(
        [features[labels == index].mean(axis=0) for index in range(len(segment_ids))]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(features)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    if has_signal:
        assert (
            len(segment_ids) == 8
            and assigned_sq_distances.sum() <= 0.35 * (features**2).sum()
        )


def test_tag_untagged_photos(spark, folder):
    data_dir, has_signal = folder
    training_rows, scoring_rows = load_training_and_scoring_rows(
        data_dir, DESCRIBED_PHOTOS_SQL
    )
    rows = collect_dicts(tag_untagged_photos(spark, data_dir))
    predicted_tags = [row.pop("predicted_tag") for row in rows]
    assert_same_rows(rows, scoring_rows)
    assert set(predicted_tags) <= {row["known_tag"] for row in training_rows}
    if has_signal:
        assert (
            statistics.mean(
                tag == row["known_tag"]
                for tag, row in zip(predicted_tags, rows)
                if row["known_tag"]
            )
            >= 0.7
        )


def home(property_id: str, batch_date: date, description: str = "Straße") -> dict:
    photos = [{"href": "h", "description": description, "tags": [{"label": "street"}]}]
    attributes = {
        "price": 50_000,
        "building_size": {"size": 900, "units": "sqft"},
        "beds": 2,
        "year_built": 1999,
    }
    return make_listing(
        property_id=property_id, batch_date=batch_date, photos=photos, **attributes
    )


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    data_dir = stored(make_listings_df(spark, home("new", date(2024, 3, 1))), tmp_path)
    for job in price_estimates, sale_likelihood, tag_untagged_photos:
        assert [row[-1] for row in job(spark, data_dir).collect()] == [None]


def test_models_handle_single_training_row(spark, tmp_path):
    homes = [
        home("old", date(2024, 1, 1)),
        {**home("new", date(2024, 3, 1), ""), "market": "Unseen, ST"},
    ]
    data_dir = stored(make_listings_df(spark, *homes), tmp_path)
    assert price_estimates(spark, data_dir).first().estimate == pytest.approx(50_000)
    assert sale_likelihood(spark, data_dir).first().probability == 0
    assert tag_untagged_photos(spark, data_dir).first().predicted_tag == "street"
    assert collect_sorted_tuples(listing_segments(spark, data_dir), "segment") == [
        (0,),
        (0,),
    ]
