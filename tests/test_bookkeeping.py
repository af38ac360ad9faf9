"""Tests for load metrics and audit records. Malformed pages and out-of-range values are synthetic test data."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, repeat

from homestage.changes.versions import find_retired_photos
from homestage.functions.id_lists import register_join_ids
from homestage.model.formats import NUMBERED_LISTINGS
from homestage.model.tables import AGENTS, PROPERTIES
from homestage.operators.cutoff import fixed_cutoff
from homestage.operators.sequences import OrderedGroups
from homestage.plans.curation import curate
from homestage.plans.landing import land_pages
from homestage.plans.staging import stage_curated
from homestage.plans.warehouse import Warehouse, merge_report
from homestage.quality.losses import find_unloaded_batches
from homestage.sources.datasets import SCHEMAS
from homestage.sources.service import ServiceResponse, Fetcher
from homestage.sources.tables import KeyedTable
from homestage.sources.zones import curated_zone, fetch_log, quarantine_zone, raw_zone
from tests.support.frames import (
    BATCH_DATE,
    envelope,
    frame,
    make_listing,
    make_listings_df,
    make_pages_df,
    settings,
    collect_sorted_tuples,
)


def test_overflow_is_recorded_or_raises_in_strict_mode(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), [AGENTS, PROPERTIES])
    listings_df = make_listings_df(
        spark, make_listing(beds=3_000_000_000), make_listing(property_id="P2", beds=2)
    )
    with pytest.raises(ValueError, match="3000000000 doesn't fit properties.beds"):
        replace(warehouse, strict=True).load(
            listings_df, NUMBERED_LISTINGS.precedence()
        )
    assert not warehouse.table(AGENTS).exists()
    warehouse.load(listings_df, NUMBERED_LISTINGS.precedence())
    assert collect_sorted_tuples(
        warehouse.table(PROPERTIES).read(), "property_id", "beds"
    ) == [("P1", None), ("P2", 2)]
    [(table, key, *details)] = collect_sorted_tuples(warehouse.overflows().read())
    assert (table, details) == (
        "properties",
        ["beds", "3000000000", "out_of_range"],
    ) and '"property_id":"P1"' in key


def test_merge_metrics_are_unaffected_by_later_merges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int", ("key",))
    batches = [[None, 1], [None, 2], [3, 4, 5], []]
    merges = {
        str(n): table.merge(frame(spark, table.schema, [(key,) for key in keys]))
        for n, keys in enumerate(batches)
    }
    assert collect_sorted_tuples(merge_report(merges)) == [
        ("0", 0, 2, 0, 2),
        ("1", 2, 1, 1, 3),
        ("2", 3, 3, 0, 6),
        ("3", 6, 0, 0, 6),
    ]


def test_clean_rerun_clears_quarantine_only_for_its_batch(spark, tmp_path):
    curated = curated_zone(spark, f"{tmp_path}/curated")
    warehouse = Warehouse(spark, f"{tmp_path}/tables", [AGENTS])
    curation_quarantine = quarantine_zone(spark, f"{tmp_path}/a")
    staging_quarantine = quarantine_zone(spark, f"{tmp_path}/b")
    invalid_bodies = ["<html>", envelope(make_listing(price="ask"))]
    next_date = BATCH_DATE + timedelta(1)
    invalid_pages_df = make_pages_df(spark, *invalid_bodies).union(
        make_pages_df(spark, *invalid_bodies, day=next_date)
    )
    for pages_df, dates in (invalid_pages_df, None), (
        make_pages_df(spark, envelope(make_listing())),
        [BATCH_DATE],
    ):
        curate(pages_df, curated, curation_quarantine, fixed_cutoff(None))
        stage_curated(curated, warehouse, staging_quarantine, dates)
    assert (
        collect_sorted_tuples(curation_quarantine.read(), "batch_date")
        == collect_sorted_tuples(staging_quarantine.read(), "batch_date")
        == [(next_date,)]
    )


def test_landing_does_not_read_pages_into_columnar_batches(spark, tmp_path):
    requests_df = frame(
        spark,
        SCHEMAS["feed_requests"],
        [(n, BATCH_DATE, "feed", "Town", "QA", n, 200) for n in range(50)],
    )
    raw = raw_zone(spark, f"{tmp_path}/raw")
    fetcher = Fetcher(lambda _: ServiceResponse(200, "é\n" * 100_000))
    # With this setting, reading any Parquet file fails.
    with settings(spark, {"spark.sql.parquet.columnarReaderBatchSize": "-1"}):
        land_pages(requests_df, fetcher, raw, fetch_log(spark, f"{tmp_path}/log"))
    assert raw.read().where(col("body") == repeat(lit("é\n"), 100_000)).count() == 50


def test_all_skewed_groups_are_sliced_regardless_of_count(spark, tiny_hot_groups):
    groups = OrderedGroups.of(
        spark.range(1200 * 7).selectExpr("id % 1200 AS key", "id"), ["key"], ["id"]
    )
    assert groups.frame.where("_slice IS NULL").isEmpty()
    assert (
        groups.with_sum_before("before", lit(1))
        .rows()
        .where("before = id DIV 1200")
        .count()
        == 1200 * 7
    )


def test_already_staged_version_is_not_counted_as_lost(spark):
    listings_df = make_listings_df(
        spark, make_listing(listing_id="staged"), make_listing(listing_id="lost")
    )
    staged_df = frame(
        spark,
        "listing_id string, last_update string",
        [("staged", "2024-03-31 08:00:00"), ("lost", "")],
    )
    assert collect_sorted_tuples(
        find_unloaded_batches(
            listings_df, frame(spark, SCHEMAS["load_runs"], []), staged_df
        )
    ) == [(BATCH_DATE, 2, 1)]


def test_late_arriving_version_does_not_retire_photos(spark):
    late_listing = make_listing(
        photos=[{"href": "old"}],
        last_update="2020-01-01",
        batch_date=BATCH_DATE + timedelta(9),
    )
    photos_df = frame(
        spark,
        "property_id string, href string, tag string",
        [("P1", "old", "t"), ("P1", "new", "t")],
    )
    retired_df = find_retired_photos(
        make_listings_df(spark, make_listing(photos=[{"href": "new"}]), late_listing),
        photos_df,
    )
    assert collect_sorted_tuples(retired_df, "href", "absent_on") == [
        ("old", BATCH_DATE)
    ]


def test_join_ids_sql_function_accepts_any_struct_array(spark):
    register_join_ids(spark)
    arrays = [
        [{"name": "n", "id": "x"}, None, {"name": "m"}, {"id": ""}],
        [],
        None,
        [{"id": "y"}],
    ]
    df = frame(
        spark,
        "items array<struct<name string, id string>>",
        [(items,) for items in arrays],
    )
    actual = df.selectExpr(
        "join_ids(items)", "join_ids(items.id)", "join_id_list(items.id)"
    ).collect()
    assert [tuple(row) for row in actual] == [
        (text,) * 3 for text in ("x|null|null|", None, None, "y")
    ]
    with pytest.raises(AnalysisException):
        df.selectExpr("join_id_list(items)")
