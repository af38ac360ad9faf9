"""Test that the load jobs produce physical plans that scale to large inputs."""

import re

import pytest

from homestage.model import tables
from homestage.model.formats import NUMBERED_LISTINGS
from homestage.operators.cutoff import previous_success_cutoff
from homestage.operators.joins import upsert
from homestage.plans.curation import curate_pages
from homestage.plans.records import parse_pages
from homestage.plans.warehouse import build_merge_source
from homestage.runtime import spooled
from homestage.sources.datasets import read_listings, read_pages, read_table
from homestage.sources.zones import raw_zone
from homestage.streaming.ingest import seen_hashes_table, filter_unseen_records
from homestage.streaming.summaries import stream_listing_spells
from tests.support.frames import (
    BATCH_DATE,
    envelope,
    final_plan,
    make_listing,
    make_pages_df,
    settings,
)


@pytest.fixture
def small_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


def test_page_curation_and_parsing_avoid_shuffles_and_python_udfs(
    spark, small_dir, tmp_path
):
    zone = raw_zone(spark, str(tmp_path))
    zone.write(make_pages_df(spark, envelope(make_listing())))
    pages = zone.read([BATCH_DATE], ["list-for-sale"])
    cutoff = previous_success_cutoff(read_table(spark, small_dir, "load_runs"))
    for plan in map(final_plan, (curate_pages(pages, cutoff), parse_pages(pages))):
        assert not re.search("Exchange|Python|Arrow", plan)
        assert re.search(r"PartitionFilters: \[[^\]]*feed", plan)


@pytest.mark.parametrize("entity", tables.TABLES, ids=lambda entity: entity.name)
def test_merge_source_uses_partial_aggregation_and_one_shuffle(
    spark, small_dir, entity
):
    merge_source = build_merge_source(
        entity, read_listings(spark, small_dir), NUMBERED_LISTINGS.precedence()
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        plan = final_plan(merge_source).split("== Initial Plan ==")[0]
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan
    read_schema = plan.split("ReadSchema:")[1]
    assert "lead_forms" not in read_schema and ("photos:" in read_schema) == (
        entity is tables.PHOTOS
    )


def test_upsert_uses_sort_merge_join_when_broadcast_is_disabled(spark, small_dir):
    properties = read_table(spark, small_dir, "staged_properties")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(
            upsert(properties, properties.where("price > 0"), tables.PROPERTIES.keys)
        )
    assert "SortMergeJoin" in plan and not re.search("NestedLoop|Cartesian", plan)


def test_small_increment_does_not_shuffle_seen_hashes(spark, tmp_path):
    seen_hashes = seen_hashes_table(spark, str(tmp_path))
    hashes = spark.range(30_000).selectExpr("id", "unhex(sha(string(id))) content")
    for batch_index in range(3):
        seen_hashes.merge(hashes.where(f"id % 3 = {batch_index} AND id >= 4"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}), spooled(
        hashes.where("id < 10")
    ) as incoming:
        unseen = filter_unseen_records(
            incoming, incoming.select("content"), seen_hashes
        )
        plan = final_plan(unseen).split("== Initial Plan ==")[1]
        assert (
            re.search("BroadcastHashJoin .* LeftSemi", plan)
            and "Aggregate" not in plan
            and unseen.count() == 4
        )


def test_read_pages_shuffles_only_duplicates(spark, small_dir, tmp_path):
    responses = read_table(spark, small_dir, "feed_responses")
    responses.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/feed_responses.parquet"
    )
    plan = final_plan(read_pages(spark, str(tmp_path))).split("== Initial Plan ==")[1]
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "LeftSemi" in plan.split("Exchange hashpartitioning")[1]
    )


def test_small_increments_write_few_files_with_many_shuffle_partitions(
    spark, small_dir
):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert len(stream_listing_spells(spark, small_dir).inputFiles()) == 2
