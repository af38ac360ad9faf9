"""Fetch the requested pages into the raw zone and report on its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, json_object_keys, when

from homestage.functions.columns import evaluate_once, join_sorted_distinct
from homestage.functions.json_text import is_json, json_elements, starts_with_bracket
from homestage.model.listing import DATA_KEY
from homestage.operators.envelopes import NOT_JSON
from homestage.operators.joins import lookup
from homestage.runtime import run_concurrently, spooled, work_folder
from homestage.sources.datasets import read_pages, read_tables
from homestage.sources.service import Fetcher, recorded_service, with_recorded_responses
from homestage.sources.zones import Zone, fetch_log, raw_zone, zone_key

# Replays a call log. Backoff is disabled because there is no live server to overload.
REPLAY_FETCHER = Fetcher(recorded_service, first_wait_seconds=0)


def land_pages(requests: DataFrame, fetcher: Fetcher, raw: Zone, log: Zone) -> None:
    """Fetch every request, store the response bodies without validation, and log each outcome.

    Responses are materialized before use so that losing an executor doesn't repeat completed calls.
    """
    with spooled(fetcher.fetch(requests), large_values=True) as results:
        run_concurrently(
            raw.spark,
            lambda: raw.write(results.where("landed")),
            lambda: log.write(results),
        )


def landing_report(raw: Zone, log: Zone, data_key: str | None = DATA_KEY) -> DataFrame:
    """Return one row per logged request, with the record count of its stored page."""
    record_counts = raw.read().select(
        "response_id", array_size(json_elements("body", data_key)).alias("records")
    )
    return lookup(log.read(), record_counts, ["response_id"]).select(
        "request_id",
        "batch_date",
        "feed",
        "calls",
        "landed",
        "last_status",
        when(col("landed"), zone_key()).alias("zone_key"),
        "records",
    )


def describe_pages(pages: DataFrame, data_key: str | None = DATA_KEY) -> DataFrame:
    """Return each stored page's shape, top-level keys and record count, without requiring a schema."""
    with_counts = pages.withColumn(
        "records", evaluate_once(array_size(json_elements("body", data_key)))
    )
    shape = (
        when(
            col("records").isNull(),
            when(is_json("body"), "no_records").otherwise(NOT_JSON),
        )
        .when(starts_with_bracket("body", "["), "bare_array")
        .otherwise("envelope")
    )
    top_keys = when(
        col("shape") != NOT_JSON, join_sorted_distinct(json_object_keys("body"))
    )
    return with_counts.withColumn("shape", shape).select(
        "response_id",
        "batch_date",
        "feed",
        "shape",
        top_keys.alias("top_keys"),
        "records",
        "source_file",
    )


def create_raw_zone(spark: SparkSession, data_dir: str, root: str) -> Zone:
    """Create a raw zone under ``root`` and populate it with the pages from the call log in ``data_dir``."""
    raw = raw_zone(spark, f"{root}/raw")
    raw.write(read_pages(spark, data_dir))
    return raw


def fetch_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all requests with retries by replaying the call log, and report each outcome."""
    root = work_folder(spark, "landing")
    raw = raw_zone(spark, f"{root}/raw")
    log = fetch_log(spark, f"{root}/fetch_log")
    requests = with_recorded_responses(
        *read_tables(spark, data_dir, "feed_requests", "feed_responses")
    )
    land_pages(requests, REPLAY_FETCHER, raw, log)
    return landing_report(raw, log)


def raw_zone_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged pages to a raw zone and list each with its shape and source file."""
    return describe_pages(
        create_raw_zone(spark, data_dir, work_folder(spark, "raw-scan")).read()
    )
