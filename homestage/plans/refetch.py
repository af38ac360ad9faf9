"""Refetch the pages that a daily fetch missed and append them to their batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit, xxhash64

from homestage.functions.json_text import json_elements
from homestage.model.listing import DATA_KEY
from homestage.operators.joins import lookup
from homestage.plans.landing import REPLAY_FETCHER, create_raw_zone
from homestage.plans.paging import PAGE_KEYS
from homestage.quality.fetching import paging_gaps
from homestage.runtime import run_concurrently, spooled, stored, work_folder
from homestage.sources.datasets import read_table
from homestage.sources.service import Fetcher, with_recorded_responses
from homestage.sources.tables import KeyedTable
from homestage.sources.zones import BATCH_KEYS, Zone

_REQUEST_COLUMNS = (*PAGE_KEYS, "page_limit")


def refetch_log(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that logs the latest refetch outcome for each missing page."""
    schema = """
        request_id bigint, batch_date date, feed string, city string, state_code string, page_offset bigint,
        page_limit int, calls int, landed boolean, last_status int, response_id bigint, error string
    """
    return KeyedTable(spark, path, schema, ("request_id",))


def build_refetch_requests(gaps: DataFrame) -> DataFrame:
    """Build requests for the missing pages, with deterministic ids that differ from the original request ids."""
    return (
        gaps.select(*_REQUEST_COLUMNS)
        .distinct()
        .withColumn("request_id", xxhash64(lit("again"), *_REQUEST_COLUMNS))
    )


def refetch(requests: DataFrame, fetcher: Fetcher, raw: Zone, log: KeyedTable) -> None:
    """Fetch the pages missing from the raw zone and append them, using each request id as the response id.

    Existing pages are not modified. The log is written first, so a run that fails between the writes is safe to retry.
    """
    dates = [
        row.batch_date for row in requests.select("batch_date").distinct().collect()
    ]
    landed_ids = raw.read(dates).select(col("response_id").alias("request_id"))
    with spooled(
        fetcher.fetch(requests.join(landed_ids, "request_id", "left_anti")),
        large_values=True,
    ) as results:
        log.merge(
            results.drop(*BATCH_KEYS, "body").join(
                requests.select("request_id", *_REQUEST_COLUMNS), "request_id"
            )
        )
        raw.append(results.where("landed").withColumn("response_id", col("request_id")))


def refetch_report(
    raw: Zone, log: KeyedTable, data_key: str | None = DATA_KEY
) -> DataFrame:
    """Return one row per logged request, with its stored page's record count and its batch's current page count."""
    results = log.read()
    pages = raw.read(
        [row.batch_date for row in results.select("batch_date").distinct().collect()]
    )
    refetched_pages = pages.withColumnRenamed("response_id", "request_id").join(
        results, "request_id", "left_semi"
    )
    record_counts = refetched_pages.select(
        "request_id", array_size(json_elements("body", data_key)).alias("records")
    )
    return lookup(
        lookup(results, record_counts, ["request_id"]),
        pages.groupBy(*BATCH_KEYS).count(),
        BATCH_KEYS,
    ).select(
        *PAGE_KEYS,
        "calls",
        "landed",
        col("response_id").alias("refetch_id"),
        "records",
        coalesce("count", lit(0)).alias("batch_pages"),
    )


def refetch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch the missing pages by replaying the recorded refetch responses, and report each outcome."""
    root = work_folder(spark, "refetch")
    raw, gaps = run_concurrently(
        spark,
        lambda: create_raw_zone(spark, data_dir, root),
        lambda: stored(build_refetch_requests(paging_gaps(spark, data_dir)), "gaps"),
    )
    responses = read_table(spark, data_dir, "refetch_responses").withColumnRenamed(
        "refetch_id", "response_id"
    )
    requests = with_recorded_responses(
        gaps,
        responses.join(gaps, list(_REQUEST_COLUMNS), "left_semi"),
        keys=_REQUEST_COLUMNS,
    )
    log = refetch_log(spark, f"{root}/log")
    refetch(requests, REPLAY_FETCHER, raw, log)
    return refetch_report(raw, log)
