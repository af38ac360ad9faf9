"""Measure the listing service's reliability and find pages that need to be refetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from homestage.operators.joins import lookup
from homestage.operators.quantiles import percentile, value_ranks
from homestage.plans.paging import (
    PAGE_KEYS,
    summarize_requested_pages,
    generate_pages,
    summarize_searches,
)
from homestage.runtime import checkpoint
from homestage.sources.datasets import read_table, read_tables
from homestage.sources.service import MAX_ATTEMPTS, HTTP_OK
from homestage.sources.zones import BATCH_KEYS

HTTP_TOO_MANY_REQUESTS = 429


def summarize_calls(responses: DataFrame) -> DataFrame:
    """Report call counts by outcome, requests that exhausted their retries, and latency percentiles per batch."""
    calls = responses.select(
        "response_id", "request_id", *BATCH_KEYS, "attempt", "status", "elapsed_ms"
    ).distinct()
    status = col("status")
    outcome_conditions = {
        "succeeded": status == HTTP_OK,
        "throttled": status == HTTP_TOO_MANY_REQUESTS,
        "timeouts": status.isNull(),
        "other_errors": ~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS),
    }
    request_stats = calls.groupBy(*BATCH_KEYS, "request_id").agg(
        count("*").alias("calls"),
        *(
            count_if(condition).alias(outcome)
            for outcome, condition in outcome_conditions.items()
        ),
        count_if(
            outcome_conditions["succeeded"] & col("attempt").between(1, MAX_ATTEMPTS)
        ).alias("in_time"),
    )
    counts = request_stats.groupBy(*BATCH_KEYS).agg(
        F.sum("calls").alias("calls"),
        count("*").alias("requests"),
        *(F.sum(outcome).alias(outcome) for outcome in outcome_conditions),
        count_if(col("in_time") == 0).alias("exhausted"),
    )
    latency_ranks = value_ranks(calls, BATCH_KEYS, "elapsed_ms").groupBy(*BATCH_KEYS)
    return lookup(
        counts,
        latency_ranks.agg(
            percentile(50).alias("p50_ms"), percentile(95).alias("p95_ms")
        ),
        BATCH_KEYS,
    )


def find_paging_gaps(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return pages that are expected from a search's reported total but have no usable response."""
    requested_pages = checkpoint(summarize_requested_pages(requests, responses))
    attempts = requested_pages.select(
        *PAGE_KEYS, "answers", lit("failed").alias("reason")
    )
    outcomes = lookup(
        generate_pages(summarize_searches(requested_pages)), attempts, PAGE_KEYS
    )
    return (
        outcomes.where(col("answers").isNull())
        .drop("answers")
        .fillna({"reason": "not_requested"})
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, throttling and response times of the listing service per day and feed."""
    return summarize_calls(read_table(spark, data_dir, "feed_responses"))


def paging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result pages with no usable response as requests to retry."""
    return find_paging_gaps(
        *read_tables(spark, data_dir, "feed_requests", "feed_responses")
    )
