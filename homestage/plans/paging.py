"""Plan paginated requests to the listing service. A search is identified by feed, market and batch date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    least,
    lit,
    sequence,
    xxhash64,
)

from homestage.functions.json_text import json_elements
from homestage.model.listing import DATA_KEY
from homestage.operators.dedupe import keep_last
from homestage.operators.envelopes import metadata_count
from homestage.sources.datasets import read_tables
from homestage.sources.service import HTTP_OK
from homestage.sources.zones import BATCH_KEYS

MARKET_KEYS = ("city", "state_code")
SEARCH_KEYS = (*BATCH_KEYS, *MARKET_KEYS)
PAGE_KEYS = (*SEARCH_KEYS, "page_offset")

_PAGES_PER_CHUNK = 10_000


def summarize_requested_pages(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each requested page with its valid response count (``answers``) and maximum reported ``total``."""
    valid_responses = responses.where(
        (col("status") == HTTP_OK) & json_elements("body", DATA_KEY).isNotNull()
    )
    response_stats = valid_responses.groupBy("request_id").agg(
        F.max(metadata_count("body", "matching_rows")).alias("total"),
        count("*").alias("answers"),
    )
    by_page = requests.join(response_stats, "request_id", "left").groupBy(*PAGE_KEYS)
    return by_page.agg(
        *(F.max(name).alias(name) for name in ("page_limit", "total", "answers"))
    )


def summarize_searches(pages: DataFrame) -> DataFrame:
    """Aggregate ``summarize_requested_pages`` into searches with a positive ``page_limit`` and ``total`` if known."""
    searches = pages.groupBy(*SEARCH_KEYS).agg(
        F.max("page_limit").alias("page_limit"), F.max("total").alias("total")
    )
    return searches.where(col("page_limit") >= 1)


def generate_pages(searches: DataFrame) -> DataFrame:
    """Generate the pages needed to cover each search's ``total``, always including the first page.

    Large page ranges are split into chunks so that multiple tasks can explode them in parallel.
    """
    last_page = expr("(greatest(total, 1) - 1) DIV page_limit")
    chunks = searches.withColumn(
        "first_page", explode(sequence(lit(0), last_page, lit(_PAGES_PER_CHUNK)))
    )
    page_numbers = sequence(
        "first_page", least(col("first_page") + (_PAGES_PER_CHUNK - 1), last_page)
    )
    pages = chunks.repartition(*SEARCH_KEYS, "first_page").withColumn(
        "page", explode(page_numbers)
    )
    return pages.select(
        *SEARCH_KEYS,
        (col("page") * col("page_limit")).alias("page_offset"),
        "page_limit",
    )


def expand_by_date_and_feed(
    pages: DataFrame, dates: Sequence[date], feeds: Sequence[str]
) -> DataFrame:
    """Repeat a static list of market pages for every combination of date and feed."""
    with_dates = pages.withColumn("batch_date", explode(lit(list(dates))))
    return with_dates.withColumn("feed", explode(lit(list(feeds))))


def build_requests(pages: DataFrame) -> DataFrame:
    """Build one ``Fetcher`` request per distinct page, with a deterministic request id."""
    distinct_pages = pages.select(*PAGE_KEYS, "page_limit").distinct()
    return distinct_pages.withColumn("request_id", xxhash64(*distinct_pages.columns))


def plan_next_day(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Plan the day after the latest batch: pages for every feed and market ever searched, at its last known total."""
    searches = summarize_searches(summarize_requested_pages(requests, responses))
    latest_searches = keep_last(
        searches, ["feed", *MARKET_KEYS], [col("total").isNotNull(), "batch_date"]
    )
    next_day = requests.select(date_add(F.max("batch_date"), 1)).scalar()
    return generate_pages(latest_searches.withColumn("batch_date", next_day))


def next_day_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next day's pages from the service's last reported totals to avoid truncating search results."""
    return plan_next_day(
        *read_tables(spark, data_dir, "feed_requests", "feed_responses")
    )
