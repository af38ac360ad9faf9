"""Read the Parquet tables in a data directory, each stored as ``<name>.parquet``, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homestage.model.listing import LISTING_FIELDS
from homestage.model.tables import TABLES
from homestage.runtime import repartition_small_scan, stored
from homestage.sources.service import HTTP_OK

SCHEMAS = {
    "listings": f"record_id bigint, batch_date date, feed string, market string, {LISTING_FIELDS}",
    "feed_requests": """
        request_id bigint, batch_date date, feed string, city string, state_code string, page_offset int,
        page_limit int, queued_at timestamp_ntz
    """,
    "feed_responses": """
        response_id bigint, request_id bigint, batch_date date, feed string, attempt int,
        received_at timestamp_ntz, elapsed_ms bigint, status int, body string
    """,
    "refetch_responses": """
        refetch_id bigint, batch_date date, feed string, city string, state_code string, page_offset int,
        page_limit int, attempt int, received_at timestamp_ntz, status int, body string
    """,
    "load_runs": """
        run_id bigint, batch_date date, started_at timestamp_ntz, finished_at timestamp_ntz, outcome string
    """,
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    **{f"staged_{entity.name}": entity.schema for entity in TABLES},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def read_staged(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the eight staged warehouse tables, keyed by table name."""
    return {
        entity.name: read_table(spark, data_dir, f"staged_{entity.name}")
        for entity in TABLES
    }


def logged_pages(responses: DataFrame) -> DataFrame:
    """Return the successful responses in an API call log as pages, without deduplicating them."""
    return responses.where(col("status") == HTTP_OK).select(
        "response_id", "batch_date", "feed", "body"
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged pages, deduplicated by ``response_id``. For large logs, only duplicated bodies are shuffled."""
    pages = logged_pages(read_table(spark, data_dir, "feed_responses"))
    duplicate_ids = stored(
        pages.groupBy("response_id").count().where("count > 1").drop("count"),
        "repeated-pages",
    )
    deduplicated = pages.join(duplicate_ids, "response_id", "left_semi").dropDuplicates(
        ["response_id"]
    )
    return (
        repartition_small_scan(pages, "response_id")
        .join(duplicate_ids, "response_id", "left_anti")
        .unionByName(deduplicated)
    )
