"""Incrementally stage and curate the raw zone. The checkpoint tracks processed files, so no cutoff is needed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from homestage.functions.columns import evaluate_once, all_not_null
from homestage.functions.fingerprints import (
    comparable_json_without_keys,
    digest,
    fingerprint,
)
from homestage.functions.json_text import json_array, json_fields
from homestage.functions.times import wall_time
from homestage.model.deliveries import split_at_date_midpoint
from homestage.model.formats import PAGED_LISTINGS, FeedFormat
from homestage.model.listing import SEARCH_POSITION_FIELDS
from homestage.model.tables import PROPERTIES
from homestage.operators import envelopes
from homestage.operators.dedupe import keep_first
from homestage.plans.curation import with_fingerprint
from homestage.plans.staging import stage_pages
from homestage.plans.warehouse import Warehouse
from homestage.runtime import cached, spooled, work_folder
from homestage.sources.datasets import logged_pages, read_table
from homestage.sources.tables import KeyedTable
from homestage.sources.zones import (
    BATCH_KEYS,
    RECORD_BYTES,
    REJECT_SCHEMA,
    Zone,
    curated_zone,
    raw_zone,
)
from homestage.streaming.runs import run_available_now, for_each_micro_batch


def quarantine_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return a quarantine table that stores each reject once, even if its page is redelivered or reprocessed."""
    schema = f"{REJECT_SCHEMA}, batch_date date, feed string"
    return KeyedTable(spark, path, schema, ("response_id", "pos", "raw_text"))


def seen_hashes_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of content hashes for all records that a stream has curated."""
    return KeyedTable(spark, path, "content binary", ("content",))


def ingest_pages(
    raw: Zone,
    warehouse: Warehouse,
    quarantine: KeyedTable,
    checkpoint_path: str,
    feed_format: FeedFormat = PAGED_LISTINGS,
    dates_per_load: int = 7,
) -> DataStreamWriter:
    """Upsert records from a zone's new files into all warehouse tables. Files must arrive in date order.

    A backlog is processed in chunks of whole dates, oldest first, which gives the same result as one large load.
    """

    def process_batch(new_files: DataFrame, _batch_id: int) -> None:
        # Collecting is safe: the file source log already holds these paths on the driver.
        paths_by_date = sorted(
            new_files.groupBy("batch_date").agg(collect_list("path")).collect()
        )
        for start in range(0, len(paths_by_date), dates_per_load):
            pages = raw.read_files(
                [
                    path
                    for _, paths in paths_by_date[start : start + dates_per_load]
                    for path in paths
                ]
            )
            stage_pages(
                pages,
                warehouse,
                lambda rejects: quarantine.merge(rejects, ["batch_date"]),
                feed_format,
            )

    return for_each_micro_batch(raw.arriving_files(), process_batch, checkpoint_path)


def filter_unseen_records(
    records: DataFrame, hashes: DataFrame, seen_hashes: KeyedTable
) -> DataFrame:
    """Return the records whose ``content`` hash is not in ``seen_hashes``.

    ``hashes`` must list the hashes in ``records``. When small, it is broadcast to filter the table scan.
    """
    return records.join(
        seen_hashes.stored_keys().join(hashes, "content", "left_semi"),
        "content",
        "left_anti",
    )


def _validate_and_hash_records(pages: DataFrame, feed_format: FeedFormat) -> DataFrame:
    """Explode pages into records. Invalid ones get a ``reason``; valid ones get a fingerprint and ``content`` hash."""
    date_error = when(feed_format.json_time("record").isNull(), envelopes.BAD_DATE)
    records = envelopes.explode_and_validate(
        pages.select("response_id", *BATCH_KEYS, "body"), feed_format.data_key
    )
    validated = records.withColumn("reason", coalesce("reason", date_error))
    normalized_json = when(
        ~all_not_null("reason"),
        comparable_json_without_keys("record", SEARCH_POSITION_FIELDS),
    )
    fingerprinted = when(
        all_not_null("text"), with_fingerprint(col("record"), fingerprint("text"))
    )
    hash_columns = {
        "content": digest("text"),
        "record": coalesce(fingerprinted, "record"),
    }
    return (
        validated.withColumn("text", evaluate_once(normalized_json))
        .withColumns(hash_columns)
        .drop("text")
    )


def curate_distinct(
    pages: DataFrame,
    curated: Zone,
    seen_hashes: KeyedTable,
    quarantine: KeyedTable,
    checkpoint_path: str,
    feed_format: FeedFormat = PAGED_LISTINGS,
) -> DataStreamWriter:
    """Deduplicate and fingerprint streamed records, appending each to ``curated`` as a single-element JSON array.

    Records that differ only in search position are duplicates, so the fingerprint excludes those fields and
    doesn't depend on arrival order. Seen hashes are kept in a table rather than in streaming state, so that
    duplicates are dropped before the shuffle. They are committed last for idempotency: a retried micro-batch
    either overwrites its earlier output with the same records or finds no new ones.
    """
    curated = replace(curated, row_bytes=RECORD_BYTES)

    def process_batch(records: DataFrame, batch_id: int) -> None:
        with cached(records), spooled(records.select("content").distinct()) as hashes:
            deduplicated = keep_first(
                records.where(all_not_null("content")),
                ["content"],
                ["response_id", "pos"],
            )
            with spooled(
                filter_unseen_records(deduplicated, hashes, seen_hashes)
            ) as new_records:
                curated.write(
                    new_records.withColumn("body", json_array(array("record"))),
                    batch_id,
                )
                quarantine.merge(envelopes.rejected(records), ["batch_date"])
                seen_hashes.merge(new_records)

    return for_each_micro_batch(
        _validate_and_hash_records(pages, feed_format), process_batch, checkpoint_path
    )


def _replay_pages(
    spark: SparkSession,
    data_dir: str,
    root: str,
    job: Callable[[Zone, str], DataStreamWriter],
) -> None:
    """Write the earlier logged pages to the raw zone and run the job, then write the later ones and restart it."""
    raw = raw_zone(spark, f"{root}/raw")
    for pages in split_at_date_midpoint(
        logged_pages(read_table(spark, data_dir, "feed_responses"))
    ):
        raw.write(pages)
        run_available_now(job(raw, f"{root}/checkpoint"))


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally stage the logged pages into a new warehouse, and return its properties table."""
    root = work_folder(spark, "ingest")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    quarantine = quarantine_table(spark, f"{root}/quarantine")
    _replay_pages(
        spark,
        data_dir,
        root,
        lambda raw, checkpoint: ingest_pages(raw, warehouse, quarantine, checkpoint),
    )
    properties = warehouse.table(PROPERTIES).read()
    return properties.select(
        *PROPERTIES.keys, "address_id", "mls_id", "prop_status", "last_update"
    )


def stream_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the logged pages as a stream, and count each property's versions in the curated zone."""
    root = work_folder(spark, "stream-curation")
    curated = curated_zone(spark, f"{root}/curated")
    seen_hashes = seen_hashes_table(spark, f"{root}/seen")
    quarantine = quarantine_table(spark, f"{root}/quarantine")
    _replay_pages(
        spark,
        data_dir,
        root,
        lambda raw, checkpoint: curate_distinct(
            raw.read_stream(), curated, seen_hashes, quarantine, checkpoint
        ),
    )

    fields = json_fields("record", "property_id string, last_update string")
    records = envelopes.explode_records(curated.read()).select(inline(array(fields)))
    return records.groupBy("property_id").agg(
        count("*").alias("versions"),
        F.min(wall_time("last_update")).alias("oldest_update"),
        F.max(wall_time("last_update")).alias("newest_update"),
    )
