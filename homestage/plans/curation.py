"""Load the curated zone from the raw zone: filter to records updated after the cutoff and fingerprint them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from homestage.functions.columns import bind, evaluate_once
from homestage.functions.fingerprints import comparable_json, fingerprint
from homestage.functions.json_text import json_fields, with_added_member
from homestage.functions.times import wall_time
from homestage.model.formats import PAGED_LISTINGS, FeedFormat
from homestage.model.listing import DATA_KEY, FINGERPRINT_FIELD
from homestage.operators import envelopes
from homestage.operators.cutoff import (
    fixed_cutoff,
    is_after_cutoff,
    previous_success_cutoff,
)
from homestage.operators.joins import lookup
from homestage.plans.landing import create_raw_zone
from homestage.runtime import cached, checkpoint, work_folder
from homestage.sources.datasets import read_table
from homestage.sources.zones import BATCH_KEYS, Zone, curated_zone, quarantine_zone


def with_fingerprint(record: Column, value: Column) -> Column:
    """Add ``value`` to the JSON record as its fingerprint field."""
    return with_added_member(record, FINGERPRINT_FIELD, value.cast("string"))


def fingerprinted(record: Column) -> Column:
    """Add a hash of all the JSON record's fields to it, including fields that aren't in the schema."""
    return bind(
        fingerprint(comparable_json(record)),
        lambda value: with_fingerprint(record, value),
    )


def _collect_rejects(elements: Column) -> Column:
    """Return the elements without a valid date, each with a reason, or the whole body if ``elements`` is null."""

    def build_reject(pos: Column, reason: Column, raw_text: Column) -> Column:
        return struct(
            pos.alias("pos"), reason.alias("reason"), raw_text.alias("raw_text")
        )

    def reject_element(element: Column) -> Column:
        reason = when(envelopes.is_object(element.record), envelopes.BAD_DATE)
        return build_reject(
            element.pos, reason.otherwise(envelopes.NOT_OBJECT), element.record
        )

    page_reject = build_reject(
        lit(envelopes.WHOLE_PAGE_POSITION), lit(envelopes.NOT_JSON), col("body")
    )
    return coalesce(
        transform(
            F.filter(elements, lambda element: element.time.isNull()), reject_element
        ),
        array(page_reject),
    )


def curate_pages(
    pages: DataFrame, cutoff: Column, feed_format: FeedFormat = PAGED_LISTINGS
) -> DataFrame:
    """Return each page with its curated ``body`` (null if no records remain) and an array of ``rejects``.

    Records are processed as an array within their page's row, so no shuffle is needed.
    """

    def with_update_time(record: Column, pos: Column) -> Column:
        update_time = when(envelopes.is_object(record), feed_format.json_time(record))
        return struct(
            pos.alias("pos"), record.alias("record"), update_time.alias("time")
        )

    elements = transform(
        envelopes.page_elements("body", feed_format.data_key), with_update_time
    )
    after_cutoff = F.filter(
        "elements", lambda element: is_after_cutoff(element.time, cutoff)
    )
    parsed_pages = pages.withColumn("elements", evaluate_once(elements)).withColumn(
        "kept", after_cutoff["record"]
    )
    body = envelopes.replace_records(
        "body", transform("kept", fingerprinted), feed_format.data_key
    )
    return parsed_pages.select(
        "response_id",
        *BATCH_KEYS,
        when(size("kept") > 0, body).alias("body"),
        _collect_rejects(col("elements")).alias("rejects"),
    )


def curate(
    pages: DataFrame,
    curated: Zone,
    quarantine: Zone,
    cutoff: Column,
    feed_format: FeedFormat = PAGED_LISTINGS,
    strict: bool = False,
) -> None:
    """Fingerprint the records updated after ``cutoff`` and write them to ``curated`` in their envelopes.

    Only batches with at least one remaining record are overwritten. Invalid JSON pages and elements without a
    parseable date go to ``quarantine``, replacing their batch's previous rejects; with ``strict`` they fail
    the job before anything is written.
    """
    with cached(curate_pages(pages, cutoff, feed_format)) as curated_pages:
        rejects = curated_pages.select("response_id", *BATCH_KEYS, inline("rejects"))
        if strict and (reject := rejects.first()):
            raise ValueError(
                f"Page {reject.response_id}, position {reject.pos}: {reject.reason}"
            )
        curated.write(curated_pages.where(col("body").isNotNull()))
        quarantine.write(rejects, batches=curated_pages)


def summarize_batches(
    pages: DataFrame, feed_format: FeedFormat = PAGED_LISTINGS
) -> DataFrame:
    """Return the page count, record count and oldest update time for each batch of curated pages."""
    return (
        envelopes.explode_records(pages, feed_format.data_key)
        .groupBy(*BATCH_KEYS)
        .agg(
            count_if(col("pos") == 0).alias("pages"),
            count("*").alias("records"),
            F.min(feed_format.json_time("record")).alias("oldest_update"),
        )
    )


def _create_zones(spark: SparkSession, data_dir: str) -> tuple[Zone, Zone, Zone]:
    """Create a raw zone containing the logged pages, plus empty curated and quarantine zones."""
    root = work_folder(spark, "curation")
    raw = create_raw_zone(spark, data_dir, root)
    return (
        raw,
        curated_zone(spark, f"{root}/curated"),
        quarantine_zone(spark, f"{root}/quarantine"),
    )


def preprocess_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every logged batch with its own cutoff from the run log, and return the curated records."""
    raw, curated, quarantine = _create_zones(spark, data_dir)
    curate(
        raw.read(),
        curated,
        quarantine,
        previous_success_cutoff(read_table(spark, data_dir, "load_runs")),
    )

    fields = json_fields(
        "record", f"property_id string, last_update string, {FINGERPRINT_FIELD} bigint"
    )
    records = envelopes.explode_records(curated.read(), DATA_KEY).withColumn(
        "fields", fields
    )
    return records.select(
        "response_id",
        "pos",
        *BATCH_KEYS,
        "fields.property_id",
        wall_time("fields.last_update").alias("update_time"),
        f"fields.{FINGERPRINT_FIELD}",
    )


def rerun_preprocess(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 4, 12)
) -> DataFrame:
    """Curate all logged batches without a cutoff, then again with ``cutoff``, and summarize the final zone.

    Every write generates new file names, so a batch was overwritten if its first file name changed.
    """
    raw, curated, quarantine = _create_zones(spark, data_dir)

    def get_first_file_per_batch(alias: str) -> DataFrame:
        return (
            curated.files().groupBy(*BATCH_KEYS).agg(F.min("source_file").alias(alias))
        )

    curate(raw.read(), curated, quarantine, fixed_cutoff(None))
    old_files = checkpoint(get_first_file_per_batch("old_file"))
    curate(raw.read(), curated, quarantine, fixed_cutoff(cutoff))
    replaced_flags = lookup(
        get_first_file_per_batch("new_file"), old_files, BATCH_KEYS
    ).select(
        *BATCH_KEYS, (~col("new_file").eqNullSafe(col("old_file"))).alias("replaced")
    )
    return lookup(summarize_batches(curated.read()), replaced_flags, BATCH_KEYS)
