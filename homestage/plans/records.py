"""Record-level jobs on raw pages: explode, filter, canonicalize, fingerprint, parse and quarantine."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    json_object_keys,
    lit,
    size,
    struct,
    transform,
    when,
)

from homestage.functions.columns import evaluate_once, join_sorted_distinct
from homestage.functions.fingerprints import canonical_json, digest, fingerprint
from homestage.functions.id_lists import MISSING_ID, SEPARATOR
from homestage.functions.json_text import json_field, json_kind, starts_with_bracket
from homestage.model.formats import PAGED_LISTINGS, FeedFormat
from homestage.model.listing import DATA_KEY
from homestage.operators import envelopes
from homestage.operators.cutoff import fixed_cutoff, is_after_cutoff
from homestage.operators.joins import lookup
from homestage.plans.landing import create_raw_zone
from homestage.runtime import checkpoint, spooled, work_folder
from homestage.sources.datasets import read_pages
from homestage.sources.zones import Zone, quarantine_zone


def describe_elements(pages: DataFrame, data_key: str | None = DATA_KEY) -> DataFrame:
    """Return one row per page element, with its JSON type, field count and JSON text."""
    record = when(envelopes.is_object("record"), col("record"))
    return envelopes.explode_records(pages, data_key).select(
        "response_id",
        "pos",
        json_kind("record").alias("kind"),
        array_size(array_distinct(json_object_keys(record))).alias("field_count"),
        json_field(record, "property_id").alias("property_id"),
        col("record").alias("record_json"),
    )


def filter_pages(
    pages: DataFrame, cutoff: Column, feed_format: FeedFormat = PAGED_LISTINGS
) -> DataFrame:
    """Keep only the records after the cutoff, in both ``body`` and the ``kept`` array, and drop empty pages."""
    changed_records = F.filter(
        envelopes.page_elements("body", feed_format.data_key),
        lambda record: envelopes.is_object(record)
        & is_after_cutoff(feed_format.json_time(record), cutoff),
    )
    non_empty_pages = pages.withColumn("kept", evaluate_once(changed_records)).where(
        size("kept") > 0
    )
    return non_empty_pages.withColumn(
        "body", envelopes.replace_records("body", "kept", feed_format.data_key)
    )


def with_canonical_text(pages: DataFrame, data_key: str | None = DATA_KEY) -> DataFrame:
    """Return one row per record with its ``canonical`` JSON, which is null if the record has duplicate keys."""
    records = envelopes.explode_objects(pages, data_key)
    return records.select(
        "response_id", "pos", evaluate_once(canonical_json("record")).alias("canonical")
    )


def count_duplicates(pages: DataFrame, data_key: str | None = DATA_KEY) -> DataFrame:
    """Return each record's fingerprint, how often its content occurs, and whether it is the first occurrence."""
    records = with_canonical_text(pages, data_key).where(col("canonical").isNotNull())
    hashes = checkpoint(
        records.select(
            "response_id",
            "pos",
            fingerprint("canonical").alias("fingerprint"),
            digest("canonical").alias("content"),
        )
    )
    position = struct("response_id", "pos")
    content_counts = hashes.groupBy("content").agg(
        count("*").alias("copies"), F.min(position).alias("first")
    )
    return lookup(hashes, content_counts.where(col("copies") > 1), ["content"]).select(
        "response_id",
        "pos",
        "fingerprint",
        coalesce("copies", lit(1)).alias("copies"),
        coalesce(position == col("first"), lit(True)).alias("is_first"),
    )


def parse_pages(
    pages: DataFrame, feed_format: FeedFormat = PAGED_LISTINGS
) -> DataFrame:
    """Parse every page element with the feed schema, returning a typed record or a rejection reason for each."""
    parsed = envelopes.parse_typed(
        envelopes.explode_and_validate(pages, feed_format.data_key),
        feed_format.schema,
        feed_format.non_finite,
    )
    return parsed.withColumns(
        {column.name: column.value("record") for column in feed_format.added_columns}
    )


def separate_malformed(
    pages: DataFrame,
    accepted: Zone,
    quarantine: Zone,
    feed_format: FeedFormat = PAGED_LISTINGS,
) -> None:
    """Write valid records to ``accepted``, and malformed elements and non-JSON pages to ``quarantine``."""
    with spooled(
        parse_pages(pages, feed_format).drop("typed"), large_values=True
    ) as validated:
        accepted.write(validated.where(col("reason").isNull()), batches=pages)
        quarantine.write(envelopes.rejected(validated), batches=pages)


def record_zone(spark: SparkSession, root: str) -> Zone:
    """Return a zone that stores individual records with their response id and position in the page."""
    return Zone(
        spark, root, "response_id bigint, pos int, record string", embed_json=True
    )


def unwrap_envelopes(
    spark: SparkSession, data_dir: str, data_key: str | None = DATA_KEY
) -> DataFrame:
    """Explode the logged pages into elements without a schema, preserving order and unknown fields."""
    return describe_elements(read_pages(spark, data_dir), data_key)


def rewrap_envelopes(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 4, 2)
) -> DataFrame:
    """Filter the logged pages to the records after ``cutoff`` and describe the rewritten bodies."""
    is_bare_array = starts_with_bracket("body", "[")
    listing_ids = transform("kept", lambda record: json_field(record, "listing_id"))
    return filter_pages(read_pages(spark, data_dir), fixed_cutoff(cutoff)).select(
        "response_id",
        "body",
        is_bare_array.alias("bare"),
        size("kept").alias("records"),
        array_join(listing_ids, SEPARATOR, MISSING_ID).alias("listing_ids"),
        envelopes.metadata_count("body", "returned_rows").alias("returned_rows"),
        join_sorted_distinct(array_remove(json_object_keys("body"), DATA_KEY)).alias(
            "sibling_keys"
        ),
    )


def canonical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each logged record as canonical JSON so that equal records have identical text."""
    records = with_canonical_text(read_pages(spark, data_dir))
    return records.withColumn(
        "top_keys", array_join(json_object_keys("canonical"), ",")
    )


def record_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every logged record over all its fields and identify duplicates."""
    return count_duplicates(read_pages(spark, data_dir))


def typed_listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged pages to files, parse them with the declared schema and select fields at each nesting level."""
    raw = create_raw_zone(spark, data_dir, work_folder(spark, "typed-scan"))
    return envelopes.accepted(parse_pages(raw.read())).selectExpr(
        "response_id",
        "pos",
        "property_id",
        "last_update",
        "price",
        "beds",
        "garage",
        "address.city",
        "address.lat",
        "office.advertiser_id AS office_advertiser_id",
        "client_display_flags.is_pending",
        "get(agents, 0).name AS first_agent_name",
        "get(get(photos, 0).tags, 0).label AS first_tag",
        "array_size(photos) AS photos",
    )


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the logged pages and records that don't match the listing schema, and read them back."""
    root = work_folder(spark, "screening")
    quarantine = quarantine_zone(spark, f"{root}/quarantine")
    separate_malformed(
        read_pages(spark, data_dir), record_zone(spark, f"{root}/accepted"), quarantine
    )
    return quarantine.read().select(
        "response_id", "pos", "batch_date", "feed", "reason", "raw_text"
    )
