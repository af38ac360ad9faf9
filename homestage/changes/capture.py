"""Change data capture (CDC) between consecutive deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrays_zip, col, inline, lit, when

from homestage.functions.columns import all_not_null
from homestage.model.deliveries import ARRIVAL_ORDER, content_hash
from homestage.operators.sequences import OrderedGroups
from homestage.sources.datasets import read_listings

WATCHED_FIELDS = (
    "price",
    "prop_status",
    "raw.status",
    "beds",
    "baths",
    "photo_count",
    "office.id",
    "mls.id",
    "address.line",
    "client_display_flags.is_pending",
)


def classify_changes(listings: DataFrame) -> DataFrame:
    """Classify each record as 'new', 'changed' or 'unchanged' relative to the property's previous record."""
    records = listings.where(all_not_null("property_id")).select(
        "property_id", *ARRIVAL_ORDER, content_hash(listings).alias("content")
    )
    ordered = OrderedGroups.of(records, ["property_id"], ARRIVAL_ORDER)
    change_type = (
        when(col("previous").isNull(), "new")
        .when(col("previous.content") == col("content"), "unchanged")
        .otherwise("changed")
    )
    with_previous = ordered.with_previous("previous", ["record_id", "content"]).rows()
    return with_previous.select(
        "record_id",
        "property_id",
        "batch_date",
        col("previous.record_id").alias("previous_record_id"),
        change_type.alias("change"),
    )


def detect_field_changes(
    listings: DataFrame, fields: Sequence[str] = WATCHED_FIELDS
) -> DataFrame:
    """Return one row per record and field whose value changed since the listing's previous record."""
    values = array(*(col(field).cast("string") for field in fields))
    records = listings.where(all_not_null("listing_id")).select(
        "listing_id", *ARRIVAL_ORDER, values.alias("values")
    )
    with_previous = (
        OrderedGroups.of(records, ["listing_id"], ARRIVAL_ORDER)
        .with_previous("previous", ["values"])
        .rows()
    )
    zipped_fields = arrays_zip(lit(list(fields)), "previous.values", "values")
    return (
        with_previous.where(col("previous.values") != col("values"))
        .select("*", inline(zipped_fields).alias("field", "old_value", "new_value"))
        .where(~col("old_value").eqNullSafe(col("new_value")))
        .select(
            "record_id", "field", "listing_id", "batch_date", "old_value", "new_value"
        )
    )


def change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every delivered record as new, changed or unchanged."""
    return classify_changes(read_listings(spark, data_dir))


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of tracked listing fields between deliveries, with old and new values."""
    return detect_field_changes(read_listings(spark, data_dir))
