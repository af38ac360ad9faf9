"""Cutoff, fingerprint and upsert steps for already-typed records from listings or any other feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from homestage.functions.fingerprints import fingerprint, row_json
from homestage.functions.times import utc_time, wall_time
from homestage.model.formats import NUMBERED_LISTINGS, FeedFormat
from homestage.model.listing import DATE_FIELD, FINGERPRINT_FIELD
from homestage.operators.cutoff import (
    fixed_cutoff,
    is_after_cutoff,
    previous_success_cutoff,
)
from homestage.operators.envelopes import BAD_DATE
from homestage.operators.normalize import Entity, parse_schema
from homestage.plans.warehouse import Warehouse
from homestage.runtime import work_folder
from homestage.sources.datasets import SCHEMAS, read_listings, read_table
from homestage.sources.tables import Merge

# A new feed only needs a record format and a target table: here, the latest event per user and event type.
EVENT_FEED = FeedFormat(
    SCHEMAS["events"], date_field="ts", tie_breakers=("event_id", "value", "props")
)
LATEST_EVENTS = Entity(
    name="latest_events",
    schema=f"{EVENT_FEED.schema}, {FINGERPRINT_FIELD} bigint, run int",
    keys=("user_id", "event_type"),
)


def parse_timestamps(records: DataFrame, field: str = DATE_FIELD) -> DataFrame:
    """Parse a date field into ``wall_time`` and ``utc_time``, with a ``verdict`` of 'ok', 'missing' or 'unreadable'."""
    parse_status = when(col(field).isNull(), "missing").when(
        col("wall_time").isNull(), "unreadable"
    )
    parsed = records.withColumns(
        {"wall_time": wall_time(field), "utc_time": utc_time(field)}
    )
    return parsed.withColumn("verdict", parse_status.otherwise("ok"))


def filter_changed_records(
    records: DataFrame,
    feed_format: FeedFormat,
    cutoff: Column,
    quarantine_path: str,
    strict: bool = False,
) -> DataFrame:
    """Return the records updated after their cutoff, with ``update_time`` and ``cutoff`` added.

    Records with a missing or unparseable date are appended to the quarantine, or fail the job if ``strict`` is set.
    """
    invalid_records = records.where(feed_format.typed_time().isNull())
    if not strict:
        invalid_records.withColumn("reason", lit(BAD_DATE)).write.json(
            quarantine_path, "append", compression="gzip"
        )
    elif invalid_row := invalid_records.select(feed_format.date_field).first():
        raise ValueError(f"Unreadable {feed_format.date_field}: {invalid_row[0]!r}")
    with_timestamps = records.withColumns(
        {"update_time": feed_format.typed_time(), "cutoff": cutoff}
    )
    return with_timestamps.where(is_after_cutoff("update_time", "cutoff"))


def load_changed(
    records: DataFrame,
    feed_format: FeedFormat,
    cutoff: Column,
    warehouse: Warehouse,
    quarantine_path: str,
) -> dict[str, Merge]:
    """Keep the records after the cutoff, fingerprint their declared fields and upsert the latest per key."""
    changed = filter_changed_records(records, feed_format, cutoff, quarantine_path)
    record_json = row_json(sorted(parse_schema(feed_format.schema).names))
    fingerprinted = changed.withColumn(FINGERPRINT_FIELD, fingerprint(record_json))
    return warehouse.load(
        fingerprinted, struct("update_time", *feed_format.tie_breakers)
    )


def parse_update_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every listing's update time as wall-clock time and UTC, flagging missing or unparseable values."""
    return parse_timestamps(read_listings(spark, data_dir)).select(
        "record_id", "wall_time", "utc_time", "verdict"
    )


def cutoff_filter(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Filter all batches at once to the listings updated after the previous successful run started."""
    cutoff = previous_success_cutoff(read_table(spark, data_dir, "load_runs"))
    quarantine_path = work_folder(spark, "bad-dates")
    changed = filter_changed_records(
        read_listings(spark, data_dir),
        NUMBERED_LISTINGS,
        cutoff,
        quarantine_path,
        strict,
    )
    return changed.select(
        "record_id", "batch_date", "feed", "property_id", "update_time", "cutoff"
    )


def other_feed_load(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 1, 15)
) -> DataFrame:
    """Load the events feed in two runs: a full load as of ``first_run_at``, then an incremental load."""
    root = work_folder(spark, "events")
    warehouse = Warehouse(spark, f"{root}/warehouse", [LATEST_EVENTS])
    events = read_table(spark, data_dir, "events")
    first_run_ts = fixed_cutoff(first_run_at)
    runs = [
        (events.where(col("ts") <= first_run_ts), fixed_cutoff(None)),
        (events, first_run_ts),
    ]
    for run_number, (snapshot, cutoff) in enumerate(runs, start=1):
        load_changed(
            snapshot.withColumn("run", lit(run_number)),
            EVENT_FEED,
            cutoff,
            warehouse,
            f"{root}/quarantine",
        )
    latest_events = warehouse.table(LATEST_EVENTS).read()
    return latest_events.select(
        *LATEST_EVENTS.keys, "event_id", "ts", "value", "props", "run"
    )
