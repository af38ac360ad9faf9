"""End-to-end daily job: fetch, land, filter, fingerprint, normalize and merge."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from homestage.model.formats import PAGED_LISTINGS, FeedFormat
from homestage.model.tables import PROPERTIES, with_added_columns
from homestage.operators.cutoff import previous_success_cutoff
from homestage.plans.curation import curate
from homestage.plans.landing import REPLAY_FETCHER, land_pages
from homestage.plans.staging import stage_curated
from homestage.plans.warehouse import Warehouse
from homestage.runtime import work_folder
from homestage.sources.datasets import read_staged, read_tables
from homestage.sources.service import Fetcher, with_recorded_responses
from homestage.sources.tables import Merge
from homestage.sources.zones import curated_zone, fetch_log, quarantine_zone, raw_zone


@dataclass(frozen=True)
class StoragePaths:
    """Storage locations for the daily job. Each path may be in a different bucket."""

    raw: str
    curated: str
    quarantine: str
    logs: str
    warehouse: str

    @classmethod
    def under(cls, root: str, **overrides: str | None) -> StoragePaths:
        """Build each path as ``<root>/<field name>`` unless it is overridden."""
        return cls(
            *(
                overrides.get(field.name) or f"{root.rstrip('/')}/{field.name}"
                for field in fields(cls)
            )
        )

    @property
    def refetch_log(self) -> str:
        return f"{self.logs}/refetches"

    @property
    def fetch_log(self) -> str:
        return f"{self.logs}/fetches"

    @property
    def run_log(self) -> str:
        return f"{self.logs}/runs"

    @property
    def unreadable(self) -> str:
        """Quarantine path for pages with invalid JSON and elements without a date."""
        return f"{self.quarantine}/curation"

    @property
    def mistyped(self) -> str:
        """Quarantine path for records that don't match the declared schema."""
        return f"{self.quarantine}/staging"


def run_daily_load(
    batch_dates: date | Sequence[date],
    feeds: Sequence[str] | None,
    paths: StoragePaths,
    requests: DataFrame,
    fetcher: Fetcher,
    run_log: DataFrame,
    feed_format: FeedFormat = PAGED_LISTINGS,
    strict: bool = False,
) -> dict[str, Merge]:
    """Fetch a batch date's requests for ``feeds`` (all if None) and load the eight warehouse tables.

    Multiple dates are processed in one pass. Each gets its own cutoff from ``run_log``, and later dates take
    precedence, so the result is the same as running the dates sequentially. With ``strict``, unparseable
    input or a value that overflows its column fails the job before any table is modified.
    """
    spark = requests.sparkSession
    dates = [batch_dates] if isinstance(batch_dates, date) else list(batch_dates)
    batch_requests = requests.where(col("batch_date").isin(dates))
    if feeds is not None:
        batch_requests = batch_requests.where(col("feed").isin(list(feeds)))
    raw = raw_zone(spark, paths.raw)
    curated = curated_zone(spark, paths.curated)
    curation_rejects = quarantine_zone(spark, paths.unreadable)
    staging_rejects = quarantine_zone(spark, paths.mistyped)

    land_pages(batch_requests, fetcher, raw, fetch_log(spark, paths.fetch_log))
    curate(
        raw.read(dates, feeds),
        curated,
        curation_rejects,
        previous_success_cutoff(run_log),
        feed_format,
        strict,
    )
    warehouse = Warehouse(
        spark, paths.warehouse, with_added_columns(feed_format.added_columns), strict
    )
    return stage_curated(curated, warehouse, staging_rejects, dates, feeds, feed_format)


def daily_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every requested date, replaying the call log into a copy of the warehouse."""
    requests, call_log, run_log = read_tables(
        spark, data_dir, "feed_requests", "feed_responses", "load_runs"
    )
    paths = StoragePaths.under(work_folder(spark, "daily"))
    warehouse = Warehouse(spark, paths.warehouse)
    warehouse.seed(read_staged(spark, data_dir))

    dates = sorted(
        row.batch_date for row in requests.select("batch_date").distinct().collect()
    )
    run_daily_load(
        dates,
        None,
        paths,
        with_recorded_responses(requests, call_log),
        REPLAY_FETCHER,
        run_log,
    )
    properties = warehouse.table(PROPERTIES).read()
    return properties.select(
        *PROPERTIES.keys, "address_id", "mls_id", "prop_status", "last_update", "beds"
    )
