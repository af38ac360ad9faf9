"""Load pages or typed listings into the warehouse tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from homestage.functions.id_lists import register_join_ids
from homestage.model import tables
from homestage.model.formats import NUMBERED_LISTINGS, PAGED_LISTINGS, FeedFormat
from homestage.operators import envelopes
from homestage.operators.normalize import ITEM_POSITION, Entity
from homestage.plans.archive import create_archive_zone
from homestage.plans.records import parse_pages
from homestage.plans.warehouse import Warehouse, catalog_report, merge_report
from homestage.runtime import cached, run_concurrently, work_folder
from homestage.sources.datasets import read_listings, read_table
from homestage.sources.tables import Merge
from homestage.sources.zones import BATCH_KEYS, Zone, quarantine_zone


def stage_pages(
    pages: DataFrame,
    warehouse: Warehouse,
    write_rejects: Callable[[DataFrame], object],
    form: FeedFormat = PAGED_LISTINGS,
) -> dict[str, Merge]:
    """Parse the pages' records, load the valid ones and pass the rest to ``write_rejects``.

    The JSON is parsed once and cached for all table loads.
    """
    parsed = parse_pages(pages.select("response_id", *BATCH_KEYS, "body"), form)
    reject_text = when(col("reason").isNotNull(), col("record"))
    with cached(parsed.withColumn("record", reject_text)) as validated:
        # Materialize the cache first, or concurrent jobs would each parse the same pages.
        validated.count()
        merges, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.load(envelopes.accepted(validated), form.precedence()),
            lambda: write_rejects(envelopes.rejected(validated)),
        )
    return merges


def stage_curated(
    curated: Zone,
    warehouse: Warehouse,
    quarantine: Zone,
    dates: Sequence[date] | None = None,
    feeds: Sequence[str] | None = None,
    form: FeedFormat = PAGED_LISTINGS,
) -> dict[str, Merge]:
    """Load the selected batches of a curated zone (all by default), with one merge per table."""
    overwrite_rejects = partial(quarantine.write, batches=curated.files(dates, feeds))
    return stage_pages(curated.read(dates, feeds), warehouse, overwrite_rejects, form)


def seed_warehouse(
    spark: SparkSession,
    data_dir: str,
    root: str,
    entities: Sequence[Entity] = tables.TABLES,
) -> Warehouse:
    """Create a warehouse under ``root``, seeded with the staged tables in ``data_dir``."""
    warehouse = Warehouse(spark, f"{root}/warehouse", entities)
    warehouse.seed(
        {
            entity.name: read_table(spark, data_dir, f"staged_{entity.name}")
            for entity in entities
        }
    )
    return warehouse


def transform_and_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all listings as curated JSON, stage them into a copy of the warehouse and count the changes."""
    root = work_folder(spark, "staging")
    curated, warehouse = run_concurrently(
        spark,
        lambda: create_archive_zone(spark, data_dir, root),
        lambda: seed_warehouse(spark, data_dir, root),
    )
    quarantine = quarantine_zone(spark, f"{root}/quarantine")
    return merge_report(
        stage_curated(curated, warehouse, quarantine, form=NUMBERED_LISTINGS)
    )


def initial_load(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Build a warehouse from all listings and register it in ``database``, or in a new database by default."""
    database = database or f"staging_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, work_folder(spark, "warehouse"))
    warehouse.load(read_listings(spark, data_dir), NUMBERED_LISTINGS.precedence())
    warehouse.register(database)
    return catalog_report(spark, database)


def _load_table(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Merge all listings into a stored copy of one staged table and read it back."""
    warehouse = seed_warehouse(
        spark, data_dir, work_folder(spark, entity.name), [entity]
    )
    warehouse.load(read_listings(spark, data_dir), NUMBERED_LISTINGS.precedence())
    return warehouse.table(entity).read()


def load_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every complete address."""
    return _load_table(spark, data_dir, tables.ADDRESSES)


def load_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every agent that has an id and a name."""
    return _load_table(spark, data_dir, tables.AGENTS)


def load_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every office, on a nullable two-column key."""
    return _load_table(spark, data_dir, tables.OFFICES)


def load_mls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every multiple listing service (MLS) entry."""
    return _load_table(spark, data_dir, tables.MLS)


def load_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every neighborhood referenced by an address."""
    return _load_table(spark, data_dir, tables.NEIGHBORHOODS)


def load_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every tagged photo, with its first tag."""
    return _load_table(spark, data_dir, tables.PHOTOS)


def load_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every office phone."""
    return _load_table(spark, data_dir, tables.PHONES)


def load_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of every listing, per agent and price, into the fact table."""
    return _load_table(spark, data_dir, tables.PROPERTIES)


def flatten_by_agent(listings: DataFrame) -> DataFrame:
    """Return one row per listing and agent, with foreign keys. A listing without agents gets position -1."""
    fact_entity = tables.include_agentless_listings(tables.PROPERTIES)

    def build_select_exprs(*names: str) -> list[str]:
        return [f"{fact_entity.expression(name)} AS {name}" for name in names]

    return fact_entity.items(listings).selectExpr(
        "record_id",
        f"coalesce({ITEM_POSITION}, -1) AS agent_pos",
        *build_select_exprs("property_id", "price", "agent_id"),
        "item.primary AS agent_primary",
        *build_select_exprs(
            "office_id", "mls_id", "address_id", "building_size", "building_units"
        ),
        *build_select_exprs("raw_status", "virtual_tour_href", "is_new_construction"),
    )


def listing_agent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all listings by agent, including those without agents, which the load excludes."""
    return flatten_by_agent(read_listings(spark, data_dir))


def neighborhood_ids_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each listing's neighborhood and agent ids in SQL, in the same format as the address load."""
    register_join_ids(spark)
    return read_listings(spark, data_dir).selectExpr(
        "record_id",
        "join_id_list(address.neighborhoods.id) AS neighborhood_ids",
        "join_id_list(agents.id) AS agent_ids",
    )
