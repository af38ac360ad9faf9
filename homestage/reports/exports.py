"""Reshape the staged tables for downstream systems.

Each job writes its output to ``export_dir``, which must not exist yet, or to a work folder by default.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    from_json,
    lit,
    sort_array,
    struct,
)

from homestage.functions.columns import all_not_null
from homestage.functions.id_lists import MISSING_ID, split_ids
from homestage.functions.json_text import STRICT_JSON
from homestage.model.tables import PROPERTIES
from homestage.operators.dedupe import keep_first, keep_last
from homestage.operators.joins import lookup
from homestage.runtime import work_folder, written
from homestage.sources.datasets import read_staged, read_tables


def denormalize_properties(warehouse: Mapping[str, DataFrame]) -> DataFrame:
    """Join properties to their dimensions. Each dimension is reduced to one row per join key to prevent fan-out."""
    office_names = warehouse["offices"].select("office_id", "advertiser_id", "name")
    offices = keep_last(office_names, ["office_id"], ["advertiser_id"])
    not_primary = ~coalesce("primary", lit(False))
    phones = keep_first(
        warehouse["phones"].drop("type"), ["office_id"], [not_primary, "number"]
    )
    office_contacts = offices.selectExpr("office_id", "name AS office_name").join(
        phones.selectExpr("office_id", "number AS office_phone"), "office_id", "full"
    )
    dimensions = [
        warehouse["addresses"].select(
            "address_id", "address_line", "city", "state_code"
        ),
        warehouse["agents"].selectExpr("agent_id", "name AS agent_name"),
        warehouse["mls"].selectExpr("mls_id", "name AS mls_name"),
        office_contacts,
        warehouse["photos"]
        .groupBy("property_id")
        .agg(count("*").alias("tagged_photos")),
    ]
    denormalized = warehouse["properties"].select(
        *PROPERTIES.keys, "prop_status", "address_id", "mls_id"
    )
    for dimension in dimensions:
        denormalized = lookup(denormalized, dimension, dimension.columns[:1])
    return denormalized.drop("address_id", "mls_id").fillna({"tagged_photos": 0})


def build_neighborhood_bridge(
    addresses: DataFrame, neighborhoods: DataFrame
) -> DataFrame:
    """Return one row per address and distinct neighborhood ID, with the position of the ID's first occurrence."""
    id_arrays = addresses.select(
        "address_id", split_ids("neighborhoods").alias("pieces")
    )
    neighborhood_id = explode(array_except("pieces", lit(["", MISSING_ID])))
    bridge = id_arrays.withColumn("neighborhood_id", neighborhood_id).select(
        "address_id",
        "neighborhood_id",
        (array_position("pieces", col("neighborhood_id")) - 1).cast("int").alias("pos"),
    )
    neighborhood_lookup = neighborhoods.select(
        "neighborhood_id", lit(True).alias("known"), "name", "level"
    )
    return lookup(bridge, neighborhood_lookup, ["neighborhood_id"]).fillna(
        {"known": False}
    )


def nest_properties(
    properties: DataFrame, agents: DataFrame, photos: DataFrame
) -> DataFrame:
    """Return one row per property with sorted arrays of its distinct prices, agents and photos.

    Values are deduplicated before being collected, so a group is never larger than its output document.
    """

    def collect_structs(df: DataFrame, alias: str, *fields: str) -> DataFrame:
        return df.groupBy("property_id").agg(
            sort_array(collect_list(struct(*fields))).alias(alias)
        )

    valid_properties = properties.where(all_not_null("property_id"))
    prices = valid_properties.groupBy("property_id").agg(
        sort_array(collect_set("price")).alias("prices")
    )
    property_agents = (
        valid_properties.where(all_not_null("agent_id"))
        .select("property_id", "agent_id")
        .distinct()
    )
    agents_with_names = lookup(
        property_agents, agents.select("agent_id", "name"), ["agent_id"]
    )
    return (
        prices.join(
            collect_structs(agents_with_names, "agents", "agent_id", "name"),
            "property_id",
            "left",
        )
        .join(collect_structs(photos, "photos", "href", "tag"), "property_id", "left")
        .withColumns({name: coalesce(name, array()) for name in ("agents", "photos")})
    )


def warehouse_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the staged tables as one denormalized listing table, preserving the property row count."""
    return written(
        denormalize_properties(read_staged(spark, data_dir)),
        export_dir or work_folder(spark, "wide-listings"),
    )


def address_neighborhood_bridge(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export the many-to-many bridge table between addresses and neighborhoods, which the data model lacks."""
    bridge = build_neighborhood_bridge(
        *read_tables(spark, data_dir, "staged_addresses", "staged_neighborhoods")
    )
    return written(bridge, export_dir or work_folder(spark, "address-neighborhoods"))


def property_documents(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export one nested JSON document per property for a search index, then read back and summarize each one."""
    nested = nest_properties(
        *read_tables(
            spark, data_dir, "staged_properties", "staged_agents", "staged_photos"
        )
    )
    path = export_dir or work_folder(spark, "property-documents")
    nested.write.json(path, compression="gzip", ignoreNullFields=False)
    documents = spark.read.text(path).withColumn(
        "stored", from_json("value", nested.schema, STRICT_JSON)
    )
    return documents.selectExpr(
        "stored.property_id",
        "value AS document",
        "size(stored.prices) AS price_count",
        "size(stored.agents) AS agent_count",
        "size(stored.photos) AS photo_count",
        "get(stored.agents, 0).name AS first_agent_name",
        "get(stored.photos, 0).href AS first_href",
    )
