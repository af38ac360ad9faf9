"""Schemas, merge keys and row validation rules for the eight warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from homestage.functions.columns import quoted
from homestage.functions.id_lists import join_ids_sql
from homestage.model.formats import AddedColumn
from homestage.model.listing import DISPLAY_FLAGS
from homestage.operators.normalize import Entity

# The address key skips null components and excludes the unit, so all units in a building share a key.
ADDRESS_PARTS = (
    "address.line",
    "address.city",
    "address.county",
    "address.postal_code",
)
ADDRESS_ID = f"concat_ws('-', {', '.join(ADDRESS_PARTS)})"

NO_AGENTS = "no_agents"
# Reference a single nested field so that schema pruning skips the other agent fields.
HAS_AGENTS = {NO_AGENTS: "size(agents.id) > 0"}

ADDRESSES = Entity(
    name="addresses",
    schema="""
        city string, country string, county string, county_needed_for_uniq boolean, fips_code string,
        latitude double, address_line string, longitude double, neighborhood_name string,
        neighborhoods string, postal_code string, state string, state_code string, street string,
        street_number string, street_suffix string, time_zone string, unit string, address_id string
    """,
    keys=("address_id",),
    source="address",
    derived={
        "latitude": "address.lat",
        "address_line": "address.line",
        "longitude": "address.lon",
        "neighborhoods": join_ids_sql("address.neighborhoods.id"),
        "address_id": ADDRESS_ID,
    },
    conditions=HAS_AGENTS,
    required=("address_line", "city", "county", "postal_code"),
)

AGENTS = Entity(
    name="agents",
    schema="advertiser_id string, agent_id string, name string, photo_href string, primary boolean",
    keys=("agent_id",),
    source="item",
    each="agents",
    derived={"agent_id": "item.id", "photo_href": "item.photo.href"},
    required=("agent_id", "name"),
)

OFFICES = Entity(
    name="offices",
    schema="""
        advertiser_id bigint, email string, website string, office_id string, name string, photo_href string
    """,
    keys=("office_id", "advertiser_id"),
    source="office",
    derived={
        "website": "office.href",
        "office_id": "office.id",
        "photo_href": "office.photo.href",
    },
    conditions={
        **HAS_AGENTS,
        "all_null": """
            coalesce(office.id, office.name, office.email, office.href, office.photo.href) IS NOT NULL
            OR office.advertiser_id IS NOT NULL OR office.phones IS NOT NULL
        """,
    },
)

MLS = Entity(
    name="mls",
    schema="abbreviation string, mls_id string, name string, plan_id string, type string",
    keys=("mls_id",),
    source="mls",
    derived={"mls_id": "mls.id"},
    conditions=HAS_AGENTS,
    required=("mls_id",),
)

NEIGHBORHOODS = Entity(
    name="neighborhoods",
    schema="city string, neighborhood_id string, level string, name string, state_code string",
    keys=("neighborhood_id",),
    source="item",
    each="address.neighborhoods",
    derived={"neighborhood_id": "item.id"},
    conditions=HAS_AGENTS,
    required=("neighborhood_id", "city", "name", "state_code"),
)

PHOTOS = Entity(
    name="photos",
    schema="property_id string, description string, href string, title string, type string, tag string",
    keys=("property_id", "href"),
    source="item",
    each="photos",
    derived={"property_id": "property_id", "tag": "get(item.tags.label, 0)"},
    conditions={**HAS_AGENTS, "untagged": "size(item.tags) > 0"},
    required=("property_id", "href"),
)

PHONES = Entity(
    name="phones",
    schema="office_id string, number string, primary boolean, type string",
    keys=("office_id", "number"),
    source="item",
    each="office.phones",
    derived={"office_id": "office.id"},
    conditions=HAS_AGENTS,
    required=("number",),
)

_FLAG_NAMES = [declaration.split()[0] for declaration in DISPLAY_FLAGS.split(",")]

# Price is part of the merge key: a price change inserts a row, while a status change updates one in place.
PROPERTIES = Entity(
    name="properties",
    schema=f"""
        address_id string, agent_id string, baths bigint, baths_full bigint, baths_half bigint, beds int,
        building_size bigint, building_units string, {DISPLAY_FLAGS}, data_source_name string,
        garage string, last_update string, list_date string, list_tracking string, listing_id string,
        lot_size bigint, lot_units string, mls_id string, office_id string, page_no bigint,
        photo_count bigint, price bigint, price_reduced_date string, products array<string>,
        prop_status string, prop_type string, prop_sub_type string, property_id string, rank bigint,
        raw_status string, rdc_app_url string, rdc_web_url string, sold_history array<string>,
        source string, tax_history array<string>, thumbnail string, virtual_tour_href string,
        year_built bigint
    """,
    keys=(
        "agent_id",
        "office_id",
        "property_id",
        "list_date",
        "price",
        "price_reduced_date",
    ),
    each="agents",
    derived={
        "address_id": ADDRESS_ID,
        "agent_id": "item.id",
        "building_size": "building_size.size",
        "building_units": "building_size.units",
        **{flag: f"client_display_flags.{flag}" for flag in _FLAG_NAMES},
        "lot_size": "lot_size.size",
        "lot_units": "lot_size.units",
        "mls_id": "mls.id",
        "office_id": "office.id",
        "raw_status": "raw.status",
        "virtual_tour_href": "virtual_tour.href",
    },
    narrowed=("beds",),
)

# In commit order. The fact table is last, so an interrupted load never leaves it referencing unwritten rows.
TABLES = (ADDRESSES, AGENTS, OFFICES, MLS, NEIGHBORHOODS, PHOTOS, PHONES, PROPERTIES)


def add_columns(entity: Entity, columns: Sequence[AddedColumn]) -> Entity:
    """Return a copy of the entity with ``columns`` appended to its schema."""
    names = [
        name.lower() for name in (*entity.columns, *(column.name for column in columns))
    ]
    if len(set(names)) < len(names):
        raise ValueError(
            f"An added column would repeat or retype a column of {entity.name}"
        )
    schema = ", ".join(
        [
            entity.schema,
            *(f"{quoted(column.name)} {column.data_type}" for column in columns),
        ]
    )
    return replace(
        entity,
        schema=schema,
        derived={**entity.derived, **{c.name: quoted(c.name) for c in columns}},
    )


def with_added_columns(columns: Sequence[AddedColumn]) -> list[Entity]:
    """Return all table definitions, with ``columns`` appended to the properties table."""
    return [
        add_columns(entity, columns) if entity is PROPERTIES and columns else entity
        for entity in TABLES
    ]


def include_agentless_listings(entity: Entity) -> Entity:
    """Return a copy of the entity that accepts listings without agents, which all tables exclude by default."""
    conditions = {
        reason: rule
        for reason, rule in entity.conditions.items()
        if reason != NO_AGENTS
    }
    return replace(entity, conditions=conditions, keep_empty=entity.each == "agents")
