"""Entity resolution for agents with multiple or missing agent ids.

A name match alone is insufficient. Two agents match if their names are equal, ignoring case, accents and
punctuation, and they also share a listing, advertiser id, photo or office. A shared office is ignored
when the name is common enough elsewhere that a collision is likely in an office of that size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    trim,
    when,
)

from homestage.functions.columns import all_not_null
from homestage.functions.words import normalize_text
from homestage.operators.graph import linked_groups, token
from homestage.operators.joins import lookup
from homestage.runtime import checkpoint
from homestage.sources.datasets import read_tables

MAX_EXPECTED_NAME_COLLISIONS = 0.5

_IDENTITY_MATCH_COLUMNS = ("listing_id", "advertiser_id", "photo_href")


def _blank_to_null(column: str) -> Column:
    return when(trim(column) != "", F.col(column))


def _extract_agent_mentions(listings: DataFrame, agents: DataFrame) -> DataFrame:
    """Return distinct agent mentions, each with an ``agent_key``.

    The key is ``id:<agent id>``, or ``name:<name>@<office id, falling back to listing id>`` if the id is missing.
    """
    listing_agents = listings.selectExpr(
        "listing_id", "office.id AS office_id", "agents"
    )
    exploded = listing_agents.select("*", inline("agents")).selectExpr(
        "listing_id",
        "office_id",
        "id AS agent_id",
        "name",
        "advertiser_id",
        "photo.href AS photo_href",
    )
    mentions = exploded.unionByName(
        agents.drop("primary"), allowMissingColumns=True
    ).distinct()
    mentions = mentions.withColumns(
        {column: _blank_to_null(column) for column in mentions.columns}
    )
    staged_names = agents.select(
        "agent_id", _blank_to_null("name").alias("staged_name")
    )
    enriched = lookup(mentions, staged_names, ["agent_id"]).withColumn(
        "name", coalesce("name", "staged_name")
    )

    scope_id = coalesce("office_id", "listing_id", lit(""))
    key = coalesce(
        concat(lit("id:"), "agent_id"),
        concat(lit("name:"), "words", lit("@"), scope_id),
    )
    keyed = enriched.withColumn("words", normalize_text("name")).withColumn(
        "agent_key", key
    )
    return keyed.where(all_not_null("agent_key")).drop("staged_name")


def _find_unambiguous_offices(mentions: DataFrame) -> DataFrame:
    """Return the ``(agent_key, words, office_id)`` rows where a name collision within the office is unlikely."""
    members = (
        mentions.select("agent_key", "words", "office_id")
        .where(all_not_null("words", "office_id"))
        .distinct()
    )
    with_counts = members
    for count_col, keys in {
        "named": ["words"],
        "staff": ["office_id"],
        "both": ["words", "office_id"],
    }.items():
        with_counts = lookup(
            with_counts, members.groupBy(*keys).agg(count("*").alias(count_col)), keys
        )
    other_member_count = greatest(
        members.select(count("*")).scalar() - F.col("staff"), lit(1)
    )
    expected_collisions = (
        (F.col("named") - F.col("both")) / other_member_count * F.col("staff")
    )
    return with_counts.where(expected_collisions <= MAX_EXPECTED_NAME_COLLISIONS)


def resolve_agent_identities(listings: DataFrame, agents: DataFrame) -> DataFrame:
    """Return one row per agent key, with its ``agent_id``, ``name``, ``person_id`` and cluster ``members``.

    The ``person_id`` is the smallest key in the cluster, so id-based keys take precedence over name-based keys.
    """
    mentions = checkpoint(_extract_agent_mentions(listings, agents))
    token_exprs = [
        when(all_not_null("words", col), token(col, "words", col))
        for col in _IDENTITY_MATCH_COLUMNS
    ]
    identity_tokens = mentions.select("agent_key", explode(array(*token_exprs)))
    office_tokens = _find_unambiguous_offices(mentions).select(
        "agent_key", token("office_id", "words", "office_id")
    )
    clusters = linked_groups(identity_tokens.union(office_tokens).toDF("node", "token"))
    agent_names = mentions.groupBy("agent_key", "agent_id").agg(
        F.min(trim("name")).alias("name")
    )
    return agent_names.join(
        clusters.toDF("agent_key", "person_id", "members"), "agent_key"
    )


def agent_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group agents that refer to the same person, including agents without an id."""
    return resolve_agent_identities(
        *read_tables(spark, data_dir, "listings", "staged_agents")
    )
