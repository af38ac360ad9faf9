"""Agent portfolio summaries, office market share and agent network rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    posexplode_outer,
    size,
    sort_array,
    when,
)

from homestage.functions.columns import positive_or_null, all_not_null
from homestage.functions.times import descending_time_key
from homestage.model.deliveries import get_latest_delivery, update_time
from homestage.operators.dedupe import keep_first, nulls_last, top_per_group
from homestage.operators.graph import page_rank
from homestage.operators.joins import lookup
from homestage.runtime import checkpoint
from homestage.sources.datasets import read_listings, read_tables

TOP_OFFICE_COUNT = 5
PAGERANK_ITERATIONS = 20


def summarize_portfolios(properties: DataFrame, agents: DataFrame) -> DataFrame:
    """Return each agent's property counts and total value by status, using the latest price (lowest on ties)."""
    agent_properties = properties.where(all_not_null("agent_id", "property_id")).select(
        "agent_id",
        "property_id",
        "price",
        "prop_status",
        descending_time_key(update_time()).alias("age"),
    )
    latest = keep_first(
        agent_properties,
        ["agent_id", "property_id"],
        ["age", nulls_last("price"), nulls_last("prop_status")],
    )

    def has_status(status: str) -> Column:
        return col("prop_status") == status

    def total_price(status: str) -> Column:
        decimal_sum = F.sum(
            when(has_status(status), positive_or_null("price").cast("decimal(19, 0)"))
        )
        return coalesce(decimal_sum.cast("double"), lit(0.0))

    portfolios = latest.groupBy("agent_id").agg(
        count("*").alias("properties"),
        *(
            count_if(has_status(status)).alias(status)
            for status in ("for_sale", "for_rent", "sold")
        ),
        total_price("for_sale").alias("asking_total"),
        total_price("sold").alias("sold_total"),
    )
    with_names = portfolios.join(agents.select("agent_id", "name"), "agent_id", "left")
    return with_names.select("agent_id", "name", *portfolios.columns[1:])


def rank_offices(listings: DataFrame, top_n: int = TOP_OFFICE_COUNT) -> DataFrame:
    """Rank the top offices in each market by property count, using each property's latest record."""
    latest = get_latest_delivery(
        listings,
        ["property_id"],
        "market",
        col("office.id").alias("office_id"),
        col("agents.id").alias("team"),
    )
    office_counts = checkpoint(
        latest.select(
            "market", "office_id", posexplode_outer("team").alias("pos", "agent_id")
        )
        .groupBy("market", "office_id")
        .agg(
            count_if(coalesce("pos", lit(0)) == 0).alias("properties"),
            count_distinct("agent_id").alias("agents"),
        )
    )
    market_totals = office_counts.groupBy("market").agg(
        F.sum("properties").alias("total")
    )
    top_offices = top_per_group(
        office_counts.where(all_not_null("office_id")),
        ["market"],
        [desc("properties"), "office_id"],
        top_n,
    )
    return lookup(top_offices, market_totals, ["market"]).selectExpr(
        "market",
        "place",
        "office_id",
        "properties",
        "properties / total AS share",
        "agents",
    )


def build_co_listing_edges(listings: DataFrame) -> DataFrame:
    """Build bidirectional edges between agents on the same record, weighted by distinct shared listings.

    Pairs are exploded from each listing's distinct agent arrays, which avoids a self-join.
    """
    team = sort_array(array_distinct(array_compact("agents.id"))).alias("team")
    teams = (
        listings.where(all_not_null("listing_id"))
        .select("listing_id", team)
        .where(size("team") > 1)
        .distinct()
    )
    nodes = teams.withColumn("node", explode("team"))
    edges = nodes.withColumn("neighbor", explode(array_remove("team", col("node"))))
    return edges.groupBy("node", "neighbor").agg(
        count_distinct("listing_id").alias("weight")
    )


def rank_agents(
    listings: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Return the partner count and PageRank score of each agent with co-listings. Scores sum to 1."""
    return page_rank(build_co_listing_edges(listings), iterations).toDF(
        "agent_id", "partners", "score"
    )


def agent_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each agent's portfolio size and value, counting each property once regardless of price history."""
    return summarize_portfolios(
        *read_tables(spark, data_dir, "staged_properties", "staged_agents")
    )


def office_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five offices in each market."""
    return rank_offices(read_listings(spark, data_dir))


def agent_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score agents by PageRank on the co-listing graph."""
    return rank_agents(read_listings(spark, data_dir))
