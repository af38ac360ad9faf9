"""Connected components and PageRank, using joins and aggregations that never collect adjacency lists."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

from homestage.functions.columns import ColumnOrName
from homestage.operators.joins import lookup
from homestage.runtime import checkpoint, spooled, stored

_ITERATIONS_PER_CHECKPOINT = 5


def _choose_labels(edges: DataFrame, step: int) -> DataFrame:
    """Label each node with the lowest-ranked node among itself and its neighbors.

    The first step ranks by id, which contracts a star centered on its minimum node in one pass. Later steps
    rank by hash, so that no id ordering can make a long chain converge slowly. That only halves other stars,
    so on every third step a leaf node takes its neighbor as its label, regardless of rank.
    """

    def rank_key(node_col: str) -> Column:
        return struct(
            (xxhash64(node_col, lit(step)) if step else lit(0)).alias("rank"),
            col(node_col).alias("id"),
        )

    label = F.min(least(rank_key("node"), rank_key("neighbor")))["id"]
    if step % 3 == 2:
        label = when(count("*") == 1, F.min("neighbor")).otherwise(label)
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
        .groupBy("node")
        .agg(label.alias("label"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabeled nodes unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_label"))
    return (
        lookup(df, mapping, [column])
        .withColumn(column, coalesce("_label", column))
        .drop("_label")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the ``(a, b)`` edges with its component's minimum node (``group``) and size (``members``).

    Nodes with the same label are contracted until no edges remain. Each step removes a constant fraction
    of the nodes in expectation (Bögeholz, Brand and Todor, "In-database connected component analysis").
    Each step is materialized as a table, so Spark knows its size and can broadcast the small later ones.
    """
    with ExitStack() as temp_tables:
        labels_by_step: list[DataFrame] = []
        edges = temp_tables.enter_context(spooled(edges))
        while not labels_by_step or not edges.isEmpty():
            labels = temp_tables.enter_context(
                spooled(_choose_labels(edges, len(labels_by_step)))
            )
            labels_by_step.append(labels)
            contracted = _relabel(_relabel(edges, "a", labels), "b", labels).where(
                col("a") != col("b")
            )
            edges = contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
            edges = temp_tables.enter_context(spooled(edges))

        for previous_labels in reversed(labels_by_step[:-1]):
            labels = _relabel(previous_labels, "label", labels)
        labels = stored(labels, "components")
    components = labels.groupBy("label").agg(
        F.min("node").alias("group"), count("*").alias("members")
    )
    return lookup(labels, components, ["label"]).drop("label")


def token(kind: str, *parts: ColumnOrName) -> Column:
    """Build a match token. Two tokens are equal if and only if their kind and all string parts are equal."""
    return to_json(array(lit(kind), *parts))


def linked_groups(node_tokens: DataFrame, max_holders: int | None = None) -> DataFrame:
    """Group the nodes of ``(node, token)`` rows that are transitively connected by shared tokens.

    Returns each ``node`` with its ``group``, identified by the minimum node, and the number of ``members``. Null
    tokens and tokens shared by more than ``max_holders`` nodes create no edges. Nodes that share a token are
    linked to the minimum node among them rather than pairwise, so the edge count grows linearly.
    """
    # Spark estimates exploded tokens at the size of their source, so it would broadcast an entire checkpoint of them.
    distinct_pairs = stored(node_tokens.select("node", "token").distinct(), "holdings")
    token_stats = distinct_pairs.groupBy("token").agg(
        F.min("node").alias("hub"), count("*").alias("holders")
    )
    shared_tokens = token_stats.where(
        col("holders").between(2, max_holders) if max_holders else col("holders") >= 2
    )
    star_edges = lookup(distinct_pairs, shared_tokens, ["token"], "inner").where(
        col("node") != col("hub")
    )
    components = connected_components(
        star_edges.select(col("hub").alias("a"), col("node").alias("b"))
    )
    return (
        distinct_pairs.select("node")
        .distinct()
        .join(components, "node", "left")
        .withColumns(
            {"group": coalesce("group", "node"), "members": coalesce("members", lit(1))}
        )
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the ``degree`` and weighted PageRank ``score`` of each ``node`` in an undirected graph.

    ``edges`` has one ``(node, neighbor, weight)`` row for each direction of each edge.
    """
    edges = checkpoint(edges)
    nodes = checkpoint(
        edges.groupBy("node").agg(
            count("*").alias("degree"), F.sum("weight").alias("total")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    transitions = checkpoint(
        lookup(edges, nodes, ["node"]).select(
            "node", "neighbor", expr("weight / total").alias("share")
        )
    )
    new_score = (
        (1 - damping) * uniform_score + damping * F.sum(col("score") * col("share"))
    ).alias("score")
    scores = nodes.select("node", lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        contributions = lookup(transitions, scores, ["node"], "inner")
        scores = contributions.groupBy(col("neighbor").alias("node")).agg(new_score)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.select("node", "degree").join(scores, "node")
