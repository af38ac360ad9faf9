"""An exact Jaccard similarity join between sets that are stored as rows."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from homestage.operators.joins import lookup
from homestage.operators.sequences import OrderedGroups
from homestage.runtime import checkpoint

_OWNERS_PER_BLOCK = 1_000


def _add_column_suffix(df: DataFrame, suffix: str, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({column: f"{column}_{suffix}" for column in columns})


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether two sets with ``overlap`` common items meet the threshold, using exact integer arithmetic."""
    union_size = col("size_a") + col("size_b") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the set pairs that may meet the threshold, using prefix and positional filters (Xiao et al., PPJoin).

    A pair's rarest common item bounds its overlap: both sets must contain enough items that are at least
    as frequent as that one. An item that occurs in very many sets is nearly always among their most
    frequent, so it fails this filter and generates no pairs.
    """
    ranked = (
        OrderedGroups.of(items, ["set"], ["rarity", "item"])
        .with_sum_before("commoner", lit(1))
        .rows()
    )
    prefixes = ranked.select(
        "set", "size", "item", (col("commoner") + 1).alias("reach")
    ).where(col("reach") * threshold.denominator >= col("size") * threshold.numerator)
    left, right = (
        _add_column_suffix(prefixes, suffix, "set", "size", "reach") for suffix in "ab"
    )

    # Apply the positional filter to the distinct join keys first, so pairs that would fail it are never generated.
    join_keys = ["item", "size_b", "reach_b"]
    key_matches = lookup(left, right.select(*join_keys).distinct(), ["item"], "inner")
    key_matches = key_matches.where(
        _meets_threshold(least("reach_a", "reach_b"), threshold)
    )
    pairs = lookup(key_matches, right, join_keys, "inner").where(
        col("set_a") < col("set_b")
    )
    return pairs.select("set_a", "size_a", "set_b", "size_b").distinct()


def _similar_distinct_sets(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the similar pairs among distinct sets, given as ``(set, size, item)``, with their ``shared`` count."""
    item_rarity = (
        items.groupBy("item")
        .agg((-count("*")).alias("rarity"))
        .where(col("rarity") < -1)
    )
    items = checkpoint(lookup(items, item_rarity, ["item"], "inner"))
    items_a, items_b = (
        _add_column_suffix(items.select("set", "item"), suffix, "set")
        for suffix in "ab"
    )
    candidate_items = lookup(
        _candidate_pairs(items, threshold), items_a, ["set_a"], "inner"
    )
    shared_items = lookup(candidate_items, items_b, ["set_b", "item"], "left_semi")
    overlaps = shared_items.groupBy("set_a", "size_a", "set_b", "size_b").agg(
        count("*").alias("shared")
    )
    return overlaps.where(_meets_threshold(col("shared"), threshold))


def similar_sets(
    owner_items: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Find all owner pairs whose sets, given as ``(owner, item)`` rows, have Jaccard similarity >= ``threshold``.

    Returns ``owner_a`` < ``owner_b``, the number of ``shared`` items and the ``similarity``. Identical sets are
    deduplicated before comparison. Their owners are paired only at the end, with a salted join to avoid skew.
    """
    owner_items = checkpoint(owner_items.select("owner", "item").distinct())
    hash_parts = [F.hex(bit_xor(xxhash64(lit(seed), "item"))) for seed in (1, 2)]
    owners = owner_items.groupBy("owner").agg(
        count("*").alias("size"), concat_ws(":", *hash_parts).alias("set")
    )
    owners = checkpoint(owners.where(col("size") >= min_size))
    sets = checkpoint(
        owners.groupBy("set", "size").agg(
            F.min("owner").alias("owner"), count("*").alias("copies")
        )
    )

    items = lookup(owner_items, sets, ["owner"], "inner").select("set", "size", "item")
    identical_pairs = sets.where(col("copies") > 1).selectExpr(
        "set AS set_a",
        "size AS size_a",
        "set AS set_b",
        "size AS size_b",
        "size AS shared",
    )
    pairs = _similar_distinct_sets(items, threshold).unionByName(identical_pairs)

    block_counts = sets.select(
        "set", ceil(col("copies") / _OWNERS_PER_BLOCK).alias("blocks")
    )
    salted_owners = lookup(owners, block_counts, ["set"]).select(
        "set", "owner", pmod(xxhash64("owner"), col("blocks")).alias("block")
    )
    pairs = lookup(
        pairs, _add_column_suffix(block_counts, "b", "set"), ["set_b"], "inner"
    )
    pairs = pairs.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    pairs = lookup(
        pairs,
        _add_column_suffix(owners.drop("size"), "a", "set", "owner"),
        ["set_a"],
        "inner",
    )
    pairs = lookup(
        pairs,
        _add_column_suffix(salted_owners, "b", "set", "owner").hint("merge"),
        ["set_b", "block"],
        "inner",
    )
    return pairs.where(
        (col("set_a") != col("set_b")) | (col("owner_a") < col("owner_b"))
    ).select(
        least("owner_a", "owner_b").alias("owner_a"),
        greatest("owner_a", "owner_b").alias("owner_b"),
        "shared",
        expr("shared / (size_a + size_b - shared)").alias("similarity"),
    )
