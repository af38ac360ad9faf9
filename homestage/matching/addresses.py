"""Deduplicate addresses with fuzzy matching and repair orphaned address foreign keys."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    split,
    transform,
    trim,
    when,
)

from homestage.functions.columns import all_not_null
from homestage.functions.words import address_words, typo_variants
from homestage.model.tables import ADDRESSES, PROPERTIES
from homestage.operators.dedupe import keep_first
from homestage.operators.graph import linked_groups, token
from homestage.operators.joins import lookup, null_safe_join
from homestage.plans.warehouse import Warehouse
from homestage.runtime import checkpoint, stored, work_folder
from homestage.sources.datasets import read_tables

# Four decimal places of a degree give a precision of about ten meters.
POSITION_DECIMALS = 4

_LOCALITY = ("city", "county", "postal_code")
# Attributes shared by all addresses in a locality.
_REGION = (
    "country",
    "county_needed_for_uniq",
    "fips_code",
    "state",
    "state_code",
    "time_zone",
)
# Splits a key that starts with a house number into its street line and suffix.
_LINE_AND_SUFFIX = r"\A(\s*\d++(?:-\d++)?+[^-]+)-(.*)\z"


def _standardize_addresses(addresses: DataFrame) -> DataFrame:
    """Normalize address components and add a rounded ``position``, null for missing or (0, 0) coordinates."""
    coordinates = [
        F.round(column, POSITION_DECIMALS) for column in ("latitude", "longitude")
    ]
    has_coordinates = all_not_null("latitude", "longitude") & (
        (col("latitude") != 0) | (col("longitude") != 0)
    )
    return addresses.select(
        "address_id",
        *(
            address_words(column).alias(column)
            for column in ("address_line", *_LOCALITY)
        ),
        when(has_coordinates, concat_ws(",", *coordinates)).alias("position"),
    )


def _assign_place_ids(standardized: DataFrame, references: DataFrame) -> DataFrame:
    """Assign each address a canonical ``place_id``: the most referenced key in its cluster, then the shortest.

    Addresses match if they have the same street line and postal code, or the same position and street lines
    that differ by a typo. A missing position falls back to the postal code.
    """
    postal_token = when(
        all_not_null("address_line", "postal_code"),
        token("post", "address_line", "postal_code"),
    )
    location = coalesce("position", "postal_code")
    location_tokens = transform(
        typo_variants(col("address_line")), lambda line: token("spot", line, location)
    )
    tokens = array_append(
        coalesce(when(location.isNotNull(), location_tokens), array()), postal_token
    )
    clusters = linked_groups(
        standardized.select("address_id", explode(tokens)).toDF("node", "token")
    )

    reference_counts = references.groupBy("address_id").agg(count("*").alias("uses"))
    members = clusters.withColumnRenamed("node", "address_id").join(
        reference_counts, "address_id", "left"
    )
    order_by = [-coalesce("uses", lit(0)), length("address_id"), "address_id"]
    canonical_ids = keep_first(members, ["group"], order_by).selectExpr(
        "group", "address_id AS place_id"
    )
    return standardized.join(
        lookup(members, canonical_ids, ["group"]).select("address_id", "place_id"),
        "address_id",
    )


def _unambiguous_places(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the ``key`` values that map to exactly one place, with its id in ``output_col``."""
    places = df.groupBy(key).agg(
        F.min("place_id").alias(output_col), F.max("place_id").alias("_last")
    )
    return places.where(col(output_col) == col("_last")).drop("_last")


def _partial_keys(places: DataFrame) -> DataFrame:
    """Build join keys (``words``) from the street line and each non-empty subset of city, county and postal code."""
    keys = [
        concat_ws(" ", "address_line", *subset)
        for size in range(1, len(_LOCALITY) + 1)
        for subset in combinations(_LOCALITY, size)
    ]
    return places.where(all_not_null("address_line")).select(
        "place_id", explode(array(*keys)).alias("words")
    )


def _localities_by_suffix(addresses: DataFrame) -> DataFrame:
    """Map each unambiguous key suffix (``ending``) to the most frequent spelling of its locality.

    A city can have many postal codes, so only suffixes that include one are used.
    """
    words = array(*map(address_words, _LOCALITY))
    spelling_counts = (
        addresses.groupBy(*_LOCALITY, *_REGION).count().withColumn("words", words)
    )
    localities = keep_first(
        spelling_counts, ["words"], [-col("count"), *_LOCALITY, *_REGION]
    )
    city, county, postal_code = (col("words")[i] for i in range(len(_LOCALITY)))
    suffixes = array(
        *(
            concat_ws(" ", *parts, postal_code)
            for parts in ([city], [county], [city, county])
        )
    )
    candidates = localities.where(all_not_null(postal_code)).withColumn(
        "ending", explode(array_distinct(suffixes))
    )
    return keep_first(candidates, ["ending"], ["words"], fits=count("*")).where(
        col("fits") == 1
    )


def infer_addresses(orphaned_keys: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build an address row for each ``dangling_id`` whose postal code and city or county identify its locality."""
    line, suffix = (
        regexp_extract("dangling_id", _LINE_AND_SUFFIX, group) for group in (1, 2)
    )
    keys = orphaned_keys.selectExpr("address_id AS dangling_id").distinct()
    parsed_keys = keys.withColumns({"line": line, "ending": address_words(suffix)})
    resolved = lookup(
        parsed_keys, _localities_by_suffix(addresses), ["ending"], "inner"
    )

    # Map spelling variants of the same street line to a single address.
    place_keys = ["line_words", "words"]
    resolved = checkpoint(resolved.withColumn("line_words", address_words("line")))
    df = lookup(
        resolved,
        resolved.groupBy(*place_keys).agg(F.max(trim("line")).alias("address_line")),
        place_keys,
    )
    address_id = concat_ws("-", "address_line", *_LOCALITY)
    return df.select(
        "dangling_id",
        address_id.alias("address_id"),
        "address_line",
        *_LOCALITY,
        *_REGION,
    )


def _with_inferred(matches: DataFrame, addresses: DataFrame) -> DataFrame:
    """Resolve unmatched keys to inferred address ids where possible."""
    dangling_id = when(col("method") == "unmatched", col("address_id"))
    inferred_ids = infer_addresses(
        matches.where(all_not_null(dangling_id)), addresses
    ).selectExpr("dangling_id", "address_id AS new_id")
    return lookup(
        matches.withColumn("dangling_id", dangling_id), inferred_ids, ["dangling_id"]
    ).select(
        "address_id",
        "property_id",
        coalesce("new_id", "matched_address_id").alias("matched_address_id"),
        when(all_not_null("new_id"), "inferred")
        .otherwise(col("method"))
        .alias("method"),
    )


def match_addresses(addresses: DataFrame, properties: DataFrame) -> DataFrame:
    """Return the ``matched_address_id`` and match ``method`` for each ``(address_id, property_id)`` pair.

    Unreferenced addresses are included with a null ``property_id``. The methods are:

    - 'kept': the key identifies a canonical address.
    - 'merged': the key identifies a duplicate of a canonical address.
    - 'completed': the key is orphaned, and exactly one place matches its street line and other components.
    - 'same_property': the key is orphaned, and the property's other rows resolve to one place containing its words.
    - 'inferred': no row has the key's street line, but other addresses identify its locality, so a row is added.
    - 'unmatched': the key is orphaned and has no reliable match.
    """
    references = properties.select("address_id", "property_id").distinct()
    places = checkpoint(
        _assign_place_ids(
            stored(_standardize_addresses(addresses), "standard-addresses"), references
        )
    )
    unreferenced = places.join(
        references.select("address_id").distinct(), "address_id", "left_anti"
    ).select("address_id")
    keys = references.unionByName(unreferenced, allowMissingColumns=True)

    df = lookup(keys, places.select("address_id", "place_id"), ["address_id"])
    df = df.withColumn(
        "words", when(col("place_id").isNull(), address_words("address_id"))
    )
    df = checkpoint(
        lookup(
            df,
            _unambiguous_places(_partial_keys(places), "words", "completed"),
            ["words"],
        )
    )
    homes = _unambiguous_places(
        df.withColumn("place_id", coalesce("place_id", "completed")),
        "property_id",
        "home",
    )

    unmatched_words = array_except(
        split("words", " "), split(address_words("home"), " ")
    )
    methods = {
        "kept": when(col("place_id") == col("address_id"), col("place_id")),
        "merged": col("place_id"),
        "completed": col("completed"),
        "same_property": when(
            col("words").isNull() | (array_size(unmatched_words) == 0), col("home")
        ),
    }
    method = coalesce(
        *(when(match.isNotNull(), name) for name, match in methods.items()),
        lit("unmatched"),
    )
    matches = lookup(df, homes, ["property_id"]).select(
        "address_id",
        "property_id",
        coalesce(*methods.values()).alias("matched_address_id"),
        method.alias("method"),
    )
    return _with_inferred(checkpoint(matches), addresses)


def merge_addresses(addresses: DataFrame, matches: DataFrame) -> DataFrame:
    """Deduplicate the addresses table to one row per place and append the inferred addresses."""
    canonical_ids = (
        matches.where(col("method") == "kept").select("address_id").distinct()
    )
    inferred = infer_addresses(
        matches.where(col("method") == "inferred"), addresses
    ).drop("dangling_id")
    new_addresses = inferred.dropDuplicates(["address_id"]).join(
        canonical_ids, "address_id", "left_anti"
    )
    return addresses.join(canonical_ids, "address_id", "left_semi").unionByName(
        new_addresses, allowMissingColumns=True
    )


def repoint_properties(properties: DataFrame, matches: DataFrame) -> DataFrame:
    """Remap each property's ``address_id`` to its canonical address. Unmatched keys are left unchanged."""
    id_mapping = matches.where(col("matched_address_id") != col("address_id")).drop(
        "method"
    )
    joined = null_safe_join(
        properties, id_mapping, ["address_id", "property_id"], "left"
    )
    return joined.withColumn(
        "address_id", coalesce("matched_address_id", "address_id")
    ).select(properties.columns)


def fuzzy_address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned copies of the addresses and properties tables, and return the match result for each key."""
    addresses, properties = read_tables(
        spark, data_dir, "staged_addresses", "staged_properties"
    )
    matches = checkpoint(match_addresses(addresses, properties))
    cleaned_tables = {
        ADDRESSES.name: merge_addresses(addresses, matches),
        PROPERTIES.name: repoint_properties(properties, matches),
    }
    Warehouse(
        spark, work_folder(spark, "matched-addresses"), [ADDRESSES, PROPERTIES]
    ).seed(cleaned_tables)
    return matches
