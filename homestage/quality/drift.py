"""Detect schema drift by comparing the fields observed in the feeds with the declared schema."""

from __future__ import annotations

import json
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    from_json,
    inline,
    inline_outer,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from homestage.functions.columns import bind, quoted
from homestage.functions.json_text import json_field, json_shape, json_string
from homestage.model.formats import PAGED_LISTINGS, FeedFormat
from homestage.operators import envelopes
from homestage.operators.normalize import parse_schema
from homestage.plans.records import parse_pages
from homestage.sources.datasets import read_pages

# Arrays whose elements are staged as JSON text, so none of their nested fields are lost.
OPAQUE_PATHS = frozenset({"sold_history", "tax_history"})

# Objects are decoded to tuples of key-value pairs to preserve duplicate keys.
_JSON_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def declared_paths(data_type: DataType, prefix: str = "") -> list[str]:
    """Recursively list the dotted paths of all fields. Arrays do not add a path segment."""
    if isinstance(data_type, ArrayType):
        return declared_paths(data_type.elementType, prefix)
    paths = []
    for field in data_type.fields if isinstance(data_type, StructType) else ():
        paths += [
            prefix + field.name,
            *declared_paths(field.dataType, f"{prefix}{field.name}."),
        ]
    return paths


def _typed_paths(record: tuple, opaque_paths: Collection[str]) -> set[tuple[str, type]]:
    """Return the path and type of every field in a decoded record, without descending into ``opaque_paths``."""
    paths = set()
    stack = [("", record)]
    while stack:
        prefix, container = stack.pop()
        if type(container) is list:
            stack += [
                (prefix, element)
                for element in container
                if type(element) in (tuple, list)
            ]
            continue
        for key, value in container:
            path, value_type = prefix + key, type(value)
            paths.add((path, value_type))
            if value_type in (tuple, list) and path not in opaque_paths:
                stack.append((f"{path}.", value))
    return paths


def _split_shape(shape: Column) -> Column:
    """Split a record's shape into one JSON object per top-level field, or keep it whole if paths could collide."""

    def to_json_object(entry: Column) -> Column:
        value = when(entry.value == "", '""').otherwise(
            coalesce(entry.value, lit("null"))
        )
        return concat(lit("{"), json_string(entry.key), lit(":"), value, lit("}"))

    def split_entries(entries: Column) -> Column:
        keys = entries["key"]
        can_split = (size(array_distinct(keys)) == size(keys)) & ~exists(
            keys, lambda key: key.contains(".")
        )
        return when(can_split, transform(entries, to_json_object)).otherwise(
            array(shape)
        )

    return bind(map_entries(from_json(shape, "map<string, string>")), split_entries)


def observed_fields(
    pages: DataFrame,
    feed_format: FeedFormat = PAGED_LISTINGS,
    opaque_paths: Collection[str] = OPAQUE_PATHS,
) -> DataFrame:
    """Report the record count and batch date range per field path and JSON type, and whether the path is declared.

    No built-in function traverses JSON to an arbitrary depth, so this uses a Python UDF. It runs only once per
    distinct top-level field shape: these repeat often, whereas whole records rarely share a shape.
    """
    paths_type = pa.list_(
        pa.struct([("path", pa.string()), ("json_type", pa.string())])
    )

    @arrow_udf("array<struct<path string, json_type string>>")
    def extract_paths(shapes: pa.Array) -> pa.Array:
        decode = json.JSONDecoder(object_pairs_hook=tuple, parse_int=float).decode
        path_sets = (
            _typed_paths(decode(shape), opaque_paths) for shape in shapes.to_pylist()
        )
        return pa.array(
            [
                [(path, _JSON_TYPES[value_type]) for path, value_type in paths]
                for paths in path_sets
            ],
            paths_type,
        )

    aggregates = [
        fn(name).alias(name)
        for name, fn in dict(records=F.sum, first_batch=F.min, last_batch=F.max).items()
    ]
    field_shapes = envelopes.explode_objects(pages, feed_format.data_key).select(
        explode(bind(json_shape("record"), _split_shape)).alias("shape"),
        lit(1).alias("records"),
        *(col("batch_date").alias(name) for name in ("first_batch", "last_batch")),
    )
    shape_stats = field_shapes.groupBy("shape").agg(*aggregates)
    return (
        shape_stats.select("*", inline(extract_paths.asNondeterministic()("shape")))
        .groupBy("path", "json_type")
        .agg(*aggregates)
        .withColumn(
            "declared",
            col("path").isin(declared_paths(parse_schema(feed_format.schema))),
        )
    )


def summarize_type_mismatches(
    rejects: DataFrame, feed_format: FeedFormat = PAGED_LISTINGS
) -> DataFrame:
    """Count quarantined type mismatches per declared top-level field, with the minimum bad value as an example.

    ``sole_cause`` counts the records that would be staged if this field alone were fixed.
    """

    def detect_mismatch(field: StructField) -> Column:
        field_ddl = f"{quoted(field.name)} {field.dataType.simpleString()}"
        is_mistyped = bind(
            envelopes.parse_with_schema("raw_text", field_ddl, feed_format.non_finite),
            envelopes.is_mistyped,
        )
        value = json_field("raw_text", field.name)
        return when(
            is_mistyped, struct(lit(field.name).alias("field"), value.alias("value"))
        )

    non_string_fields = [
        field
        for field in parse_schema(feed_format.schema)
        if field.dataType != StringType()
    ]
    mismatches = F.filter(
        array(*map(detect_mismatch, non_string_fields)),
        lambda mismatch: mismatch.isNotNull(),
    )
    return (
        rejects.where(col("reason") == envelopes.WRONG_TYPE)
        .select("batch_date", mismatches.alias("faults"))
        .select("*", inline_outer("faults"))
        .groupBy("field")
        .agg(
            count("*").alias("records"),
            count_if(size("faults") == 1).alias("sole_cause"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            F.min("value").alias("example"),
        )
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field paths and types in the logged pages, and flag those that the schema silently drops."""
    return observed_fields(read_pages(spark, data_dir))


def mistyped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields whose type mismatches cause logged records to be quarantined, with a count for each."""
    return summarize_type_mismatches(
        envelopes.rejected(parse_pages(read_pages(spark, data_dir)))
    )
