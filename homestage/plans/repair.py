"""Repair and release quarantined records so that a single type mismatch doesn't drop an entire listing."""

from __future__ import annotations

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, count, inline, lit, when
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from homestage.functions.columns import evaluate_once, join_sorted_distinct
from homestage.functions.json_text import json_fields
from homestage.model.formats import PAGED_LISTINGS, FeedFormat
from homestage.operators import envelopes
from homestage.operators.joins import lookup
from homestage.operators.normalize import parse_schema
from homestage.plans.records import record_zone, separate_malformed
from homestage.runtime import spooled, work_folder
from homestage.sources.datasets import read_pages
from homestage.sources.tables import KeyedTable
from homestage.sources.zones import BATCH_KEYS, Zone, quarantine_zone

# The merge key is derived from these fields, so their values may be coerced but never set to null.
KEY_FIELDS = ("price", "agents", "office")

_RECORD_KEYS = ["response_id", "pos"]
_REPAIRS_TYPE = "array<struct<path string, original string>>"
_INTEGER_TEXT = re.compile(r"(-?)(\d+|\d{1,3}(?:,\d{3})+)", re.ASCII)


class _JsonNumber(str):
    """A JSON number stored as its original text."""


def _serialize_json(value) -> str:
    """Serialize a decoded value to JSON. Objects are tuples of pairs, which preserves order and duplicate keys."""
    if isinstance(value, tuple):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_serialize_json(member)}" for key, member in value
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_json, value)) + "]"
    return value if isinstance(value, _JsonNumber) else json.dumps(value)


def _parse_integer(value) -> _JsonNumber | None:
    """Parse a number or digit string (thousands commas allowed) as a 64-bit integer, or return None."""
    if match := isinstance(value, str) and _INTEGER_TEXT.fullmatch(value):
        number = int(match[1] + (match[2].replace(",", "").lstrip("0")[:20] or "0"))
        return _JsonNumber(number) if -(2**63) <= number < 2**63 else None
    return None


def _matches_type(value, data_type: DataType) -> bool:
    if value is None or isinstance(data_type, StringType):
        return True
    if isinstance(data_type, IntegralType):
        return isinstance(value, _JsonNumber) and _parse_integer(value) is not None
    return type(value) is {StructType: tuple, ArrayType: list, BooleanType: bool}.get(
        type(data_type), _JsonNumber
    )


def repair_record(
    text: str, schema: StructType, protected_fields: Collection[str]
) -> tuple[str, list[tuple[str, str]]]:
    """Coerce quoted integers and set other mistyped values to null, unless they are in ``protected_fields``.

    Return the repaired JSON, and the path and original JSON text of each changed value.
    """
    repairs = []

    def repair_value(value, data_type: DataType, path: tuple[str, ...]):
        if not _matches_type(value, data_type):
            coerced = (
                _parse_integer(value) if isinstance(data_type, IntegralType) else None
            )
            if coerced is None and path[0] in protected_fields:
                return value
            repairs.append((".".join(path), str(_serialize_json(value))))
            return coerced
        if value and isinstance(data_type, ArrayType):
            return [
                repair_value(element, data_type.elementType, path) for element in value
            ]
        if value and isinstance(data_type, StructType):
            types = {field.name: field.dataType for field in data_type}
            return tuple(
                (key, repair_value(member, types.get(key, StringType()), (*path, key)))
                for key, member in value
            )
        return value

    decoded = json.loads(
        text, object_pairs_hook=tuple, parse_int=_JsonNumber, parse_float=_JsonNumber
    )
    return _serialize_json(repair_value(decoded, schema, ())), repairs


def repair_log(spark: SparkSession, path: str) -> KeyedTable:
    """Return the audit table of released records, with the path and original JSON text of each changed value."""
    schema = f"response_id bigint, pos int, batch_date date, feed string, reason string, repairs {_REPAIRS_TYPE}"
    return KeyedTable(spark, path, schema, _RECORD_KEYS)


def try_repairs(
    rejects: DataFrame,
    feed_format: FeedFormat,
    protected_fields: Collection[str] = KEY_FIELDS,
) -> DataFrame:
    """Add the repaired ``record``, its ``repairs``, and a ``released`` flag set if it now passes load validation.

    No Spark built-in edits arbitrarily nested JSON, so a Python UDF is used, but only on type-mismatched records.
    """
    schema = parse_schema(feed_format.schema)
    repair_type = pa.struct([("path", pa.string()), ("original", pa.string())])
    result_type = pa.struct(
        [("record", pa.string()), ("repairs", pa.list_(repair_type))]
    )

    @arrow_udf(f"struct<record string, repairs {_REPAIRS_TYPE}>")
    def repair_udf(texts: pa.Array) -> pa.Array:
        results = [
            repair_record(text, schema, protected_fields) if text else (None, None)
            for text in texts.to_pylist()
        ]
        return pa.array(results, result_type)

    mistyped_json = when(col("reason") == envelopes.WRONG_TYPE, col("raw_text"))
    repaired = (
        rejects.withColumn("attempt", repair_udf(mistyped_json))
        .select("*", "attempt.*")
        .drop("attempt")
    )
    parsed = repaired.withColumn(
        "typed",
        evaluate_once(
            envelopes.parse_with_schema(
                "record", feed_format.schema, feed_format.non_finite
            )
        ),
    )
    return parsed.withColumn(
        "released", col("record").isNotNull() & ~envelopes.is_mistyped("typed")
    ).drop("typed")


def release_repaired(
    quarantine: Zone,
    accepted: Zone,
    log: KeyedTable,
    feed_format: FeedFormat = PAGED_LISTINGS,
) -> None:
    """Move repairable records from ``quarantine`` to ``accepted``, leaving other rejects unchanged.

    Each record is logged, appended if not already present, and only then removed from quarantine. This order lets
    the next run complete a run that was interrupted at any point.
    """
    with spooled(
        try_repairs(quarantine.read(), feed_format), large_values=True
    ) as attempts:
        released = attempts.where("released")
        if dates := [
            row.batch_date for row in released.select("batch_date").distinct().collect()
        ]:
            log.merge(released)
            accepted.append(
                released.join(
                    accepted.read(dates).select(*_RECORD_KEYS),
                    _RECORD_KEYS,
                    "left_anti",
                )
            )
            batches = released.select(*BATCH_KEYS).distinct()
            quarantine.write(
                attempts.where("NOT released").join(
                    batches, list(BATCH_KEYS), "left_semi"
                ),
                batches=batches,
            )


def replay_report(quarantine: Zone, accepted: Zone, log: KeyedTable) -> DataFrame:
    """Return one row per released or quarantined record or page, with its accepted values and page record count."""
    records = accepted.read()
    report_schema = "property_id string, price bigint, beds bigint, baths bigint"
    released = (
        log.read()
        .join(records.select(*_RECORD_KEYS, "record"), _RECORD_KEYS)
        .select(
            *_RECORD_KEYS,
            "reason",
            lit(True).alias("released"),
            join_sorted_distinct(col("repairs.path")).alias("repaired"),
            inline(array(json_fields("record", report_schema))),
        )
    )
    quarantined = quarantine.read().select(
        *_RECORD_KEYS, "reason", lit(False).alias("released")
    )
    record_counts = records.groupBy("response_id").agg(count("*").alias("page_records"))
    rejects = released.unionByName(quarantined, allowMissingColumns=True)
    return lookup(rejects, record_counts, ["response_id"]).fillna({"page_records": 0})


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the logged records that don't match the schema, then repair and release them where possible."""
    root = work_folder(spark, "replay")
    accepted = record_zone(spark, f"{root}/accepted")
    quarantine = quarantine_zone(spark, f"{root}/quarantine")
    log = repair_log(spark, f"{root}/repairs")
    separate_malformed(read_pages(spark, data_dir), accepted, quarantine)
    release_repaired(quarantine, accepted, log)
    return replay_report(quarantine, accepted, log)
