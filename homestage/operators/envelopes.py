"""Extract, validate and replace the records in API response pages.

A page is a row of ``response_id``, ``batch_date``, ``feed`` and ``body``. The body is the raw response text.
A well-formed body is either a JSON envelope with an array of records under a data key, or a top-level array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from homestage.functions.columns import (
    ColumnOrName,
    as_column,
    bind,
    evaluate_once,
    quoted,
)
from homestage.functions.json_text import (
    MISMATCH_FIELD,
    STRICT_JSON,
    is_json,
    json_array,
    json_elements,
    json_field,
    starts_with_bracket,
    with_array_emptied,
    with_member,
)

WHOLE_PAGE_POSITION = -1

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
BAD_DATE = "bad_date"
WRONG_TYPE = "wrong_type"


def is_object(element: ColumnOrName) -> Column:
    return as_column(element).startswith("{")


def page_elements(body: ColumnOrName, data_key: str | None) -> Column:
    """Return a page's elements as JSON strings: empty if the array is missing, null if the body is invalid JSON."""
    return coalesce(
        json_elements(body, data_key),
        when(is_json(body), F.array().cast("array<string>")),
    )


def metadata_count(body: ColumnOrName, name: str) -> Column:
    """Extract ``meta.<name>`` from an envelope; null if it is missing or not an integer."""
    return json_field(body, "meta", f"struct<{quoted(name)}: bigint>")[name]


def explode_records(pages: DataFrame, data_key: str | None = None) -> DataFrame:
    """Explode pages into one row per array element, replacing ``body`` with ``pos`` and the raw JSON ``record``."""
    return pages.select(
        "*", posexplode(json_elements("body", data_key)).alias("pos", "record")
    ).drop("body")


def explode_objects(pages: DataFrame, data_key: str | None = None) -> DataFrame:
    """Like ``explode_records``, but keep only JSON objects. Original array positions are preserved."""
    return explode_records(pages, data_key).where(is_object("record"))


def explode_and_validate(pages: DataFrame, data_key: str | None = None) -> DataFrame:
    """Like ``explode_records``, but keep invalid input and add a rejection ``reason``, null for valid rows.

    A body that isn't valid JSON becomes one row at position -1, with the body as its ``record``.
    """
    elements = transform(
        page_elements("body", data_key),
        lambda element, pos: struct(pos.alias("pos"), element.alias("record")),
    )
    whole_page = F.array(
        struct(lit(WHOLE_PAGE_POSITION).alias("pos"), col("body").alias("record"))
    )
    reason = when(col("pos") == WHOLE_PAGE_POSITION, NOT_JSON).when(
        ~is_object("record"), NOT_OBJECT
    )
    return (
        pages.select("*", inline(coalesce(elements, whole_page)))
        .drop("body")
        .withColumn("reason", reason)
    )


def parse_with_schema(
    record: ColumnOrName, schema: str, allow_non_finite: bool = False
) -> Column:
    """Parse a JSON object into a struct using ``schema``. Use ``is_mistyped`` to detect type mismatches.

    Undeclared fields are ignored and string fields accept any value. ``allow_non_finite`` accepts "NaN" and
    "Infinity" as numbers, matching how Spark serializes them.
    """
    options = {
        **STRICT_JSON,
        "allowNonNumericNumbers": str(allow_non_finite).lower(),
        "columnNameOfCorruptRecord": MISMATCH_FIELD,
    }
    return from_json(record, f"{schema}, {MISMATCH_FIELD} string", options)


def is_mistyped(typed: ColumnOrName) -> Column:
    """Check whether ``parse_with_schema`` found a type mismatch at any nesting level."""
    return as_column(typed)[MISMATCH_FIELD].isNotNull()


def parse_typed(
    validated: DataFrame, schema: str, allow_non_finite: bool = False
) -> DataFrame:
    """Parse validated records into the ``typed`` struct column using ``schema``.

    Records are parsed independently, so a type mismatch sets ``reason`` only on the affected record.
    """
    valid_json = when(col("reason").isNull(), col("record"))
    df = validated.select(
        "*",
        evaluate_once(parse_with_schema(valid_json, schema, allow_non_finite)).alias(
            "typed"
        ),
    )
    return df.withColumn(
        "reason", coalesce("reason", when(is_mistyped("typed"), WRONG_TYPE))
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_typed``, with their fields expanded into columns."""
    valid_records = parsed.where(col("reason").isNull()).drop("record", "reason")
    return valid_records.select("*", "typed.*").drop("typed", MISMATCH_FIELD)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that have a rejection ``reason``, projected to the quarantine schema."""
    return validated.where(col("reason").isNotNull()).select(
        "response_id",
        "pos",
        "batch_date",
        "feed",
        "reason",
        col("record").alias("raw_text"),
    )


def replace_records(
    body: ColumnOrName, records: ColumnOrName, data_key: str | None = None
) -> Column:
    """Replace the body's records with ``records``, preserving metadata. A top-level array stays unwrapped."""
    array = json_array(records)
    if data_key is None:
        return array
    wrapped = bind(
        with_array_emptied(body, data_key),
        lambda envelope: with_member(envelope, data_key, array),
    )
    return when(starts_with_bracket(body, "["), array).otherwise(wrapped)
