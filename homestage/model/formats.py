"""Per-feed configuration for parsing and deduplicating records."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, struct, to_json, when
from pyspark.sql.types import BooleanType, NumericType, StringType

from homestage.functions.columns import ColumnOrName, bind, quoted
from homestage.functions.json_text import json_field, json_fields, json_kind
from homestage.functions.times import parse_time_with_pattern, utc_time, wall_time
from homestage.model.listing import DATA_KEY, DATE_FIELD, LISTING_SCHEMA
from homestage.operators.normalize import parse_schema


@dataclass(frozen=True)
class AddedColumn:
    """A column for a field outside the declared schema. ``path`` is a dot-separated key path, matched exactly."""

    name: str
    path: str
    data_type: str

    def value(self, record: ColumnOrName) -> Column:
        """Extract and cast the field. A JSON type mismatch or failed cast yields null instead of an error."""
        json_types = {
            StringType: "string",
            BooleanType: "boolean",
            NumericType: "number",
        }
        target_type = parse_schema(f"value {self.data_type}")[0].dataType
        if not isinstance(target_type, tuple(json_types)):
            raise ValueError(
                f"{self.name} must be a text, boolean or number, not {self.data_type}"
            )
        keys, schema = self.path.split("."), "variant"
        for key in reversed(keys):
            schema = f"struct<{quoted(key)}: {schema}>"
        json_type = next(
            name
            for spark_type, name in json_types.items()
            if isinstance(target_type, spark_type)
        )
        return bind(
            reduce(getitem, keys, json_fields(record, schema)),
            lambda field: when(
                json_kind(to_json(field)) == json_type,
                field.cast("string").try_cast(target_type),
            ),
        )


@dataclass(frozen=True)
class FeedFormat:
    """Ingestion settings for a feed.

    Attributes:
        schema: The record schema, as a DDL string.
        date_field: The field holding a record's last update time.
        data_key: The envelope's key for the array of records. A top-level array is always accepted.
        tie_breakers: Columns that break ties between equally recent records. The greatest value wins.
        convert_offsets: Whether to convert timestamps to UTC instead of keeping their wall-clock time.
        date_patterns: Spark datetime patterns to try, in order, on dates that aren't ISO 8601.
        non_finite: Whether to accept "NaN" and "Infinity" as numbers.
        added_columns: Additional fields to extract that aren't in the schema.
    """

    schema: str
    date_field: str
    data_key: str | None = None
    tie_breakers: tuple[str, ...] = ("response_id", "pos")
    convert_offsets: bool = False
    date_patterns: tuple[str, ...] = ()
    non_finite: bool = False
    added_columns: tuple[AddedColumn, ...] = ()

    def json_time(self, record: ColumnOrName) -> Column:
        """Extract the update time from a raw JSON record; null if missing or unparseable."""
        return self._read_time(json_field(record, self.date_field))

    def typed_time(self) -> Column:
        """Return the update time of a parsed record, whose date field may be a string or a timestamp."""
        field = col(quoted(self.date_field))
        if parse_schema(self.schema)[self.date_field].dataType == StringType():
            return self._read_time(field)
        return field.cast("timestamp_ntz")

    def precedence(self) -> Column:
        """Return the deduplication sort key: batch date, update time, then tie-breakers. The greatest wins."""
        return struct(
            "batch_date", self.typed_time().alias("update_time"), *self.tie_breakers
        )

    def _read_time(self, text: Column) -> Column:
        iso_time = utc_time(text) if self.convert_offsets else wall_time(text)
        return coalesce(
            iso_time,
            *(parse_time_with_pattern(text, pattern) for pattern in self.date_patterns),
        )


# Formats for listings in paginated API responses, and for listings assigned a record_id at ingestion.
PAGED_LISTINGS = FeedFormat(LISTING_SCHEMA, DATE_FIELD, DATA_KEY)
NUMBERED_LISTINGS = replace(
    PAGED_LISTINGS,
    schema=f"record_id bigint, market string, {LISTING_SCHEMA}",
    tie_breakers=("record_id",),
    non_finite=True,
)
