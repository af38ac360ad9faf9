"""Parse date and timestamp strings from the feeds, independently of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    lpad,
    regexp_extract,
    to_json,
)

from homestage.functions.columns import ColumnOrName, as_column

# The ISO 8601 subset used by the feeds. Spark's cast is more lenient: it accepts '2024' or a time without a date.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))"
_LOCAL_TIMESTAMP = rf"\A *({_DATE}(?:[T ]{_TIME}(?={_OFFSET}? *\z)|(?= *\z)))"
_EXPLICIT_OFFSET = r"([+-]\d\d:\d\d) *\z"

SECONDS_PER_DAY = 86_400


def wall_time(text: ColumnOrName) -> Column:
    """Parse a ``timestamp_ntz``, ignoring any offset. Date-only values map to midnight and invalid ones to null."""
    return regexp_extract(text, _LOCAL_TIMESTAMP, 1).try_cast("timestamp_ntz")


def utc_time(text: ColumnOrName) -> Column:
    """Parse a timestamp and convert it to UTC. Values without an offset are assumed to be UTC."""
    offset = lpad(regexp_extract(text, _EXPLICIT_OFFSET, 1), len("+00:00"), "+00:00")
    return wall_time(text) - offset.try_cast("interval hour to minute")


def parse_time_with_pattern(text: ColumnOrName, pattern: str) -> Column:
    """The wall-clock time of text that follows a Spark datetime pattern such as ``M/d/yyyy H:mm``, else null."""
    # The JSON reader is Spark's only way to apply a pattern without raising errors or converting time zones.
    wrapped = to_json(array(text))
    return get(
        from_json(wrapped, "array<timestamp_ntz>", {"timestampNTZFormat": pattern}), 0
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict yyyy-mm-dd format; null if invalid."""
    return regexp_extract(text, rf"\A({_DATE})\z", 1).try_cast("date")


def time_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would interpret the value in the system time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds between two ``timestamp_ntz`` values."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")


def descending_time_key(timestamp: ColumnOrName) -> Column:
    """Return an ascending sort key that orders timestamps newest first, with nulls last."""
    age = time_literal(datetime.max) - as_column(timestamp)
    return coalesce(age, expr("INTERVAL '9999999' DAY"))
