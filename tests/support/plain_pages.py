"""Row-by-row Python reference implementation of the page parsing rules, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.frames import read_table_rows

INVALID_JSON = object()

_TIMESTAMP_PATTERN = re.compile(
    r"(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](\d\d:[0-5]\d))?)?",
    flags=re.ASCII,
)
_JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


class JsonObject(dict):
    """A parsed JSON object that retains all key-value pairs in ``members``, including duplicate keys."""

    def __init__(self, members):
        super().__init__(members)
        self.members = members


def parse(text: str | None):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text or "",
            object_pairs_hook=JsonObject,
            parse_constant=reject_constant,
            parse_float=Decimal,
        )
    except ValueError:
        return INVALID_JSON


def kind(value) -> str:
    return next(
        (
            name
            for python_type, name in _JSON_TYPE_NAMES.items()
            if isinstance(value, python_type)
        ),
        "number",
    )


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False, default=float)


def get_at_path(value, *path):
    """Return the nested value at a path of keys and indices, or None if the path does not exist."""
    for key in path:
        try:
            value = value[key]
        except (KeyError, IndexError, TypeError):
            return None
    return value


def repeats_a_key(value) -> bool:
    if isinstance(value, dict):
        return len(value.members) > len(value) or any(
            map(repeats_a_key, value.values())
        )
    return isinstance(value, list) and any(map(repeats_a_key, value))


def identity(value):
    """Return a hashable canonical form that compares equal if and only if the JSON values are equal."""
    if isinstance(value, dict):
        return frozenset((key, identity(member)) for key, member in value.items())
    if isinstance(value, list):
        return tuple(map(identity, value))
    return kind(value), Fraction(str(value)) if kind(value) == "number" else value


def wall_time(text) -> datetime | None:
    match = isinstance(text, str) and _TIMESTAMP_PATTERN.fullmatch(text.strip(" "))
    if not match or (match[3] or "") > "18:00" or (match[2] or "") >= "24":
        return None
    try:
        return datetime.fromisoformat(f"{match[1]}T{match[2] or '00:00:00'}")
    except ValueError:
        return None


def fits(value, data_type: pa.DataType) -> bool:
    if value is None or pa.types.is_string(data_type):
        return True
    if pa.types.is_struct(data_type):
        return isinstance(value, dict) and all(
            fits(value.get(field.name), field.type) for field in data_type
        )
    if pa.types.is_list(data_type):
        return isinstance(value, list) and all(
            fits(element, data_type.value_type) for element in value
        )
    if pa.types.is_integer(data_type):
        return type(value) is int and -(2**63) <= value < 2**63
    return kind(value) == ("boolean" if pa.types.is_boolean(data_type) else "number")


@cache
def listing_type(data_dir: str) -> pa.StructType:
    """Return the record schema: the listings columns after the four ingestion metadata columns, plus a fingerprint."""
    return pa.struct(
        [
            *list(pq.read_schema(f"{data_dir}/listings.parquet"))[4:],
            ("fingerprint", pa.int64()),
        ]
    )


@dataclass(frozen=True)
class Page:
    response_id: int
    batch_date: date
    feed: str
    body: str | None
    value: object
    cutoff: datetime | None

    @property
    def elements(self) -> list | None:
        array = (
            self.value.get("properties") if isinstance(self.value, dict) else self.value
        )
        return array if isinstance(array, list) else None

    @property
    def batch(self) -> dict:
        return {"batch_date": self.batch_date, "feed": self.feed}

    def after(self, cutoff: datetime | None) -> list[dict]:
        """Return records whose ``last_update`` is parseable and later than the cutoff, if one is given."""
        timestamped = [
            (e, wall_time(e.get("last_update")))
            for e in self.elements or ()
            if isinstance(e, dict)
        ]
        return [
            record
            for record, updated_at in timestamped
            if updated_at and (cutoff is None or updated_at > cutoff)
        ]


@cache
def pages(data_dir: str) -> list[Page]:
    """Return successful responses as pages, deduplicated and sorted by response ID."""
    runs = [
        run
        for run in read_table_rows(data_dir, "load_runs")
        if run["outcome"] == "success"
    ]
    responses = {
        row["response_id"]: row
        for row in read_table_rows(data_dir, "feed_responses")
        if row["status"] == 200
    }

    def build_page(row: dict) -> Page:
        cutoff = max(
            (
                run["started_at"]
                for run in runs
                if run["batch_date"] < row["batch_date"]
            ),
            default=None,
        )
        return Page(
            row["response_id"],
            row["batch_date"],
            row["feed"],
            row["body"],
            parse(row["body"]),
            cutoff,
        )

    return [build_page(responses[response_id]) for response_id in sorted(responses)]


def elements(data_dir: str) -> Iterator[tuple[Page, int, object]]:
    return (
        (page, pos, element)
        for page in pages(data_dir)
        for pos, element in enumerate(page.elements or ())
    )


def records(data_dir: str) -> list[tuple[Page, int, dict]]:
    return [
        (page, pos, element)
        for page, pos, element in elements(data_dir)
        if isinstance(element, dict)
    ]
