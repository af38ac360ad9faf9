"""Parse and build JSON text without knowing its schema.

Values are kept as JSON text rather than VARIANT: a single duplicate key makes VARIANT parsing fail for the
whole document, and VARIANT does not distinguish ``2.0`` from an integer.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    forall,
    from_json,
    json_object_keys,
    left,
    length,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)

from homestage.functions.columns import ColumnOrName, all_of, as_column, bind, quoted

# Spark's JSON reader accepts single quotes and NaN by default.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MISMATCH_FIELD = "_mismatch"

STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'
_KEY_OR_STRING_VALUE = rf'({STRING_TOKEN}\s*:)|(")(?:[^"\\]++|\\.)*+(")'
# Substrings indicating that a string value may start with a literal or escaped opening bracket.
_STRUCTURE_LOOKALIKES = ('"{', '"[', "\\u007", "\\u005")

# Marks text inserted by this module. Randomized per process so that input cannot collide with it.
ESCAPE_PLACEHOLDER = f"m{uuid.uuid4().hex}"
NUMBER_OPEN = f'["{ESCAPE_PLACEHOLDER}'
NUMBER_CLOSE = f'{ESCAPE_PLACEHOLDER}"]'
# Sorts just before the surrogate range, preserving the sort order of the escape it replaces.
UNICODE_ESCAPE_PLACEHOLDER = f"\ud7ff{ESCAPE_PLACEHOLDER}u"

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+(?![-+.\deE])"
# Matches the start of a number that may not round-trip through a double.
_LONG_NUMBER = r"-?(?:[\d.]{17}|[\d.]++[eE])"
_NEXT_LONG_NUMBER = (
    rf'\G((?:{STRING_TOKEN}|[^-"\d]++|(?!{_LONG_NUMBER})[-\d.]++)*+)({_NUMBER})'
)
_SURROGATE = r"[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_NEXT_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|\\(?!u{_SURROGATE}).)*+)\\u({_SURROGATE})"
)


def shield_surrogates(text: Column) -> Column:
    """Replace lone surrogate escapes, which Spark strings cannot represent, with placeholders."""
    escaped = regexp_replace(
        text, _NEXT_LONE_SURROGATE, f"$1{UNICODE_ESCAPE_PLACEHOLDER}$2"
    )
    return when(text.contains("\\ud") | text.contains("\\uD"), escaped).otherwise(text)


def _escape_for_parser(text: Column) -> Column:
    """Escape values that Spark's JSON reader would alter. A long number becomes a tagged string in an array."""
    escaped = regexp_replace(
        text, _NEXT_LONG_NUMBER, f"$1{NUMBER_OPEN}$2{NUMBER_CLOSE}"
    )
    return bind(
        when(text.rlike(rf"[:,\[]\s*+{_LONG_NUMBER}"), escaped).otherwise(text),
        shield_surrogates,
    )


def unshield(text: Column) -> Column:
    """Restore the original numbers and Unicode escapes from their placeholders in compact JSON."""
    numbers_restored = replace(replace(text, lit(NUMBER_OPEN)), lit(NUMBER_CLOSE))
    return when(
        text.contains(ESCAPE_PLACEHOLDER),
        replace(numbers_restored, lit(UNICODE_ESCAPE_PLACEHOLDER), lit("\\u")),
    ).otherwise(text)


def _parse_strict(text: Column, schema: str, sentinel: object) -> Column:
    """Parse ``text`` into the first element of an array; null unless it is exactly one value matching ``schema``.

    ``from_json`` ignores trailing content, so ``sentinel``, a value of that schema, is appended and must be parsed next.
    """
    sentinel_json = json.dumps(sentinel)
    parsed = from_json(
        concat(lit(f'{{"{ESCAPE_PLACEHOLDER}":['), text, lit(f",{sentinel_json}]}}")),
        f"{ESCAPE_PLACEHOLDER} array<{schema}>, {MISMATCH_FIELD} string",
        {**STRICT_JSON, "columnNameOfCorruptRecord": MISMATCH_FIELD},
    )
    expected_tail = from_json(lit(f"[{sentinel_json}]"), f"array<{schema}>")
    return bind(
        parsed,
        lambda p: when(
            p[MISMATCH_FIELD].isNull()
            & (F.slice(p[ESCAPE_PLACEHOLDER], 2, 2) == expected_tail),
            p[ESCAPE_PLACEHOLDER],
        ),
    )


def is_json(text: ColumnOrName) -> Column:
    """Return whether the text is exactly one valid JSON value. Never null."""
    return _parse_strict(as_column(text), "string", ESCAPE_PLACEHOLDER).isNotNull()


def starts_with_bracket(text: ColumnOrName, bracket: str) -> Column:
    """Return whether the first non-whitespace character is ``bracket``."""
    return as_column(text).rlike(rf"\A\s*\{bracket}")


def json_kind(value: ColumnOrName) -> Column:
    """Return 'object', 'array', 'string', 'boolean', 'null' or 'number' for valid JSON without leading whitespace."""
    value = as_column(value)
    return (
        when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.startswith('"'), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value == "null", "null")
        .when(value.isNotNull(), "number")
    )


def json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal."""
    return btrim(to_json(array(text)), lit("[]"))


def json_fields(text: ColumnOrName, schema: str) -> Column:
    """Parse the given top-level fields into a struct. A type mismatch nulls only the affected field."""
    return from_json(text, schema, STRICT_JSON)


def json_field(text: ColumnOrName, name: str, data_type: str = "string") -> Column:
    """Extract one top-level field of a JSON object, or null. The string type accepts any JSON value."""
    return json_fields(text, f"{quoted(name)} {data_type}")[name]


def _has_no_lookalikes(text: Column) -> Column:
    return all_of(~text.contains(lookalike) for lookalike in _STRUCTURE_LOOKALIKES)


def _restore_json(
    values: Column,
    text: Column,
    parse: Callable[[Column], Column],
    is_unambiguous: Column,
) -> Column:
    """Convert ``values``, which ``parse`` extracted from ``text`` as plain strings, back to JSON text.

    Parsing strips the quotes from string values. That is harmless if all values start with a bracket and
    ``is_unambiguous`` confirms that none is a string. Otherwise the text is parsed again with its strings
    emptied: the values that come back empty were strings.
    """
    all_containers = (
        forall(values, lambda value: value.startswith("{") | value.startswith("["))
        & is_unambiguous
    )
    requoted = zip_with(
        values,
        parse(regexp_replace(text, _KEY_OR_STRING_VALUE, "$1$2$3")),
        lambda value, emptied: when(emptied == "", json_string(value)).otherwise(
            coalesce(value, lit("null"))
        ),
    )
    return when(values.isNull() | all_containers, values).otherwise(requoted)


def json_elements(text: ColumnOrName, key: str | None = None) -> Column:
    """Extract the elements of a top-level array, or of the array under an object's ``key``, as JSON text.

    Values are preserved exactly. Returns null if the text isn't valid JSON or contains no such array.
    """

    def extract_elements(text: Column) -> Column:
        def parse_array(
            document: Column,
            element_type: str = "string",
            sentinel: object = ESCAPE_PLACEHOLDER,
        ) -> Column:
            array_type = f"array<{element_type}>"
            elements = when(
                starts_with_bracket(text, "["),
                _parse_strict(document, array_type, [sentinel])[0],
            )
            if key is None:
                return elements
            envelope = _parse_strict(
                document, f"struct<{quoted(key)}: {array_type}>", {key: [sentinel]}
            )
            return elements.otherwise(envelope[0][key])

        # Parsing into empty structs copies no data, and succeeds only if no element is a string.
        is_unambiguous = (
            _has_no_lookalikes(text) | parse_array(text, "struct<>", None).isNotNull()
        )
        return transform(
            bind(
                parse_array(text),
                lambda elements: _restore_json(
                    elements, text, parse_array, is_unambiguous
                ),
            ),
            unshield,
        )

    return bind(_escape_for_parser(as_column(text)), extract_elements)


def _members_except(text: Column, keys: Sequence[str]) -> Column:
    """Return the members of a JSON object as ``"name":value`` strings, excluding the given ``keys``."""

    def parse_object(document: Column) -> Column:
        return from_json(document, "map<string, string>", STRICT_JSON)

    def serialize_members(text: Column, members: Column) -> Column:
        values = _restore_json(
            map_values(members),
            text,
            lambda document: map_values(parse_object(document)),
            _has_no_lookalikes(text),
        )
        return zip_with(
            map_keys(members),
            values,
            lambda name, value: when(
                ~name.isin(*keys), concat(json_string(name), lit(":"), value)
            ),
        )

    serialized = bind(
        _escape_for_parser(text),
        lambda escaped: bind(
            parse_object(escaped), lambda members: serialize_members(escaped, members)
        ),
    )
    return transform(array_compact(serialized), unshield)


def _build_object(*members: Column) -> Column:
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def without_members(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Remove the given top-level keys from the JSON object ``text``."""
    return _build_object(_members_except(as_column(text), keys))


def with_member(text: ColumnOrName, key: str, value: Column) -> Column:
    """Set ``key`` in the JSON object ``text`` to the JSON-encoded ``value``."""
    member = concat(lit(f"{json.dumps(key)}:"), value)
    return _build_object(_members_except(as_column(text), [key]), member)


def with_array_emptied(text: ColumnOrName, key: str) -> Column:
    """Empty the array under ``key`` in a valid JSON object, if it is the only array and the last member.

    Other objects are returned unchanged. This scans the text once and avoids copying the array downstream.
    """
    text = as_column(text)
    prefix = substring_index(text, "[", 1)
    emptied = concat(prefix, lit("[]}"))
    has_trailing_array = text.endswith("]}") & prefix.rlike(
        rf"[{{,]\s*+{re.escape(json.dumps(key))}\s*+:\s*+\z"
    )
    return when(
        has_trailing_array & (json_object_keys(emptied) == json_object_keys(text)),
        emptied,
    ).otherwise(text)


def with_added_member(element: Column, key: str, value: Column) -> Column:
    """Like ``with_member`` for an object from ``json_elements``, with a fast path that appends an absent key."""
    key_json = json.dumps(key, ensure_ascii=False)
    appended = concat(
        left(element, length(element) - 1), lit(f",{key_json}:"), value, lit("}")
    )
    may_have_key = element.contains(f"{key_json}:") | (element == "{}")
    return when(may_have_key, with_member(element, key, value)).otherwise(appended)


def json_shape(text: ColumnOrName) -> Column:
    """Empty all string values and zero all numbers in valid JSON, so that records can be grouped by structure."""
    emptied = regexp_replace(text, _KEY_OR_STRING_VALUE, "$1$2$3")
    return regexp_replace(
        emptied, rf'\G(?<before>(?:{STRING_TOKEN}|[^-"\d]++)*+){_NUMBER}', "${before}0"
    )


def json_array(elements: ColumnOrName) -> Column:
    """Build a JSON array from elements that are already JSON-encoded."""
    return concat(lit("["), array_join(elements, ","), lit("]"))
