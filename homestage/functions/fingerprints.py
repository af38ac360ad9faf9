"""JSON canonicalization and content hashing for detecting duplicate records across deliveries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    ltrim,
    map_filter,
    octet_length,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rtrim,
    sha2,
    split,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    unhex,
    when,
    xxhash64,
)

from homestage.functions.columns import ColumnOrName, as_column, bind, struct_of
from homestage.functions.json_text import (
    UNICODE_ESCAPE_PLACEHOLDER,
    NUMBER_CLOSE,
    NUMBER_OPEN,
    STRING_TOKEN,
    shield_surrogates,
    unshield,
    without_members,
)

# A variant stores a number losslessly if it has at most this many digits and no exponent.
_EXACT_DIGITS = 38
_UNUSUAL_NUMBER = rf"\d(?:[eE][-+]?\d++\s*+[,\]}}]|[\d.]{{{_EXACT_DIGITS}}})"
_NUMBER_PARTS = r"\A(-?)(\d++)\.?(\d*+)[eE]?([-+]?\d*+)\z"
_TOKEN = rf'{STRING_TOKEN}|-?\d[-+.\deE]*+|[^-"\d]++'

_ABOVE_SURROGATES = r"[\x{E000}-\x{FFFF}]"
_SUPPLEMENTARY = r"([\x{10000}-\x{10FFFF}])"
_MAX_CODE_UNIT = "\uffff"


def _normalize_number(number: Column) -> Column:
    """Format a number in plain decimal notation, or in escaped scientific notation if it needs too many digits."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS, group) for group in range(1, 5)
    )
    trimmed = rtrim(concat(integer_part, fraction), lit("0"))
    exponent = when(exponent == "", 0).otherwise(exponent.try_cast("decimal(30, 0)"))
    parts = struct(
        sign.alias("sign"),
        ltrim(trimmed, lit("0")).alias("digits"),
        (exponent + (length(integer_part) - length(trimmed))).alias("exponent"),
    )

    def format_number(parsed: Column) -> Column:
        num_digits = length(parsed.digits)
        shift = parsed.exponent.cast("int")
        padded = concat(
            repeat(lit("0"), 1 - shift - num_digits),
            parsed.digits,
            repeat(lit("0"), shift),
        )
        plain = when(
            shift < 0, overlay(padded, lit("."), length(padded) + shift + 1, 0)
        ).otherwise(padded)
        scientific = concat(
            parsed.sign, parsed.digits, lit("e"), parsed.exponent.cast("string")
        )
        fits_precision = (num_digits <= _EXACT_DIGITS) & parsed.exponent.between(
            -_EXACT_DIGITS, _EXACT_DIGITS - num_digits
        )
        return (
            when(num_digits == 0, "0")
            .when(fits_precision, concat(parsed.sign, plain))
            .otherwise(
                concat(
                    lit(NUMBER_OPEN), coalesce(scientific, number), lit(NUMBER_CLOSE)
                )
            )
        )

    return when(number.rlike(_NUMBER_PARTS), bind(parts, format_number)).otherwise(
        number
    )


def _lower_case_escapes(text: Column) -> Column:
    def lowercase_hex(segment: Column, index: Column) -> Column:
        return when(
            index > 0, overlay(segment, lower(left(segment, lit(4))), 1)
        ).otherwise(segment)

    normalized = array_join(
        transform(split(text, UNICODE_ESCAPE_PLACEHOLDER), lowercase_hex),
        UNICODE_ESCAPE_PLACEHOLDER,
    )
    return when(text.contains(UNICODE_ESCAPE_PLACEHOLDER), normalized).otherwise(text)


def _escape_for_variant(text: Column) -> Column:
    """Escape JSON text so that it round-trips losslessly through a variant. ``unshield`` reverses the escaping."""
    rewritten = array_join(
        transform(regexp_extract_all(text, lit(_TOKEN), 0), _normalize_number), ""
    )
    normalized = when(text.rlike(_UNUSUAL_NUMBER), rewritten).otherwise(text)
    return bind(bind(normalized, shield_surrogates), _lower_case_escapes)


def _with_sorted_keys(text: Column) -> Column:
    return to_json(try_parse_json(text))


def _sort_keys_by_code_point(text: Column) -> Column:
    """Re-sort keys where Spark's UTF-16 order can differ from code point order.

    UTF-16 sorts emoji and other supplementary characters before the range U+E000 to U+FFFF. During the
    sort they are temporarily prefixed with U+FFFF, and a literal U+FFFF is escaped with a digit suffix.
    """
    escaped = replace(text, lit(_MAX_CODE_UNIT), lit(f"{_MAX_CODE_UNIT}0"))
    sorted_json = _with_sorted_keys(
        regexp_replace(escaped, _SUPPLEMENTARY, f"{_MAX_CODE_UNIT}$1")
    )
    unescaped = regexp_replace(
        sorted_json, f"{_MAX_CODE_UNIT}{_SUPPLEMENTARY}|({_MAX_CODE_UNIT})0", "$1$2"
    )
    order_may_differ = (octet_length(text) > length(text)) & text.rlike(
        _ABOVE_SURROGATES
    )
    return when(order_may_differ, unescaped).otherwise(text)


def canonical_json(text: ColumnOrName) -> Column:
    """Return the canonical form of a JSON object or array, with keys sorted recursively and no whitespace.

    Preserves array order, explicit nulls, exact numbers and string contents. Returns null on duplicate object keys.
    """
    return bind(
        bind(
            _with_sorted_keys(_escape_for_variant(as_column(text))),
            _sort_keys_by_code_point,
        ),
        unshield,
    )


def comparable_json(text: ColumnOrName) -> Column:
    """Return canonical JSON, falling back to the original text if it can't be canonicalized."""
    return coalesce(canonical_json(text), as_column(text))


def comparable_json_without_keys(
    text: ColumnOrName, excluded_keys: Sequence[str]
) -> Column:
    """Return text that matches if and only if the JSON objects are equal, ignoring the given top-level keys."""
    members = try_parse_json(_escape_for_variant(as_column(text))).try_cast(
        "map<string, variant>"
    )
    filtered_json = to_json(
        to_variant_object(map_filter(members, lambda key, _: ~key.isin(*excluded_keys)))
    )
    return coalesce(
        bind(filtered_json, unshield),
        comparable_json(without_members(text, excluded_keys)),
    )


def fingerprint(canonical_text: ColumnOrName) -> Column:
    """Return a 64-bit hash of canonical text that is stable across runs and machines."""
    return xxhash64(canonical_text)


def digest(text: ColumnOrName) -> Column:
    """Return a SHA-256 hash. Use this as the grouping key, as 64-bit fingerprints collide at billions of records."""
    return unhex(sha2(text, 256))


def row_json(column_names: Iterable[str]) -> Column:
    """Serialize typed columns to JSON that matches if and only if all values, including nested ones, are equal."""
    return bind(
        to_json(
            struct_of(column_names),
            {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
        ),
        lambda text: when(
            text.contains(":-0.0"), regexp_replace(text, r'(?<=\w":)-(?=0\.0[,}])', "")
        ).otherwise(text),
    )
