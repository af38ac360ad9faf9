"""Normalize names and addresses to a canonical form for matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    length,
    lit,
    lower,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    split,
    str_to_map,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from homestage.functions.columns import ColumnOrName

# Maps accented Latin letters to ASCII via NFD. Stroked letters have no decomposition and are listed explicitly.
_BASE_LETTERS = {
    **{
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, [*range(0xE0, 0x250), *range(0x1E00, 0x1F00)])
        if letter.islower() and unicodedata.normalize("NFD", letter)[0].isascii()
    },
    "đ": "d",
    "ł": "l",
    "ø": "o",
}

# Postal abbreviations of directions and street types.
STREET_ABBREVIATIONS = {
    "north": "n",
    "northeast": "ne",
    "east": "e",
    "southeast": "se",
    "south": "s",
    "southwest": "sw",
    "west": "w",
    "northwest": "nw",
    "alley": "aly",
    "avenue": "ave",
    "boulevard": "blvd",
    "circle": "cir",
    "court": "ct",
    "crescent": "cres",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "parkway": "pkwy",
    "place": "pl",
    "plaza": "plz",
    "road": "rd",
    "square": "sq",
    "street": "st",
    "terrace": "ter",
    "trail": "trl",
}


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase text, strip accents and punctuation, and collapse whitespace; null if the result is empty."""
    unaccented = translate(
        lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    cleaned = regexp_replace(
        regexp_replace(unaccented, r"[\p{M}'’]", ""), r"[^\p{L}\p{N}]+", " "
    )
    return nullif(trim(cleaned), lit(""))


def address_words(text: ColumnOrName) -> Column:
    """Normalize an address: drop the ZIP+4 extension, then apply ``normalize_text`` and postal abbreviations."""
    abbreviations = str_to_map(
        lit(",".join(map(":".join, STREET_ABBREVIATIONS.items())))
    )
    words = split(
        normalize_text(regexp_replace(text, r"(?<=\b\d{5})-\d{4}\s*$", "")), " "
    )
    return array_join(
        transform(words, lambda word: coalesce(abbreviations[word], word)), " "
    )


def typo_variants(text: Column) -> Column:
    """Return the text and its single-letter deletion variants. Strings one typo apart share a variant.

    Numbers and words under five letters are left intact, so '12 n 5th st' never matches '12 s 6th st'.
    """
    masked = regexp_replace(text, r"\b\p{L}(?=\p{L}{4})|\G(?!\A)\p{L}", "*")
    positions = sequence(lit(1), length(text))
    deletions = zip_with(
        split(masked, ""),
        positions,
        lambda char, pos: when(char == "*", overlay(text, lit(""), pos, lit(1))),
    )
    return array_distinct(array_compact(array_append(deletions, text)))
