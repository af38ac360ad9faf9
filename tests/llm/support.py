"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from homestage.llm.corpus import SCHEMAS
from tests.support.frames import frame, collect_dicts

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "size",
    "spans",
    "old",
    "new",
    "base",
    "start",
    "score",
    "kept",
    "x",
    "bucket",
    "position",
    "a.b",
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "né à 日本語 \U0001f600\x00 \x1c\x85",
    "ab " * 3000,
    "z" * 20_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka to mi ré su lo an el ve or ni da",
) -> str:
    """Generate synthetic sentences with ``num_words`` words in total."""
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    for i in range(0, num_words, 9):
        words[i], words[i - 1] = words[i].capitalize(), words[i - 1] + "."
    return " ".join(words)


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def generate_repetitive_texts(seed: int, count: int = 120) -> list[str | None]:
    """Generate texts from a few shared passages, often truncated or edited, and mix in edge cases."""
    rng = random.Random(seed)
    passages = [prose(rng, length) for length in (8, 19, 20, 21, 45, 90, 400)]

    def sample_passage() -> str:
        text = rng.choice(passages)
        return rng.choice(
            [text, text[rng.randrange(40) :], edited(rng, text, 1), prose(rng, 12)]
        )

    texts = [
        rng.choice(" \n\t").join(sample_passage() for _ in range(rng.randint(1, 4)))
        for _ in range(count)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[passages[4]] * (count // 2),
        "echo " * 21,
        "tick tock " * 40,
    ]
    rng.shuffle(texts)
    return texts


def make_corpus(spark: SparkSession, rows: Iterable[str | dict | None]) -> DataFrame:
    """Build a documents DataFrame from texts or field dicts, with IDs from 0 and the extra ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    row_dicts = (row if isinstance(row, dict) else {"text": row} for row in rows)
    records = [
        {"doc_id": i, **dict.fromkeys(CONFLICTING_COLUMNS, "mine"), **row}
        for i, row in enumerate(row_dicts)
    ]
    return frame(spark, schema, records)


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_dicts(df)}
