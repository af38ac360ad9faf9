"""Tests that benchmark passages are detected at any position, without false positives."""

import random

import numpy as np
import pyarrow as pa
import pytest

from homestage.llm import decontamination
from homestage.llm.corpus import SCHEMAS
from homestage.llm.decontamination import HammingIndex, MatchConfig, Passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    edited,
    prose,
)
from tests.support.frames import frame, read_table_rows, collect_sorted_tuples


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(1 << 64, size=300, dtype=np.uint64)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 4).view(
        np.uint64
    )
    queries = np.tile(fingerprints, 10) ^ noise
    expected = set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )
    assert (
        expected
        and set(zip(*HammingIndex(fingerprints, radius).near(queries))) == expected
    )


def test_sliding_fingerprint_matches_standalone_window():
    words = prose(random.Random(0), 9000).split()
    sliding = np.concatenate(
        [
            chunk
            for _, _, chunk in Passages(pa.array([" ".join(words)])).fingerprints([18])
        ]
    )
    assert len(sliding) == 9000 - 17
    for start in (0, 8180, 8192, 8982):
        [(_, _, standalone)] = Passages(
            pa.array([" ".join(words[start : start + 18])])
        ).fingerprints([18])
        assert standalone.tolist() == [sliding[start]]


@pytest.mark.parametrize("part_bytes", [500_000, 9000])
def test_detects_injected_benchmark_passages(spark, part_bytes):
    rng = random.Random(4)
    items = [prose(rng, length) for length in (3, 14, 15, 27, 700, *range(45, 85))]
    exact = [f"{prose(rng, 7)} “ {item}### {prose(rng, 30)}" for item in items]
    reformatted = [
        items[1].upper().replace(" ", ",\n"),
        f"{prose(rng, 20_000)} {items[2]}",
    ]
    fuzzy = [
        f"{prose(rng, 9)} {edited(rng, item, 1)} {prose(rng, 9)}" for item in items[5:]
    ]
    words = items[3].split()
    clean = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:14]),
        " ".join(words[14:]),
        " ".join(reversed(words)),
        prose(rng, 5000),
    ]
    benchmark_df = frame(
        spark,
        SCHEMAS["benchmark"],
        [*enumerate(items), (1, items[1]), (98, None), (99, "?!")],
    )
    documents_df = make_corpus(spark, [*exact, *reformatted, *fuzzy, *clean])
    matches = collect_sorted_tuples(
        decontamination.benchmark_matches(
            documents_df, benchmark_df, MatchConfig(part_bytes=part_bytes)
        )
    )
    expected_pairs = list(enumerate([*range(len(items)), 1, 2, *range(5, len(items))]))
    assert sorted(match[:2] for match in matches) == expected_pairs
    assert {match[2:] for match in matches if match[0] < len(exact)} == {(1.0, 8)}
    assert all(
        0.75 <= match[2] < 1
        for match in matches
        if match[0] >= len(exact) + len(reformatted)
    )


@pytest.mark.parametrize(
    ("removed", "added"), [(1, ["other"]), (0, ["other"]), (1, []), (99, [])]
)
def test_detection_of_edited_and_truncated_items_matches_brute_force(removed, added):
    rng, config = random.Random(7), MatchConfig()
    items = [
        prose(rng, rng.randint(15, 60)).lower().replace(".", "") for _ in range(800)
    ]
    texts, expected = [], set()
    for item_id, item in enumerate(items):
        quoted_words = item.split()
        length, edit_pos = len(quoted_words), rng.randrange(len(quoted_words))
        quoted_words[edit_pos : edit_pos + removed] = added
        texts.append(" ".join([prose(rng, 20), *quoted_words, prose(rng, 20)]))
        words, item_shingles = texts[-1].lower().replace(
            ".", ""
        ).encode().split(), config.shingles(item.encode().split())
        windows = (
            config.shingles(words[start : start + length])
            for start in range(len(words))
        )
        if max(
            sum(map(len, window & item_shingles)) for window in windows
        ) >= config.min_similarity * sum(map(len, item_shingles)):
            expected.add((item_id, item_id))
    index = decontamination.BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), config
    )
    actual = {
        match[:2]
        for match in index.matches(
            pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        )
    }
    assert len(expected) > 50 and actual == expected


def test_near_complete_quote_matches_regardless_of_surrounding_text():
    # Variants of a synthetic item: truncated at either end, one word replaced, or too little contiguous overlap.
    item = [f"item{n:02}" for n in range(30)]
    filler = [f"text{n:02}" for n in range(40)]
    quotes = [
        item[:24],
        item[6:],
        [*item[:15], "edited", *item[16:]],
        item[:23],
        [*item[:17], *filler, *item[13:]],
    ]
    texts = [" ".join([*filler, *quote, *filler]) for quote in quotes]
    index = decontamination.BenchmarkIndex(
        pa.table({"item_id": [7], "text": [" ".join(item)]}), MatchConfig()
    )
    matches = index.matches(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    )
    assert [match[:3] for match in matches] == [
        (0, 7, 20 / 32),
        (1, 7, 20 / 32),
        (2, 7, 21 / 31),
    ]
    for text in EDGE_CASE_TEXTS:
        assert (
            index.matches(
                pa.record_batch({"doc_id": [0], "text": pa.array([text], pa.string())})
            )
            == []
        )


def test_flags_documents_containing_benchmark_items(spark, corpus_dir):
    items = [row["text"] for row in read_table_rows(corpus_dir, "benchmark")]
    documents = read_table_rows(corpus_dir, "documents")
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items) for row in documents
    }
    actual = collect_by_doc_id(
        decontamination.benchmark_contamination(spark, corpus_dir)
    )
    assert (
        any(expected.values())
        and {doc_id: row["contaminated"] for doc_id, row in actual.items()} == expected
    )
