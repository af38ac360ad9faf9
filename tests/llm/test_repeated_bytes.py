"""Test the run-length index and byte-level deduplication against brute-force search."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from homestage.llm import repeated_bytes
from homestage.llm.anchors import AnchorConfig
from homestage.llm.repeated_bytes import remove_repeated_bytes, suffix_array_dedup
from homestage.llm.run_length_index import RunLengthIndex, suffix_array
from homestage.llm.texts import Texts
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus,
    prose,
    generate_repetitive_texts,
)
from tests.support.frames import assert_same_rows, read_table_rows

BYTE_STRINGS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)
FAMILIES = st.lists(st.tuples(st.integers(0, 2), BYTE_STRINGS), min_size=1, max_size=5)


def make_texts_and_families(rows: list[tuple[int, bytes]]) -> tuple[Texts, np.ndarray]:
    families, texts = zip(*rows)
    return Texts.of(pa.array(texts, pa.binary())), np.array(families)


def expected_rows(texts: dict[int, str | None], width: int) -> list[dict]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        removed = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            if window in seen:
                removed[i : i + width] = True
        seen.update(windows)
        digest = hashlib.sha256(np.frombuffer(data, np.uint8)[~removed]).hexdigest()
        n_spans = (np.diff(removed * 1, prepend=0) > 0).sum()
        counts = {"n_bytes": len(data), "n_removed": removed.sum(), "n_spans": n_spans}
        rows.append({"doc_id": doc_id, **counts, "kept_sha256": digest})
    return rows


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=80))
def test_suffixes_are_sorted(symbols):
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert suffix_array(np.array(symbols, np.uint16)).tolist() == expected


@settings(deadline=None, max_examples=300)
@given(FAMILIES, FAMILIES, st.integers(1, 12))
def test_matching_statistics(indexed, patterns, max_length):
    def longest_match_length(family: int, suffix: bytes) -> int:
        family_texts = [text for family_id, text in indexed if family_id == family]
        return max(
            size
            for size in range(len(suffix) + 1)
            if not size or any(suffix[:size] in text for text in family_texts)
        )

    expected = [
        longest_match_length(family, text[i : i + max_length])
        for family, text in patterns
        for i in range(len(text))
    ]
    actual = RunLengthIndex(*make_texts_and_families(indexed)).matching_statistics(
        *make_texts_and_families(patterns), max_length
    )
    assert actual.tolist() == expected


def test_duplicate_texts_do_not_increase_run_count():
    row = (0, prose(random.Random(0), 200).encode())
    assert (
        RunLengthIndex(*make_texts_and_families([row] * 50)).runs
        == RunLengthIndex(*make_texts_and_families([row])).runs
    )


@pytest.mark.parametrize("width, crowd", [(50, 256), (50, 8), (7, 64)])
def test_remove_repeated_bytes_matches_brute_force(spark, width, crowd):
    texts = generate_repetitive_texts(width + crowd)
    actual_df = remove_repeated_bytes(make_corpus(spark, texts), width, crowd)
    actual_df = actual_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed) AS n_spans", "kept_sha256"
    )
    assert_same_rows(actual_df, expected_rows(dict(enumerate(texts)), width))


def test_duplicate_spans_in_a_family_are_queried_once(monkeypatch):
    queried = []
    original_matching_statistics = RunLengthIndex.matching_statistics

    def spy_matching_statistics(index, patterns, *args):
        queried.append(patterns.data)
        return original_matching_statistics(index, patterns, *args)

    monkeypatch.setattr(RunLengthIndex, "matching_statistics", spy_matching_statistics)
    texts = [b"abcdef", *[b"abcdxy"] * 99]
    rows = [
        {"family": 1, "doc_id": n, "crowded": False, "base": n, "text": text}
        for n, text in enumerate(texts)
    ]
    *span_columns, unresolved = repeated_bytes._match_groups(
        pa.RecordBatch.from_pylist(rows), 3
    )
    expected = [
        row
        for n in range(1, 100)
        for row in [(n, n, n + 4, None), (n, n + 2, n + 6, b"cdxy")]
    ]
    assert list(zip(*span_columns, unresolved.to_pylist())) == expected
    assert queried == [b"abcdxy"]


def test_exact_duplicates_are_removed_without_anchoring(spark, monkeypatch):
    anchored_ids = set()
    original_shared_stretches = repeated_bytes.shared_stretches

    def spy_shared_stretches(segments_df, *args):
        anchored_ids.update(row.doc_id for row in segments_df.collect())
        return original_shared_stretches(segments_df, *args)

    monkeypatch.setattr(repeated_bytes, "shared_stretches", spy_shared_stretches)
    texts = ["é" * 25, "é" * 25, "y" * 49, "y" * 49, f"a{'é' * 25}b"]
    actual = collect_by_doc_id(remove_repeated_bytes(make_corpus(spark, texts)))
    assert [actual[doc_id]["n_removed"] for doc_id in range(5)] == [0, 50, 0, 0, 50]
    assert anchored_ids == {0, 2, 4}


@settings(deadline=None, max_examples=40)
@given(
    st.lists(BYTE_STRINGS, min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(0, 6),
)
def test_equal_windows_share_an_anchor_regardless_of_chunk_size(
    texts, ngram_size, extra_width
):
    width, anchors = ngram_size + extra_width, {}
    for padding in b"", random.Random(0).randbytes(1 << 18):
        columns = {
            "doc_id": range(-1, len(texts)),
            "base": [0] * (len(texts) + 1),
            "text": [padding, *texts],
        }
        runs = AnchorConfig(width, ngram_size, by_words=False).runs(
            pa.record_batch(columns)
        )
        positions = []
        for key, doc_id, _, start, n_windows, _ in runs[runs["doc_id"] >= 0].tolist():
            for i in range(start, start + n_windows):
                positions.append((doc_id, i))
                assert anchors.setdefault(texts[doc_id][i : i + width], key) == key
        assert positions == [
            (n, i) for n, text in enumerate(texts) for i in range(len(text) - width + 1)
        ]


def test_span_ending_inside_multibyte_character_leaves_valid_utf8(spark):
    passage = "x" * 60
    first_doc = {"doc_id": 0, "text": f"{passage}é"}
    rows = [
        first_doc,
        first_doc,
        f"new {passage}è end",
        {"doc_id": None, "text": passage},
        None,
    ]
    actual = collect_by_doc_id(remove_repeated_bytes(make_corpus(spark, rows)))
    texts = {doc_id: row["text"] for doc_id, row in actual.items()}
    assert texts == {0: first_doc["text"], 2: "new  end", None: passage, 4: None}
    assert actual[2]["removed"] == [{"start": 4, "end": 65}]


def test_suffix_array_dedup_on_sample_corpus(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    assert_same_rows(suffix_array_dedup(spark, corpus_dir), expected_rows(texts, 50))
