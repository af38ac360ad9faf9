"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from homestage.llm import blocks, suffix_trees
from homestage.llm.arrays import window_starts
from homestage.llm.texts import Texts
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus,
    prose,
    generate_repetitive_texts,
    words_of,
)
from tests.support.frames import assert_same_rows, frame, collect_sorted_tuples


def expected_retained_words(texts: list, width: int) -> list[list[str]]:
    seen, retained = set(), []
    for words in map(words_of, texts):
        removed = set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            removed.update(range(i, i + width) if window in seen else ())
            seen.add(window)
        retained.append([word for i, word in enumerate(words) if i not in removed])
    return retained


@pytest.mark.parametrize("width, group_size", [(20, 100_000), (20, 200), (3, 500)])
def test_remove_repeated_passages_matches_brute_force(spark, width, group_size):
    texts = generate_repetitive_texts(width + group_size)
    actual = collect_by_doc_id(
        suffix_trees.remove_repeated_passages(
            make_corpus(spark, texts), width, group_size
        )
    )
    assert len(actual) == len(texts)
    for doc_id, (text, retained) in enumerate(
        zip(texts, expected_retained_words(texts, width))
    ):
        row = actual[doc_id]
        n_removed = len(words_of(text)) - len(retained)
        assert (row["n_words"], row["n_removed"]) == (len(words_of(text)), n_removed)
        assert row["text"] == (" ".join(retained) if n_removed else text)
        assert (
            row["kept_sha256"]
            == hashlib.sha256(" ".join(retained).encode()).hexdigest()
        )
        assert row["spans"] == row["a.b"] == "mine"


def test_maximal_repeat_is_reported_once_with_its_source(spark):
    passage = prose(random.Random(1), 60)
    first_doc = {"doc_id": -5, "text": f"a b {passage} c"}
    documents_df = make_corpus(
        spark,
        [first_doc, first_doc, f"x y z {passage} d", {"doc_id": None, "text": passage}],
    )
    assert collect_sorted_tuples(suffix_trees.maximal_repeats(documents_df)) == [
        (2, 3, 63, -5, 2)
    ]


@pytest.mark.parametrize("width, group_size", [(20, 100_000), (4, 100)])
def test_exact_duplicates_skip_suffix_tree_and_report_correct_sources(
    spark, monkeypatch, width, group_size
):
    texts = generate_repetitive_texts(width)
    anchored_texts = []
    original_shared_stretches = suffix_trees.shared_stretches

    def spy_shared_stretches(segments_df, *args):
        anchored_texts.extend(row.text or "" for row in segments_df.collect())
        return original_shared_stretches(segments_df, *args)

    first_occurrences, expected = {}, []
    for doc_id, words in enumerate(map(words_of, texts)):
        next_source = None
        for i in range(len(words) - width + 1):
            source = first_occurrences.setdefault(
                tuple(words[i : i + width]), (doc_id, i)
            )
            if source == next_source:
                expected[-1][2] += 1
            elif source != (doc_id, i):
                expected.append([doc_id, i, i + width, *source])
            next_source = None if source == (doc_id, i) else (source[0], source[1] + 1)

    monkeypatch.setattr(suffix_trees, "shared_stretches", spy_shared_stretches)
    actual_df = suffix_trees.maximal_repeats(
        make_corpus(spark, texts), width, group_size
    )
    assert collect_sorted_tuples(actual_df) == sorted(map(tuple, expected), key=repr)
    assert sorted(anchored_texts) == sorted({text or "" for text in texts})


def test_batches_are_merged_into_one_block_per_group():
    text = "".join(f"w{i} " for i in range(119)).encode()
    batches = [
        pa.record_batch({"doc_id": [doc_id], "base": [0], "text": [text]})
        for doc_id in range(30)
    ]
    plan = suffix_trees.PrefixPlan(
        depth=20, groups=4, frequent=(np.zeros(0, np.uint64),)
    )
    [(groups, leaves, paths)] = suffix_trees._partition_suffixes(
        batches, plan, wave=0, waves=1
    )
    assert groups.tolist() == [0, 1, 2, 3] and len(paths) == 4
    assert len(blocks.unpack_blocks(leaves, suffix_trees._LEAF_DTYPE)) == 30 * 100


@pytest.mark.parametrize("count, buckets", [(0, 3), (1, 3), (5000, 3), (5000, 70_000)])
def test_hash_partitioned_blocks_round_trip(count, buckets):
    rows = blocks.records(
        np.dtype([("key", "u8"), ("odd", "?")]), count, key=np.arange(count) ** 3
    )
    rows["odd"] = rows["key"] % 2
    bucket_ids, packed = blocks.hash_partition(rows, rows["key"], buckets)
    sorted_rows = rows[np.argsort(rows["key"] % buckets, kind="stable")]
    assert blocks.unpack_blocks(packed, rows.dtype).tolist() == sorted_rows.tolist()
    remaining_rows = sorted_rows[np.isin(sorted_rows["key"] % buckets, bucket_ids[1:])]
    assert (
        blocks.unpack_blocks(packed[1:], rows.dtype).tolist() == remaining_rows.tolist()
    )


def test_frequent_prefixes_are_extended_to_fit_group_size(spark):
    text = b"".join(b"of the w%d " % i for i in range(1000))
    plan = suffix_trees.plan_prefixes(
        frame(spark, "text binary", [(text,)]), 3000, depth=20, group_size=400
    )
    assert [len(level) for level in plan.frequent] == [2, 1, 0]
    texts = Texts(text, np.array([0, len(text)]))
    words = texts.words()
    prefixes, split = plan.prefixes(
        texts.hashes(words), window_starts(words.offsets, 20)[0]
    )
    assert np.unique(prefixes, return_counts=True)[1].max() == 1 and not len(split)


def test_substring_dedup_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = (
            conn.sql(suffix_trees.WORDS_OUTSIDE_REPEATS_SQL)
            .to_arrow_table()
            .to_pylist()
        )
    assert any(row["n_removed"] for row in expected)
    assert_same_rows(suffix_trees.substring_dedup(spark, corpus_dir), expected)
