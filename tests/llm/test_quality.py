"""Tests for text statistics, outlier rules and the positive-unlabelled classifier."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from homestage.llm import quality_classifier
from homestage.llm.quality_outliers import (
    OutlierRules,
    find_initial_estimate,
    evaluate_quality,
    quality_rules,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    prose,
    generate_repetitive_texts,
    words_of,
)
from tests.support.frames import frame, read_table_rows


def expected_base_counts(text: str | None) -> dict:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(words) < 20 or 100 * n_repeated > 30 * len(words),
    }


def load_labels(data_dir: str) -> dict[int, int]:
    return {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }


def test_base_rules_match_python_reference(spark):
    texts = [*generate_repetitive_texts(5, count=20), "a\n \na\n \na\r\na\n\n<b> #|"]
    actual = collect_by_doc_id(evaluate_quality(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert expected_base_counts(text).items() <= actual[doc_id].items()
    assert all(
        row["distance"] is None and row["kept"] != row["base_failed"]
        for row in actual.values()
    )


def test_initial_estimate_is_robust_to_20_percent_outliers():
    points = np.random.default_rng(1).normal(0, 3, (500, 9))
    points[:100] += 25
    center, whitener = find_initial_estimate(points, OutlierRules())
    is_outlier = (
        np.square((points - center) @ whitener.T).sum(axis=1) > OutlierRules().cutoff
    )
    assert (
        np.abs(center).max() < 1 and is_outlier.tolist() == [True] * 100 + [False] * 400
    )


def test_outliers_are_detected_per_cohort(spark):
    rng = random.Random(2)

    def make_table_text() -> str:
        return prose(rng, 80).replace(" ", " | ")

    rows = [{"source": "prose", "text": prose(rng, 150)} for _ in range(300)]
    rows += [{"source": None, "text": make_table_text()} for _ in range(60)]
    rows += [{"source": "rare", "text": prose(rng, 150)}]
    outliers = [{"source": "prose", "text": make_table_text()}] * 400 + [
        {"source": "rare", "text": make_table_text()}
    ]
    actual = collect_by_doc_id(evaluate_quality(make_corpus(spark, rows + outliers)))
    assert {doc_id for doc_id, row in actual.items() if row["kept"]} == set(
        range(len(rows))
    )


def test_quality_rules_agree_with_labels(spark, corpus_dir):
    actual = collect_by_doc_id(quality_rules(spark, corpus_dir))
    for row in read_table_rows(corpus_dir, "documents"):
        assert (
            expected_base_counts(row["text"]).items() <= actual[row["doc_id"]].items()
        )
    outcomes = [
        (actual[d]["kept"], label)
        for d, label in load_labels(corpus_dir).items()
        if not actual[d]["base_failed"]
    ]
    assert np.mean([kept for kept, label in outcomes if label]) > 0.99
    assert np.mean([kept for kept, label in outcomes if not label]) < 0.05


def test_class_prior_is_estimated_from_pure_tail_ratio():
    positive = np.array([0, 1000, 4000, 5000])
    unlabelled = np.array([2000, 1700, 2800, 3500])
    assert 0.67 < quality_classifier.best_bin_prior(positive, unlabelled) < 0.7
    assert quality_classifier.best_bin_prior(
        positive * 10**10, unlabelled * 10**10
    ) == pytest.approx(0.7)


def test_gradient_reverses_when_risk_is_negative():
    slopes = quality_classifier.non_negative_risk_slopes
    assert np.sign(slopes(np.zeros(1), np.zeros(1), 0.6)).tolist() == [-1, 1]
    assert np.sign(slopes(np.full(1, 5.0), np.full(1, -5.0), 0.6)).tolist() == [1, -1]


def test_held_out_accuracy(spark, corpus_dir):
    actual = collect_by_doc_id(quality_classifier.quality_scores(spark, corpus_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in actual.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in actual.values()
    )
    outcomes = [
        (actual[d]["predicted"], label)
        for d, label in load_labels(corpus_dir).items()
        if actual[d]["held_out"]
    ]
    for target_class in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for predicted, label in outcomes
                    if label == target_class
                ]
            )
            > 0.85
        )


def test_held_out_labels_are_excluded_from_training(spark):
    trusted_df = frame(spark, "doc_id bigint", [(3,), (3,), (None,)])
    scores_df = quality_classifier.score_quality(
        make_corpus(spark, EDGE_CASE_TEXTS), trusted_df, held_out=col("doc_id") == 3
    )
    assert [row["score"] for row in scores_df.collect()] == [0.5] * len(EDGE_CASE_TEXTS)
