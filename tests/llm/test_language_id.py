"""Tests for language identification with Kneser-Ney character n-gram models."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from homestage.llm.language_id import (
    fit_language_models,
    identify_languages,
    language_predictions,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, make_corpus, prose
from tests.support.frames import read_table_rows

# Synthetic languages, each defined by its syllables.
SYLLABLES = {
    "aa": "ka to mi ré su lo",
    "bb": "ka to schu berg ein lo",
    "cc": "да но ми ка 日 \U00020000",
}


def extract_char_ngrams(text: str) -> list[str]:
    padded = "^^^" + re.sub(r"[\W\d_]+", " ", text.lower() + " ").lstrip()
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_cross_entropy(train_texts: list[str], text: str) -> float:
    counts_by_order = [
        Counter(
            ngram
            for train_text in train_texts
            for ngram in extract_char_ngrams(train_text)
        )
    ]
    for _ in range(3):
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))
    surprisals = []
    for ngram in extract_char_ngrams(text):
        probability = 2**-16
        for order, counts in enumerate(counts_by_order, 1):
            count_of_counts = Counter(counts.values())
            discount = min(
                max(
                    count_of_counts[1]
                    / max(count_of_counts[1] + 2 * count_of_counts[2], 1),
                    0.1,
                ),
                0.9,
            )
            successor_counts = [
                n
                for candidate, n in counts.items()
                if candidate[:-1] == ngram[-order:-1]
            ]
            if successor_counts:
                discounted_count = max(counts[ngram[-order:]] - discount, 0)
                probability = (
                    discounted_count + discount * len(successor_counts) * probability
                ) / sum(successor_counts)
        surprisals.append(-math.log2(probability))
    return sum(surprisals) / len(surprisals)


def test_cross_entropy_matches_reference_implementation(spark):
    rng = random.Random(0)
    train_texts = [prose(rng, 40) for _ in range(10)]
    test_texts = [prose(rng, 30), "1. Quux, kato!", "a"]
    models = fit_language_models(
        make_corpus(spark, [{"text": text, "lang": "aa"} for text in train_texts])
    )
    entropies, _ = models.cross_entropies(pa.array(test_texts))
    assert entropies[:, 0] == pytest.approx(
        [reference_cross_entropy(train_texts, text) for text in test_texts]
    )


def test_pruned_models_accept_known_languages_and_reject_unknown(spark):
    rng = random.Random(1)
    rows = [
        {"lang": lang, "text": prose(rng, 40, syllables)}
        for lang, syllables in SYLLABLES.items()
        for _ in range(400)
    ]
    models = fit_language_models(
        make_corpus(spark, [*rows, *EDGE_CASE_TEXTS, {"lang": "dd", "text": "42"}]),
        max_grams=1200,
    )
    assert (
        models.languages == list(SYLLABLES)
        and sum(len(model.grams) for model in models.models) == 1200
    )

    known_texts = [
        prose(rng, 40, syllables) for syllables in list(SYLLABLES.values()) * 30
    ]
    predictions = collect_by_doc_id(
        identify_languages(
            make_corpus(
                spark, [*known_texts, prose(rng, 40, "wy xo qua"), None, "12 ?"]
            ),
            models,
        )
    )
    assert [predictions[n]["lang_pred"] for n in range(90)] == list(SYLLABLES) * 30
    assert (
        np.mean([predictions[n]["rejected"] for n in range(90)]) < 0.15
        and predictions[90]["rejected"]
    )
    assert [
        (predictions[n]["lang_pred"], predictions[n]["score"]) for n in (91, 92)
    ] == [("und", 0)] * 2


def test_predicts_undetermined_without_training_labels(spark):
    documents_df = make_corpus(spark, EDGE_CASE_TEXTS)
    assert {
        row["lang_pred"]
        for row in identify_languages(
            documents_df, fit_language_models(documents_df)
        ).collect()
    } == {"und"}


def test_held_out_accuracy(spark, corpus_dir):
    predictions = collect_by_doc_id(language_predictions(spark, corpus_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    held_out = [
        row
        for row in read_table_rows(corpus_dir, "documents")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        > 0.97
    )
