"""Tests that min-max hashing finds the same connected components as an all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from homestage.llm.arrays import mix64
from homestage.llm.near_duplicates import (
    MinMaxHashing,
    near_dedup,
    near_duplicate_components,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, edited, prose
from tests.support.frames import assert_same_rows, read_table_rows


def expected_rows(texts: dict[int, str | None]) -> list[dict]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    components = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        if left and 4 * min(len(left), len(right)) >= 3 * max(len(left), len(right)):
            if 7 * len(left & right) >= 3 * (len(left) + len(right)):
                low, high = sorted((components[left_id], components[right_id]))
                components = {
                    doc_id: low if label == high else label
                    for doc_id, label in components.items()
                }
    return [
        {"doc_id": d, "n_shingles": len(shingles[d]), "component_id": c, "kept": c == d}
        for d, c in components.items()
    ]


def make_edge_case_texts() -> list[str | None]:
    """Build exact duplicates, a near-duplicate chain, near-threshold cases, shared boilerplate and very short texts."""
    rng = random.Random(3)
    original = prose(rng, 150)
    borderline = prose(rng, 110)
    boilerplate = prose(rng, 50)
    chain = [prose(rng, 90)]
    for _ in range(15):
        chain.append(edited(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain,
        *[original] * 30,
        original.replace(" ", "\n"),
        "A B",
        "a b",
        "É",
        "é",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    texts += [edited(rng, original, 1) for _ in range(40)] + [
        edited(rng, borderline, 2) for _ in range(80)
    ]
    texts += [f"{boilerplate} {prose(rng, rng.randint(6, 30))}" for _ in range(80)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("tile_shingles", [200_000, 400])
def test_components_match_all_pairs_comparison(spark, tile_shingles):
    texts = make_edge_case_texts()
    result_df = near_duplicate_components(
        make_corpus(spark, texts), MinMaxHashing(tile_shingles=tile_shingles)
    )
    assert_same_rows(result_df, expected_rows(dict(enumerate(texts))))


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_same_length_minhash():
    hashing, num_pairs = MinMaxHashing(), 2000
    unions = mix64(np.arange(4 * num_pairs)).reshape(num_pairs, 4)
    left, right = (
        hashing.signatures(subset.ravel(), 3 * np.arange(num_pairs))
        for subset in (unions[:, :3], unions[:, 1:])
    )
    estimates = (left == right).mean(axis=0)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.25 / (2 * hashing.permutations)


def test_near_dedup_matches_reference_on_sample_data(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(corpus_dir, "documents")
    }
    assert_same_rows(near_dedup(spark, corpus_dir), expected_rows(texts))
