"""Tests that the masked language model produces valid probabilities and learns from bidirectional context."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from homestage.llm import pseudo_likelihood
from homestage.llm.networks import Adam, zero_weights
from homestage.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    language_model_scores,
    score_pseudo_likelihood,
)
from homestage.llm.window_network import WindowNetwork
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_doc_id, make_corpus, words_of
from tests.support.frames import collect_dicts, read_table_rows

TINY_NETWORK = WindowNetwork(reach=2, embedding=3, hidden=4, classes=3, class_size=4)


def random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(
        0, 0.5, len(zero_weights(TINY_NETWORK.shapes))
    )


def test_contexts_exclude_target_token_and_stop_at_document_boundaries():
    contexts = TINY_NETWORK.contexts(np.array([1, 2, 3, 4]), np.array([3, 0, 1]))
    assert contexts.tolist() == [
        [12, 12, 2, 3],
        [12, 1, 3, 12],
        [1, 2, 12, 12],
        [12, 12, 12, 12],
    ]


def test_probabilities_sum_to_one():
    log_probs = TINY_NETWORK.log_probabilities(
        random_weights(), np.tile([1, 5, 12, 7], (12, 1)), np.arange(12)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    weights = random_weights()
    tokens = np.random.default_rng(1).integers(12, size=30)
    contexts = TINY_NETWORK.contexts(tokens, np.array([30]))

    def loss(params: np.ndarray) -> float:
        return -TINY_NETWORK.log_probabilities(params, contexts, tokens).mean()

    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-5
        for delta in 1e-5 * np.eye(len(weights))
    ]
    assert TINY_NETWORK.gradient(weights, contexts, tokens) == pytest.approx(
        expected, abs=1e-7
    )


def test_training_steps_reuse_layer_buffers(monkeypatch):
    network = WindowNetwork()
    original_step = Adam.step
    transient_bytes = []
    tokens = np.random.default_rng(0).integers(network.vocabulary, size=30_000)
    contexts = network.contexts(tokens, np.array([len(tokens)]))

    def traced_step(*args):
        original_step(*args)
        current_bytes, peak_bytes = tracemalloc.get_traced_memory()
        transient_bytes.append(peak_bytes - current_bytes)
        tracemalloc.reset_peak()

    monkeypatch.setattr(Adam, "step", traced_step)
    tracemalloc.start()
    try:
        network.trained(zero_weights(network.shapes), contexts, tokens, 3, 0.02)
    finally:
        tracemalloc.stop()
    output_layer_bytes = 10_000 * network.class_size * 4
    assert len(transient_bytes) == 3 and max(transient_bytes) < output_layer_bytes


@pytest.mark.parametrize("embedding", [3, 4])
def test_training_matches_adam_with_numerical_gradients(embedding):
    network = WindowNetwork(2, embedding, 4, 3, 4)
    rng = np.random.default_rng(0)
    weights, tokens = rng.normal(
        0, 0.5, len(zero_weights(network.shapes))
    ), rng.integers(12, size=150)
    contexts = network.contexts(tokens, np.array([150]))
    actual = network.trained(weights, contexts, tokens, 3, 0.02)
    first_moment = 0
    second_moment = 0

    def loss(params: np.ndarray, start: int) -> float:
        return -network.log_probabilities(
            params, contexts[start : start + 64], tokens[start : start + 64]
        ).mean()

    for step, start in enumerate([0, 64, 128], 1):
        deltas = 1e-5 * np.eye(len(weights))
        gradient = np.array(
            [
                (loss(weights + delta, start) - loss(weights - delta, start)) / 2e-5
                for delta in deltas
            ]
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        learning_rate = (
            0.02 * (1 - start / 150) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        weights = weights - learning_rate * first_moment / (
            np.sqrt(second_moment) + 1e-6
        )
    assert actual == pytest.approx(weights, abs=1e-6)


def test_held_out_text_scores_better_in_order_than_shuffled(spark):
    rng = random.Random(0)

    def generate_paired_words() -> list[str]:
        """Generate pairs of words that predict each other, so half of the words require right context."""
        return [
            f"{prefix}{n}"
            for n in rng.choices(range(20), k=200)
            for prefix in ("open", "close")
        ]

    documents_df = make_corpus(
        spark,
        [
            *(" ".join(generate_paired_words()) for _ in range(300)),
            *EDGE_CASE_TEXTS[:5],
        ],
    )
    network = WindowNetwork(classes=8, class_size=8)
    config = TrainingConfig(stages=2, shard_words=3000, mask_rate=1)
    model = fit_masked_model(documents_df, network, config)
    assert np.array_equal(
        model.weights,
        fit_masked_model(documents_df.repartition(3), network, config).weights,
    )

    held_out_words = generate_paired_words()
    texts = [
        " ".join(held_out_words),
        " ".join(rng.sample(held_out_words, len(held_out_words))),
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_by_doc_id(
        score_pseudo_likelihood(make_corpus(spark, texts), model)
    )
    # With left context only, perplexity could not fall below sqrt(20).
    assert scores[0]["pseudo_perplexity"] < 2 and scores[1]["pseudo_perplexity"] > 20
    assert [
        (scores[n]["log_likelihood"], scores[n]["pseudo_perplexity"]) for n in (2, 3, 4)
    ] == [(0, None)] * 3
    assert all(np.isfinite(row["log_likelihood"]) for row in scores.values())


def test_rare_words_split_shape_token_probability_by_frequency(spark):
    # Nine frequent synthetic words fill the vocabulary; the rest share a word shape (same prefix and suffix).
    counts = {"thaae": 80, "thbbe": 19, "thcce": 1}
    train_texts = [f"word{n} " * 100 for n in range(9)] + [
        f"{word} " * count for word, count in counts.items()
    ]
    model = fit_masked_model(
        make_corpus(spark, train_texts), TINY_NETWORK, TrainingConfig(stages=1)
    )
    conditional_probs = {
        "word0": 1,
        "thaae": 0.8,
        "thbbe": 0.19,
        "thcce": 0.01,
        "thzze": 1 / 101,
    }
    test_texts = [*conditional_probs, "thaae word0 thaae thzze thbbe"]
    duplicates = [
        {"doc_id": doc_id, "text": test_texts[-1]} for doc_id in (5, None, None)
    ]
    rows = collect_dicts(
        score_pseudo_likelihood(make_corpus(spark, [*test_texts, *duplicates]), model)
    )
    log_likelihoods = {row["doc_id"]: row["log_likelihood"] for row in rows}
    assert np.exp(log_likelihoods[1] - log_likelihoods[3]) == pytest.approx(80)
    assert [row["log_likelihood"] for row in rows if row["n_words"] == 5] == [
        log_likelihoods[5]
    ] * 4
    for doc_id, text in enumerate(test_texts):
        _, tokens, lengths = model.vocabulary.encode(pa.array([text]))
        log_probs = TINY_NETWORK.log_probabilities(
            model.weights, TINY_NETWORK.contexts(tokens, lengths), tokens
        )
        assert log_likelihoods[doc_id] == pytest.approx(
            sum(log_probs + np.log([conditional_probs[word] for word in text.split()]))
        )


def test_joins_only_rarest_words_and_broadcast_limit_does_not_affect_scores(
    spark, monkeypatch
):
    # Nine frequent synthetic words fill the vocabulary.
    texts = [
        *(f"word{n} " * 100 for n in range(9)),
        "thaae " * 61,
        None,
        "thbbe thaae " * 19,
        "",
        "thcce word0",
    ]
    model = fit_masked_model(
        make_corpus(spark, texts), TINY_NETWORK, TrainingConfig(stages=1)
    )
    original_map_chunks = pseudo_likelihood.map_chunks
    joined_word_counts = []

    def spy_map_chunks(*args):
        result_df = original_map_chunks(*args)
        joined_word_counts.append(sum(len(row["rare"]) for row in result_df.collect()))
        return result_df

    monkeypatch.setattr(pseudo_likelihood, "map_chunks", spy_map_chunks)
    expected = collect_by_doc_id(
        score_pseudo_likelihood(make_corpus(spark, texts), model)
    )
    assert joined_word_counts == [1]
    for broadcast_limit in (2, 1):
        monkeypatch.setattr(pseudo_likelihood, "_MOST_BROADCAST_WORDS", broadcast_limit)
        assert (
            collect_by_doc_id(score_pseudo_likelihood(make_corpus(spark, texts), model))
            == expected
        )
    assert joined_word_counts == [1, 20, 100]


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS[:3]])
def test_fits_and_scores_corpus_without_words(spark, texts):
    documents_df = make_corpus(spark, texts)
    rows = collect_dicts(
        score_pseudo_likelihood(
            documents_df,
            fit_masked_model(documents_df, TINY_NETWORK, TrainingConfig(stages=1)),
        )
    )
    assert [(row["n_words"], row["log_likelihood"]) for row in rows] == [(0, 0)] * len(
        texts
    )


def test_every_word_is_a_training_target(spark, monkeypatch):
    original_map_buckets = pseudo_likelihood.map_buckets
    example_counts = []

    def spy_map_buckets(*args):
        replicas_df = original_map_buckets(*args)
        example_counts.extend(row["examples"] for row in replicas_df.collect())
        return replicas_df

    monkeypatch.setattr(pseudo_likelihood, "map_buckets", spy_map_buckets)
    fit_masked_model(
        make_corpus(spark, ["one two three four " * 25] * 10),
        TINY_NETWORK,
        TrainingConfig(stages=2),
    )
    assert sum(example_counts) == 1000


def test_scores_every_word_and_low_quality_perplexity_has_higher_variance(
    spark, corpus_dir
):
    scores = collect_by_doc_id(language_model_scores(spark, corpus_dir))
    word_counts = {
        row["doc_id"]: len(words_of(row["text"]))
        for row in read_table_rows(corpus_dir, "documents")
    }
    assert {doc_id: row["n_words"] for doc_id, row in scores.items()} == word_counts
    labels = read_table_rows(corpus_dir, "labels")
    low_quality, high_quality = (
        [scores[r["doc_id"]]["pseudo_perplexity"] for r in labels if r["quality"] == q]
        for q in (0, 1)
    )
    assert np.std(np.log(low_quality)) > 2 * np.std(np.log(high_quality))
