"""Train a text quality classifier with positive-unlabeled (PU) learning, which needs no negative examples.

Trusted documents are the positives, and unlabelled text is a mixture of positives and negatives. The negative-class
risk is the risk on the mixture minus the class prior times the risk on trusted text. Its true value cannot be
negative, so constraining the estimate to be non-negative prevents overfitting (Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator").
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from homestage.llm.corpus import (
    select_id_and_text,
    in_fold,
    read_documents,
    read_table,
    scratch_tables,
)
from homestage.llm.networks import Adam, layer_views, zero_weights
from homestage.llm.text_statistics import text_statistics
from homestage.runtime import stored

# Features are scaled so that a difference of 1 is large. Length is excluded because short texts can be high quality.
FEATURES = (
    "2 * (ln((word_chars + 5) / (n_words + 1)) - 1.6)",
    "4 * sqrt(n_symbols / (word_chars + 1))",
    "4 * n_punctuation / (word_chars + 1)",
    "3 * n_capitals / (word_chars + 1)",
    "2 * n_digits / (word_chars + 1)",
    "n_dup_lines / (n_lines + 1)",
    "n_repeat_words / (n_words + 1)",
    "4 * (1 - ln(n_distinct_words + 2) / ln(n_words + 2))",
    "3 * n_echo_words / (n_words + 1)",
)

_SHAPES = {
    "inner": (len(FEATURES), 16),
    "inner_bias": (16,),
    "outer": (16,),
    "outer_bias": (1,),
}
_STEPS, _RATE, _DECAY = 400, 0.03, 2e-4
_SCORE_BINS = 200


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _to_feature_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(FEATURES))


def _forward(
    weights: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    layers = layer_views(weights, _SHAPES)
    hidden = np.maximum(features @ layers["inner"] + layers["inner_bias"], 0)
    return hidden, hidden @ layers["outer"] + layers["outer_bias"]


def _train(
    trusted: np.ndarray, unlabelled: np.ndarray, grad_fn: Callable[..., np.ndarray]
) -> np.ndarray:
    """Train the network and return its weights. ``grad_fn`` maps trusted and unlabelled logits to loss gradients."""
    weights = zero_weights(_SHAPES)
    gradient = zero_weights(_SHAPES)
    rng = np.random.default_rng(0)
    if not len(trusted) or not len(unlabelled):
        return weights
    layers = layer_views(weights, _SHAPES)
    layer_grads = layer_views(gradient, _SHAPES)
    optimizer = Adam(weights)
    layers["inner"][:] = rng.normal(0, 0.5, _SHAPES["inner"])
    features = np.concatenate([trusted, unlabelled])
    for step in range(_STEPS):
        hidden, logits = _forward(weights, features)
        logit_grads = grad_fn(logits[: len(trusted)], logits[len(trusted) :])
        hidden_grads = np.outer(logit_grads, layers["outer"]) * (hidden > 0)
        layer_grads["outer"][:], layer_grads["outer_bias"][:] = (
            logit_grads @ hidden,
            logit_grads.sum(),
        )
        layer_grads["inner"][:], layer_grads["inner_bias"][:] = (
            features.T @ hidden_grads,
            hidden_grads.sum(0),
        )
        optimizer.step(gradient + _DECAY * weights, _RATE * (1 - step / _STEPS))
    return weights


def _logistic_loss_gradients(trusted: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    """Return the gradients of the trusted-versus-unlabelled logistic loss with respect to the logits."""
    return np.concatenate(
        [-_sigmoid(-trusted) / len(trusted), _sigmoid(unlabelled) / len(unlabelled)]
    )


def non_negative_risk_slopes(
    trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradients of the unbiased logistic PU risk with respect to the logits.

    If the negative-class risk is below zero, return only that term's negated gradients to push it back to zero.
    """
    negative_class_risk = (
        np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, trusted).mean()
    )
    grads = np.concatenate(
        [
            -prior * _sigmoid(trusted) / len(trusted),
            _sigmoid(unlabelled) / len(unlabelled),
        ]
    )
    if negative_class_risk < 0:
        return -grads
    grads[: len(trusted)] -= prior * _sigmoid(-trusted) / len(trusted)
    return grads


def best_bin_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the class prior (the fraction of high-quality text) from histograms of out-of-sample scores.

    Above a threshold that only positives reach, the ratio of the unlabelled tail to the trusted tail equals the prior.
    The threshold with the lowest upper confidence bound is used (Garg et al., "Mixture proportion estimation and PU
    learning"). The estimate is reduced by two standard errors, since an overestimate lets low-quality text through
    while an underestimate does little harm.
    """
    if not trusted.any() or not unlabelled.any():
        return 0.5
    trusted_tail, unlabelled_tail = (
        counts[::-1].cumsum() / counts.sum() for counts in (trusted, unlabelled)
    )
    slack = sum(
        np.sqrt(np.log(40) / (2 * counts.sum())) for counts in (trusted, unlabelled)
    )
    best = np.argmax(trusted_tail / (unlabelled_tail + slack))
    std_err = np.sqrt(
        (1 / trusted_tail[best] - 1) / trusted.sum()
        + (1 / unlabelled_tail[best] - 1) / unlabelled.sum()
    )
    return float(
        np.clip(
            unlabelled_tail[best] / trusted_tail[best] * np.exp(-2 * std_err),
            0.01,
            0.99,
        )
    )


def _score(weights: np.ndarray) -> Column:
    @arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                _forward(weights, _to_feature_matrix(features).astype(np.float64))[1]
            )
        )

    return F.round(score("features"), 9)


@dataclass(frozen=True)
class QualityModel:
    """Trained network weights and the class prior used to train them."""

    weights: np.ndarray
    prior: float

    def score(self, features_df: DataFrame) -> DataFrame:
        """Replace ``features`` with a ``score`` from 0 to 1, where higher means better quality."""
        return features_df.withColumn("score", _score(self.weights)).drop("features")


def quality_features(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for each row. Features depend only on the text and exist for null text too."""
    features = array(*(expr(feature).cast("float") for feature in FEATURES))
    return text_statistics(select_id_and_text(documents)).select(
        "doc_id", features.alias("features")
    )


def fit_quality_model(examples: DataFrame, max_examples: int) -> QualityModel:
    """Fit a model on ``features``, using ``trusted`` rows as positives and all rows as the unlabelled set.

    Training uses at most ``max_examples`` rows from each set. The prior is estimated from the scores of all rows with
    two-fold cross-fitting: each fold is scored by a network trained on the other.
    """
    examples = examples.withColumn("half", pmod(xxhash64("doc_id"), 2))
    hash_ordered = (
        df.orderBy(xxhash64("doc_id", "features"))
        for df in (examples.where("trusted"), examples)
    )
    samples = [
        df.limit(max_examples).select("features", "half").toArrow()
        for df in hash_ordered
    ]

    def get_fold_features(*folds: int) -> list[np.ndarray]:
        return [
            _to_feature_matrix(tbl["features"].combine_chunks())[
                np.isin(tbl["half"], folds)
            ]
            for tbl in samples
        ]

    score_0, score_1 = (
        _score(_train(*get_fold_features(fold), _logistic_loss_gradients))
        for fold in (0, 1)
    )
    binned = examples.groupBy(
        floor(when(col("half") == 1, score_0).otherwise(score_1) * _SCORE_BINS)
    )
    histograms = np.zeros((_SCORE_BINS + 1, 2))
    for bin_index, *counts in binned.agg(count_if("trusted"), count("*")).collect():
        histograms[bin_index] = counts
    prior = best_bin_prior(*histograms.T)
    return QualityModel(
        _train(
            *get_fold_features(0, 1),
            lambda *logits: non_negative_risk_slopes(*logits, prior),
        ),
        prior,
    )


def score_quality(
    documents: DataFrame,
    trusted: DataFrame,
    held_out: Column | None = None,
    max_examples: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``held_out`` and ``score`` for each row, training with the ids in ``trusted`` as positives.

    ``held_out`` is a predicate on ``doc_id`` for rows that are scored but excluded from training. Null and duplicate
    ids in ``trusted`` have no effect. If the training set has no trusted documents, every score is 0.5.
    """
    labels = trusted.select("doc_id", lit(True).alias("trusted")).distinct()
    with scratch_tables(documents.sparkSession) as store:
        examples = quality_features(documents).join(labels, "doc_id", "left")
        examples = store(
            examples.withColumn(
                "held_out", lit(False) if held_out is None else held_out
            )
        )
        model = fit_quality_model(examples.where("NOT held_out"), max_examples)
        return stored(model.score(examples.drop("trusted")), "scores")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, using ``quality = 1`` labels as positives and holding out one of five folds."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    scores = score_quality(
        read_documents(spark, data_dir), trusted, held_out=in_fold(0, 5)
    )
    return scores.withColumn("predicted", (col("score") >= 0.3).cast("int"))
