"""Filter out documents whose text statistics are outliers within their language and source cohort.

Low-quality text would bias the sample mean and covariance, so the minimum covariance determinant (MCD) estimator uses
only the most concentrated 75% of each cohort. Fitting follows Rousseeuw and Van Driessen, "A fast algorithm for the
minimum covariance determinant estimator": random restarts on a small sample, then concentration steps (C-steps) on
the full data.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    ln,
    pmod,
    sqrt,
    to_json,
    when,
    xxhash64,
)

from homestage.llm.corpus import (
    Store,
    select_id_and_text,
    read_documents,
    scratch_tables,
    exclude_by_ids,
)
from homestage.llm.text_statistics import text_statistics
from homestage.operators.joins import lookup
from homestage.runtime import stored

# Maps each statistic, transformed to be roughly normal, to its noise tolerance. The tolerances regularize every
# covariance: some statistics have zero variance in clean prose, so any deviation would otherwise be an outlier.
FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.02,
    "sqrt(n_punctuation / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_digits / word_chars)": 0.08,
    "n_dup_lines / n_lines": 0.08,
    "n_repeat_words / n_words": 0.08,
    "ln(n_distinct_words + 1) / ln(n_words + 1)": 0.012,
    "sqrt(n_echo_words / n_words)": 0.04,
}

_NUM_FEATURES = len(FEATURES)
_LOWER_TRIANGLE_INDICES = [(i, j) for i in range(_NUM_FEATURES) for j in range(i + 1)]
_GLOBAL_COHORT = "all"
_MODEL_SCHEMA = "cohort string, center array<double>, whitener array<double>"

Estimate = tuple[np.ndarray, np.ndarray]


def _cube_root_of_chi_square(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty approximation for a chi-square variable divided by its degrees of freedom."""
    return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)


def _chi_square_quantile(probability: float) -> float:
    return (
        _NUM_FEATURES
        * _cube_root_of_chi_square(_NUM_FEATURES).inv_cdf(probability) ** 3
    )


@dataclass(frozen=True)
class OutlierRules:
    """Base quality thresholds, and outlier detection settings for the documents that pass them.

    ``support`` is the fraction of a cohort used for its estimate, and ``false_alarms`` is the false positive rate for
    normally distributed vectors. ``start_sample`` limits the sample size for the initial estimate only.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    false_alarms: float = 1e-6
    min_cohort: int = 50
    start_sample: int = 500
    starts: int = 12
    steps: int = 2

    @property
    def cutoff(self) -> float:
        """The maximum squared Mahalanobis distance of an inlier."""
        return _chi_square_quantile(1 - self.false_alarms)

    @property
    def consistency(self) -> float:
        """The factor that corrects the covariance for truncating the tails of a normal distribution."""
        scaled_quantile = (
            _chi_square_quantile(self.support) / (_NUM_FEATURES + 2)
        ) ** (1 / 3)
        return self.support / _cube_root_of_chi_square(_NUM_FEATURES + 2).cdf(
            scaled_quantile
        )


def _build_estimate(center: np.ndarray, covariance: np.ndarray) -> Estimate:
    """Return the center and the triangular whitening matrix that maps Mahalanobis distances to Euclidean ones."""
    return center, np.linalg.inv(np.linalg.cholesky(covariance + np.eye(len(center))))


def _to_model_row(cohort: str, estimate: Estimate) -> pd.DataFrame:
    center, whitener = estimate
    return pd.DataFrame(
        [(cohort, center, whitener[tuple(zip(*_LOWER_TRIANGLE_INDICES))])],
        columns=["cohort", "center", "whitener"],
    )


def find_initial_estimate(points: np.ndarray, rules: OutlierRules) -> Estimate:
    """Run C-steps from several random subsets and return the estimate with the smallest covariance determinant."""
    support_size = int(np.ceil(rules.support * len(points)))
    consistency = rules.consistency
    rng = np.random.default_rng(0)

    def run_c_steps(subset: np.ndarray) -> Estimate:
        for _ in range(20):
            center, whitener = _build_estimate(
                points[subset].mean(0),
                consistency * np.cov(points[subset].T, bias=True),
            )
            nearest = np.sort(
                np.argsort(np.square((points - center) @ whitener.T).sum(1))[
                    :support_size
                ]
            )
            if np.array_equal(nearest, subset):
                break
            subset = nearest
        return center, whitener

    estimates = (
        run_c_steps(rng.choice(len(points), points.shape[1] + 1))
        for _ in range(rules.starts)
    )
    return max(estimates, key=lambda estimate: np.log(np.diag(estimate[1])).sum())


def _squared_distance() -> Column:
    def build_whitened_sql(i: int) -> str:
        return " + ".join(
            f"whitener[{_LOWER_TRIANGLE_INDICES.index((i, j))}] * (x[{j}] - center[{j}])"
            for j in range(i + 1)
        )

    return expr(
        " + ".join(f"pow({build_whitened_sql(i)}, 2)" for i in range(_NUM_FEATURES))
    )


def _refit(distances_df: DataFrame, support: float, consistency: float) -> DataFrame:
    """Refit each cohort on the ``support`` fraction of its points with the smallest ``distance``.

    Moments are pre-aggregated into narrow distance bins, so a cohort of any size shuffles as a few hundred rows.
    """
    moments = [
        *(f"x[{i}]" for i in range(_NUM_FEATURES)),
        *(f"x[{i}] * x[{j}]" for i, j in _LOWER_TRIANGLE_INDICES),
    ]
    bins = distances_df.groupBy(
        "cohort", floor(16 * ln(col("distance") + 0.01)).alias("shell")
    ).agg(
        count("*").alias("points"),
        expr(f"array({', '.join(f'sum({m})' for m in moments)})").alias("moments"),
    )

    def fit_from_moments(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("shell")
        counts = pdf["points"].to_numpy()
        support_size = support * counts.sum()
        means = (
            np.clip((support_size - counts.cumsum()) / counts + 1, 0, 1)
            @ np.stack(pdf["moments"])
            / support_size
        )
        center, products, (rows, columns) = (
            means[:_NUM_FEATURES],
            np.empty((_NUM_FEATURES, _NUM_FEATURES)),
            zip(*_LOWER_TRIANGLE_INDICES),
        )
        products[rows, columns] = products[columns, rows] = means[_NUM_FEATURES:]
        return _to_model_row(
            pdf["cohort"].iloc[0],
            _build_estimate(
                center, consistency * (products - np.outer(center, center))
            ),
        )

    return bins.groupBy("cohort").applyInPandas(fit_from_moments, _MODEL_SCHEMA)


def fit_cohorts(vectors: DataFrame, rules: OutlierRules, store: Store) -> DataFrame:
    """Fit a reweighted MCD estimate of the vectors ``x`` for each large enough ``cohort`` and for the whole corpus.

    Vectors are deduplicated first so that a heavily duplicated document cannot dominate the estimate.
    """
    points = store(
        vectors.select(
            explode(array("cohort", lit(_GLOBAL_COHORT))).alias("cohort"), "x"
        ).distinct()
    )
    sizes = store(
        points.groupBy("cohort").count().where(col("count") >= rules.min_cohort)
    )
    sample = lookup(points, sizes, ["cohort"], "inner").where(
        pmod(xxhash64("x"), "count") < rules.start_sample
    )

    def fit_initial_model(pdf: pd.DataFrame) -> pd.DataFrame:
        return _to_model_row(
            pdf["cohort"].iloc[0],
            find_initial_estimate(np.unique(np.stack(pdf["x"]), axis=0), rules),
        )

    def compute_distances(models: DataFrame) -> DataFrame:
        return lookup(points, store(models), ["cohort"], "inner").withColumn(
            "distance", _squared_distance()
        )

    models = sample.groupBy("cohort").applyInPandas(fit_initial_model, _MODEL_SCHEMA)
    for _ in range(rules.steps):
        models = _refit(compute_distances(models), rules.support, rules.consistency)
    return store(
        _refit(
            compute_distances(models).where(col("distance") <= rules.cutoff), 1.0, 1.0
        )
    )


def evaluate_quality(
    documents: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Return ``doc_id``, ``text_statistics``, ``base_failed``, Mahalanobis ``distance`` and ``kept`` for each row.

    Text that is null, too short or too repetitive fails the base rules and has a null distance. A null ``lang`` or
    ``source`` is treated as a regular value. Cohorts with fewer than ``min_cohort`` distinct vectors fall back to the
    global model. If the whole corpus also has too few, all distances are null and only the base rules apply.
    """
    cohort = to_json(
        array(col("lang").cast("string"), col("source").cast("string"))
    ).alias("cohort")
    n_words = col("n_words")
    failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    vector = when(
        ~failed,
        array(*(expr(feature) / tolerance for feature, tolerance in FEATURES.items())),
    )
    with scratch_tables(documents.sparkSession) as store:
        df = store(
            text_statistics(select_id_and_text(documents, cohort)).withColumns(
                {"base_failed": failed, "x": vector}
            )
        )
        models = fit_cohorts(df.where("NOT base_failed"), rules, store)
        df = lookup(df, models, ["cohort"])
        for global_model in models.where(col("cohort") == _GLOBAL_COHORT).collect():
            df = df.withColumns(
                {
                    name: coalesce(name, lit(global_model[name]))
                    for name in ("center", "whitener")
                }
            )
        df = df.withColumn("distance", sqrt(_squared_distance()))
        passes_checks = ~col("base_failed") & coalesce(
            col("distance") <= rules.cutoff**0.5, lit(True)
        )
        return stored(
            df.withColumn("kept", passes_checks).drop(
                "cohort", "x", "center", "whitener"
            ),
            "quality",
        )


def drop_low_quality(
    documents: DataFrame, rules: OutlierRules = OutlierRules()
) -> DataFrame:
    """Drop documents whose id is rejected by ``evaluate_quality``, preserving all columns."""
    return exclude_by_ids(
        documents, evaluate_quality(documents, rules).where("NOT kept")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the base rules and flag outliers within each language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )
