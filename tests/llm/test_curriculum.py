"""Tests for source mixing targets and curriculum schedules."""

import itertools
import random
from collections import Counter

import pytest

from homestage.llm.curriculum import (
    assign_schedules_round_robin,
    plan_curriculum,
    source_mix,
    apply_curriculum,
)
from tests.llm.support import make_corpus, words_of
from tests.support.frames import (
    assert_same_rows,
    final_plan,
    frame,
    collect_dicts,
    read_table_rows,
    collect_sorted_tuples,
)

SCHEDULE_SCHEMA = "source string, schedule array<double>"


def expected_targets(source_sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            itertools.cycle((5, 2, 1)),
        )
    )
    targets = {}
    while True:
        remaining = sum(source_sizes.values()) - sum(targets.values())
        shares = {s: remaining * w / sum(weights.values()) for s, w in weights.items()}
        capped = {
            source: 3 * source_sizes[source]
            for source, share in shares.items()
            if share > 3 * source_sizes[source]
        }
        if not capped:
            return targets | shares
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def assert_targets_met(documents: list[dict], mix_by_doc_id: dict[int, dict]) -> None:
    source_sizes = Counter()
    sampled_words = Counter()
    max_doc_sizes = Counter()
    for document in documents:
        source, row = document["source"], mix_by_doc_id[document["doc_id"]]
        assert (
            row["size"] == len(words_of(document["text"]))
            and row["taken"] <= 3 * row["size"]
        )
        source_sizes[source] += row["size"]
        sampled_words[source] += row["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], row["size"])
    targets = expected_targets(source_sizes)
    for document in documents:
        source, row = document["source"], mix_by_doc_id[document["doc_id"]]
        assert (row["source_size"], row["target"]) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
    assert all(
        abs(sampled_words[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


def test_caps_small_sources_at_three_epochs_and_redistributes_remainder(
    spark, tmp_path
):
    rng = random.Random(0)
    doc_counts = {
        "B": 2,
        "a": 300,
        "b": 40,
        "c": 30,
        "é": 9,
        "￿": 50,
        "\U0001f600": 90,
        None: 60,
    }
    rows = [
        {"source": s, "text": "w " * rng.randint(0, 30)}
        for s, n in doc_counts.items()
        for _ in range(n)
    ]
    make_corpus(spark, [*rows, {"source": "empty", "text": None}]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = source_mix(spark, str(tmp_path))
    assert "Python" not in final_plan(result_df)
    assert_targets_met(
        read_table_rows(str(tmp_path), "documents"),
        {row["doc_id"]: row for row in collect_dicts(result_df)},
    )


def test_source_mix_meets_targets_on_sample_data(spark, corpus_dir):
    mix_by_doc_id = {
        row["doc_id"]: row for row in collect_dicts(source_mix(spark, corpus_dir))
    }
    assert_targets_met(read_table_rows(corpus_dir, "documents"), mix_by_doc_id)


def test_curriculum_order_follows_schedules(spark, tiny_hot_groups):
    documents_df = make_corpus(
        spark,
        [
            {"source": source, "text": "a b c"}
            for source in ("early", "late", "unnamed") * 400
        ],
    )
    schedules_df = frame(
        spark, SCHEDULE_SCHEMA, [("early", [1.0, 0.0]), ("late", [0.0, 0.5, 1.0])]
    )
    plan_df = plan_curriculum(documents_df, schedules_df)
    assert_same_rows(
        plan_df,
        plan_curriculum(documents_df.union(documents_df).repartition(5), schedules_df),
    )

    ordered_rows = collect_dicts(apply_curriculum(documents_df, plan_df))
    assert [row["position"] for row in ordered_rows] == list(range(0, 3600, 3))
    for decile in range(10):
        source_counts = Counter(
            row["source"] for row in ordered_rows[120 * decile : 120 * (decile + 1)]
        )
        assert (
            source_counts["late"] / 120 == pytest.approx((decile + 0.5) / 10, abs=0.02)
            and not source_counts["unnamed"]
        )


def test_assigns_schedules_round_robin(spark, tiny_hot_groups):
    documents_df = make_corpus(
        spark, [{"source": source} for source in (None, "b", "a", "B", "a")]
    )
    actual = dict(
        collect_sorted_tuples(
            assign_schedules_round_robin(documents_df, [[1], [2, 3], [4]])
        )
    )
    assert actual == {"B": [1], "a": [2, 3], "b": [4], None: [1]}


def test_rejects_negative_weight(spark):
    with pytest.raises(Exception, match="A schedule needs weights"):
        plan_curriculum(
            make_corpus(spark, ["a"]),
            frame(spark, SCHEDULE_SCHEMA, [(None, [1.0, -1.0])]),
        )
