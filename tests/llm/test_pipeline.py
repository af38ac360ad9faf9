"""Tests for the corpus pipeline stages and each operator's handling of edge-case inputs."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from homestage.llm import __main__ as command_line
from homestage.llm.corpus import SCHEMAS
from homestage.llm.curriculum import source_mix
from homestage.llm.decontamination import benchmark_contamination
from homestage.llm.language_id import language_predictions
from homestage.llm.near_duplicates import near_dedup
from homestage.llm.pseudo_likelihood import language_model_scores
from homestage.llm.quality_classifier import quality_scores
from homestage.llm.quality_outliers import quality_rules
from homestage.llm.repeated_bytes import suffix_array_dedup
from homestage.llm.suffix_trees import substring_dedup
from homestage.llm.token_counts import token_length_histogram
from homestage.runtime import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    edited,
    prose,
)
from tests.support.frames import frame, collect_dicts

PER_ROW_JOBS = [
    substring_dedup,
    quality_scores,
    benchmark_contamination,
    language_predictions,
    language_model_scores,
    quality_rules,
    suffix_array_dedup,
    near_dedup,
]


def write_input_tables(
    spark, input_dir, documents: list, labels=(), benchmark=()
) -> str:
    make_corpus(spark, documents).write.parquet(f"{input_dir}/documents.parquet")
    frame(spark, SCHEMAS["labels"], labels).write.parquet(f"{input_dir}/labels.parquet")
    frame(spark, SCHEMAS["benchmark"], benchmark).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def run_all_jobs(spark, input_dir: str) -> dict:
    jobs = [corpus_pipeline.run, source_mix, token_length_histogram, *PER_ROW_JOBS]
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: collect_dicts(job(spark, input_dir)), jobs))
        )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = [prose(rng, 150) for _ in range(100)]
    shared_text = prose(rng, 60)
    benchmark_item = prose(rng, 30)
    unique_text = prose(rng, 100)
    injected = [
        prose(rng, 99).replace(" ", "### "),
        None,
        clean[0],
        edited(rng, clean[1], 1),
    ]
    injected += [
        f"{prose(rng, 100)} {shared_text}",
        f"{unique_text}\n{shared_text}",
        f"{prose(rng, 100)} {benchmark_item}",
    ]
    rows = [
        {"text": text, "source": f"s{n % 4}", "n_chars": len(text or "")}
        for n, text in enumerate(clean + injected)
    ]
    rows += [{**rows[5], "doc_id": 5}, {"doc_id": None, "text": clean[2]}]
    input_dir = write_input_tables(
        spark, tmp_path, rows, benchmark=[(0, benchmark_item)]
    )

    documents_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = []
    original = collect_by_doc_id(documents_df)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102, 103}, set(), {106}]
    ):
        input_dtypes = documents_df.dtypes
        documents_df = stored(stage(spark, documents_df, input_dir), "stage")
        results.append(collect_by_doc_id(documents_df))
        assert (
            documents_df.dtypes == input_dtypes
            and set([original, *results][-2]) - set(results[-1]) == dropped_ids
        )
    changed = {
        doc_id: (row["text"], row["n_chars"])
        for doc_id, row in results[-1].items()
        if row != original[doc_id]
    }
    assert changed == {105: (f"{unique_text}\n", len(unique_text) + 1)}

    ordered_rows = collect_dicts(
        corpus_pipeline.STAGES[-1][1](spark, documents_df, input_dir)
    )
    positions = [row["position"] for row in ordered_rows]
    assert positions == sorted(set(positions)) and len(ordered_rows) == pytest.approx(
        102, abs=4
    )
    assert all(
        row["text"] == results[-1][row["doc_id"]]["text"] for row in ordered_rows
    )


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    input_dir = write_input_tables(spark, tmp_path, ["a b", "c"], benchmark=[(0, "c")])
    command_line.main(
        [
            "benchmark_contamination",
            "--data",
            input_dir,
            "--output",
            f"{input_dir}/result",
        ]
    )
    assert collect_by_doc_id(
        spark.read.parquet(f"{input_dir}/result").where("contaminated")
    ).keys() == {1}


def test_jobs_return_empty_results_for_empty_tables(spark, tmp_path):
    assert not any(
        run_all_jobs(spark, write_input_tables(spark, tmp_path, [])).values()
    )


def test_jobs_handle_nulls_and_duplicate_rows(spark, tmp_path):
    text = prose(random.Random(1), 80)
    duplicate_row = {"doc_id": 2**62, "text": text, "lang": "aa"}
    null_id_row = {"doc_id": None, "text": text}
    documents = [
        *EDGE_CASE_TEXTS,
        duplicate_row,
        duplicate_row,
        null_id_row,
        {"doc_id": None},
    ]
    labels = [(2**62, 1, None), (2**62, 1, None), (None, 1, 0), (3, None, None)]
    results = run_all_jobs(
        spark,
        write_input_tables(
            spark, tmp_path, documents, labels, [(None, "One"), (1, None)]
        ),
    )
    duplicates = {
        job: [row for row in results[job] if row["doc_id"] == 2**62]
        for job in [*PER_ROW_JOBS, source_mix]
    }
    for job in PER_ROW_JOBS:
        assert (
            len(results[job]) == len(documents)
            and duplicates[job][0] == duplicates[job][1]
        ), job.__name__
    assert (
        duplicates[substring_dedup][0]["n_removed"]
        == duplicates[suffix_array_dedup][0]["n_removed"]
        == 0
    )
    assert (
        all(row["kept"] for row in results[near_dedup])
        and len(duplicates[source_mix]) == 1
    )
    assert [
        row["doc_id"] for row in results[benchmark_contamination] if row["contaminated"]
    ] == [3]
    assert results[token_length_histogram][0]["total_documents"] == len(documents)
    assert [row["doc_id"] for row in results[corpus_pipeline.run]] == [2**62]
