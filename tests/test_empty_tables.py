"""Test that every job handles empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from homestage.jobs import all_jobs
from homestage.sources.datasets import SCHEMAS


def test_only_summary_jobs_return_rows_for_empty_input(spark, sample_root, tmp_path):
    for name in SCHEMAS:
        schema = pq.read_schema(sample_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    jobs = all_jobs()
    with ThreadPoolExecutor(6) as pool:
        row_counts = dict(
            zip(
                jobs,
                pool.map(
                    lambda job: len(job(spark, str(tmp_path)).collect()), jobs.values()
                ),
            )
        )
    nonzero_counts = {name: count for name, count in row_counts.items() if count}
    table_report_counts = {
        "initial_load": 8,
        "transform_and_stage": 8,
        "compact_warehouse": 8,
        "merge_registered_tables": 24,
    }
    assert nonzero_counts == {**table_report_counts, "approx_market_counts": 1}
