"""Run a corpus job on a data folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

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
from homestage.runtime import build_session

JOBS = (
    quality_rules,
    quality_scores,
    language_predictions,
    language_model_scores,
    near_dedup,
    substring_dedup,
    suffix_array_dedup,
    benchmark_contamination,
    token_length_histogram,
    source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m homestage.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
