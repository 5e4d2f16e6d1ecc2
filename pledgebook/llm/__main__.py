"""Command-line interface for the corpus jobs: ``python -m pledgebook.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pledgebook.llm import jobs
from pledgebook.session import build_session

_JOBS = (
    jobs.file_licenses,
    jobs.document_quality,
    jobs.near_duplicates,
    jobs.document_likelihoods,
    jobs.tokenized_corpus,
    jobs.nearest_embeddings,
    jobs.page_texts,
    jobs.packing_plan,
    jobs.benchmark_overlap,
    jobs.document_languages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a directory of input tables and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="pledgebook.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        command = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data", required=True, help="folder of <table>.parquet inputs"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        if job in (jobs.tokenized_corpus, jobs.packing_plan):
            command.add_argument("--tokenizer-dir", help="by default, $TOKENIZER_DIR")
        if job is jobs.tokenized_corpus:
            command.add_argument(
                "--token-dir", required=True, help="new folder for the ORC files"
            )
    options = vars(parser.parse_args(argv))
    job, data_dir, output_dir = map(options.pop, ("job", "data", "output"))
    spark = SparkSession.getActiveSession() or build_session()
    job(spark, data_dir, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
