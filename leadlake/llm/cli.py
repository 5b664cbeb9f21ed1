"""Run a corpus job on a data directory and write the result as Parquet. Exits non-zero on error."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadlake.llm import queries
from leadlake.session import build_session
from leadlake.sources.files import list_names
from leadlake.sources.scratch import scratch_space

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "languages": queries.document_languages,
    "overlaps": queries.benchmark_overlaps,
    "quality": queries.document_quality,
    "chats": queries.formatted_chats,
    "rules": queries.rule_verdicts,
    "likelihoods": queries.document_likelihoods,
    "mix": queries.training_mix,
    "duplicates": queries.near_duplicate_groups,
    "repeats": queries.repeated_passages,
    "secrets": queries.secret_findings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="python -m leadlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="job")
    for name, job in JOBS.items():
        help_text = inspect.getdoc(job)
        _add_dir_arguments(
            subparsers.add_parser(name, help=help_text.replace("%", "%%"))
        )
    args = parser.parse_args(argv)
    _run_and_write(JOBS[args.name], args.data_dir, args.output_dir)


def run_job_cli(job: Job, argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run ``job``. Entry point for single-job scripts."""
    parser = _add_dir_arguments(
        argparse.ArgumentParser(description=inspect.getdoc(job))
    )
    args = parser.parse_args(argv)
    _run_and_write(job, args.data_dir, args.output_dir)


def _add_dir_arguments(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument(
        "data_dir", help="holds the input tables, each as <name>.parquet"
    )
    parser.add_argument("output_dir", help="a new folder, which gets the result")
    return parser


def _run_and_write(job: Job, data_dir: str, output_dir: str) -> None:
    spark = SparkSession.getActiveSession() or build_session(f"leadlake {job.__name__}")
    # Fail fast: the write also rejects a non-empty directory, but only after most of the job runs.
    if list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is in use. Give the result a new folder.")
    with scratch_space(spark):
        job(spark, data_dir).write.parquet(output_dir)
