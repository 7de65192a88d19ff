"""Run a corpus job from the command line and write the result as Parquet.

python -m airtally.llm jaccard_join INPUT_FOLDER NEW_OUTPUT_FOLDER --width 5 --threshold 0.8
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from airtally.llm import jobs
from airtally.session import start_session
from airtally.sources import files

JOBS = (
    jobs.language_id,
    jobs.exact_dedup,
    jobs.jaccard_join,
    jobs.suffix_array_dedup,
    jobs.benchmark_decontamination,
    jobs.quality_scores,
    jobs.license_scan,
    jobs.source_mixture,
    jobs.warc_round_trip,
    jobs.chat_examples,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter that has a default."""
    parser = argparse.ArgumentParser(
        prog="airtally.llm",
        description="Apply a corpus operator to a folder of tables.",
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "input", help="a folder of Parquet tables, such as documents.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        for name, parameter in inspect.signature(job).parameters.items():
            if (default := parameter.default) is not parameter.empty:
                subparser.add_argument(
                    f"--{name}",
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``. Fail before processing any data if the output path already exists."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    input_path = options.pop("input")
    output_path = options.pop("output")
    spark = start_session(f"corpus-{job.__name__}")
    if files.glob_paths(spark, output_path):
        parser.error(f"{output_path} already exists")
    job(spark, input_path, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
