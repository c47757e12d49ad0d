"""Command-line entry point: ``python -m cartcast.llm <job> --data <folder> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from cartcast import llm
from cartcast.cli import build_parser, run_job
from cartcast.llm import jobs

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected corpus job."""
    args = vars(build_parser(JOBS, llm, _add_folder).parse_args(argv))
    run_job(JOBS[args["job"]], args["data"], args)


def _add_folder(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--data", required=True, metavar="DIR", help="folder of <table>.parquet"
    )


if __name__ == "__main__":
    main()
