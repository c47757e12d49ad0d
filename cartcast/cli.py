"""Command-line interface: ``python -m cartcast <job> --data <folder> [options]``.

Any function in ``_JOB_PACKAGES`` whose first two parameters are ``(spark, source)`` is discovered
as a job. Its remaining parameters become command-line options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields, is_dataclass
from types import ModuleType, UnionType

from pyspark.sql import DataFrame

import cartcast
from cartcast.session import build_session
from cartcast.sources.tables import Inputs

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "plans",
    "history",
    "features",
    "evaluation",
    "models",
    "insights",
    "intake",
    "streaming",
)
_CSV_OPTIONS = {
    "basket_orders": "--orders-csv",
    "products": "--products-csv",
    "prior_lines": "--prior-lines-csv",
    "train_lines": "--train-lines-csv",
    "score_log": "--score-log-csv",
}


def find_jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by name, in module order."""
    jobs = {}
    for package in (
        importlib.import_module(f"cartcast.{name}") for name in _JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_local = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_local and list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "source",
                ]:
                    jobs[name] = member
    return jobs


def build_parser(
    jobs: Mapping[str, Job],
    package: ModuleType = cartcast,
    add_location_args: Callable[[argparse.ArgumentParser], None] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job.

    ``add_location_args`` overrides the default input path options, which cover the retail tables.
    """
    parser = argparse.ArgumentParser(package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        (add_location_args or _add_locations)(command)
        command.add_argument(
            "--result", metavar="DIR", help="new Parquet folder for the rows"
        )
        type_hints = typing.get_type_hints(job)
        for option in _get_job_options(job):
            command.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                **_get_argument_kwargs(type_hints[option.name]),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    jobs = find_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    csv_paths = {table: args[table] for table in _CSV_OPTIONS if args[table]}
    inputs = Inputs(args["data"], csv_paths, args["statistics"], args["models"])
    run_job(jobs[args["job"]], inputs, args)


def run_job(job: Job, inputs: object, args: Mapping[str, object]) -> None:
    """Run ``job`` with its parsed options, then write the result to Parquet or show a preview."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cartcast").setLevel(logging.INFO)
    result = job(
        build_session(), inputs, **{o.name: args[o.name] for o in _get_job_options(job)}
    )
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show(truncate=60)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_locations(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("locations")
    group.add_argument("--data", metavar="DIR", help="folder of <table>.parquet inputs")
    for table, flag in _CSV_OPTIONS.items():
        group.add_argument(
            flag, dest=table, metavar="PATH", help=f"{table} as headed CSV"
        )
    group.add_argument(
        "--statistics", metavar="DIR", help="stored history to build features from"
    )
    group.add_argument(
        "--models", metavar="DIR", help="folder of saved models, if not --data"
    )


def _get_argument_kwargs(type_hint: object) -> dict:
    """Return the ``add_argument`` keyword arguments for parsing a value of type ``type_hint``."""
    origin = typing.get_origin(type_hint)
    type_args = typing.get_args(type_hint)
    if origin is UnionType:
        return _get_argument_kwargs(type_args[0])
    if origin is Sequence:
        return _get_argument_kwargs(type_args[0]) | {"nargs": "+"}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if type_hint is bool:
        return {"action": "store_true"}
    if is_dataclass(type_hint):

        def parse_dataclass(text: str) -> object:
            try:
                return type_hint(**json.loads(text))
            except (TypeError, ValueError) as error:
                raise argparse.ArgumentTypeError(str(error)) from error

        keys = ", ".join(field.name for field in fields(type_hint))
        return {
            "type": parse_dataclass,
            "metavar": "JSON",
            "help": f"an object with any of: {keys}",
        }
    return {"type": type_hint, "help": "default: %(default)s"}
