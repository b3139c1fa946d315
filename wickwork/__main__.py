"""Run a job from the command line: ``python -m wickwork JOB SOURCE [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Mapping, Sequence
from fractions import Fraction
from types import UnionType

from wickwork.jobs import Job, get_all_jobs
from wickwork.session import start_session
from wickwork.sources.folders import Folder
from wickwork.strategy import Strategy

# Parsers for command-line option values, keyed by job parameter type.
_PARSERS = {
    str: str,
    int: int,
    float: float,
    Fraction: Fraction,
    dict: json.loads,
    Strategy: Strategy.from_json,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = vars(_parser(jobs or get_all_jobs()).parse_args(argv))
    job, master, output = (options.pop(name) for name in ("job", "master", "output"))
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig()
    logging.getLogger("wickwork").setLevel(logging.INFO)

    spark = start_session(master, spark_conf)
    result_df = job(spark, **options)
    if output:
        Folder(spark, output).write(result_df)
    else:
        result_df.show(truncate=False)


def _parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickwork", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="folder of the input tables; it is never changed"
        )
        subparser.add_argument(
            "--master", help="Spark master; default: as Spark is configured"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], help="Spark setting: KEY=VALUE"
        )
        subparser.add_argument(
            "--output", help="new folder for the result; default: show its start"
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a command-line option for each job parameter of a supported type, except ``source``."""
    type_hints = typing.get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        param_type = type_hints[name]
        if isinstance(param_type, UnionType):
            param_type = typing.get_args(param_type)[0]
        is_list = typing.get_origin(param_type) is Sequence
        param_type = (
            typing.get_args(param_type)[0]
            if is_list
            else typing.get_origin(param_type) or param_type
        )
        is_required = parameter.default is parameter.empty
        if name != "source" and param_type in _PARSERS:
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_PARSERS[param_type],
                nargs="*" if is_list else None,
                default=parameter.default,
                required=is_required,
                help=None if is_required else "default: %(default)s",
            )


if __name__ == "__main__":
    main()
