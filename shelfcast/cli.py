"""Command-line interface: ``shelfcast JOB DATA_DIR [options]``.

A job's keyword-only parameters become its options. Fields of a dataclass parameter use dotted
names, as in ``--trees.max-depth 8``.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from shelfcast.catalog import JOBS, Jobs
from shelfcast.session import build_session
from shelfcast.sources.published import publish


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, optionally publish its result, and show the first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    job = jobs[args["job"]]
    job_kwargs = _build_job_kwargs(_get_keyword_defaults(job), args)
    result = job(build_session(args["master"]), args["data_dir"], **job_kwargs)
    if args["save"]:
        result = publish(result, args["save"])
    result.show(args["show"], truncate=40)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="publish the result at this path"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        _add_options(subparser, _get_keyword_defaults(job))
    return parser


def _get_keyword_defaults(job: Callable) -> dict[str, Any]:
    return dict(job.__kwdefaults__ or {})


def _add_options(
    parser: argparse.ArgumentParser, defaults: Mapping[str, Any], prefix: str = ""
) -> None:
    for name, default in defaults.items():
        if dataclasses.is_dataclass(default):
            _add_options(parser, vars(default), f"{prefix}{name}.")
        else:
            parser.add_argument(
                f"--{prefix}{name}".replace("_", "-"),
                dest=prefix + name,
                type=_get_option_parser(default),
                default=default,
                metavar="VALUE",
                help="default: %(default)s",
            )


def _build_job_kwargs(
    defaults: Mapping[str, Any], args: Mapping[str, Any], prefix: str = ""
) -> dict[str, Any]:
    return {
        name: (
            type(default)(**_build_job_kwargs(vars(default), args, f"{prefix}{name}."))
            if dataclasses.is_dataclass(default)
            else args[prefix + name]
        )
        for name, default in defaults.items()
    }


def _get_option_parser(default: object) -> Callable[[str], object]:
    """Choose a parser from the default value: ISO for dates, str for strings or None, else JSON."""
    if isinstance(default, date):
        return date.fromisoformat
    return str if default is None or isinstance(default, str) else json.loads
