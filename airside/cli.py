"""Command-line interface: ``python -m airside <job> <data_dir> [options]``. Options come from each job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_origin

from airside.jobs import Job, all_jobs
from airside.plans.synthetic.database import Sizes
from airside.session import build_session

_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Sizes: Sizes.parse,
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    value_type = next(
        (type_arg for type_arg in get_args(annotation) if type_arg is not NoneType),
        annotation,
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is inspect.Parameter.empty:
        parser.add_argument(parameter.name)
    elif Mapping in (get_origin(annotation), get_origin(value_type)):
        parser.add_argument(
            flag, type=json.loads, default=parameter.default, metavar="JSON"
        )
    elif value_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag,
            type=_PARSERS.get(value_type, value_type),
            nargs="+" if get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the airport-operations jobs."""
    parser = argparse.ArgumentParser(
        prog="airside", description="Data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job, and save or print its result."""
    jobs = jobs or all_jobs()
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airside").setLevel(logging.INFO)

    job = jobs[args.job]
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    result_df = job(build_session(f"airside {args.job}"), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
