"""Command-line interface: ``python -m tablegate <job> <directories> [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence

from tablegate.operators.verdicts import VerdictError
from tablegate.plans.catalog import Job, get_file_jobs_by_name, get_jobs_by_name
from tablegate.session import build_session

DIRECTORY_ARG_HELP = {
    "data_dir": "the folder that holds the input tables",
    "folder": "the folder that holds the input files",
    "root": "the folder to list",
    "landing": "the folder in which the stream's files arrive",
    "watch_landing": "the folder in which files of new watches arrive",
    "output": "the folder for the job's progress and results, the same on every run",
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run a built-in job, or one from ``jobs`` if given. Return exit code 1 if a strict job reports an error."""
    job_args = vars(
        _build_parser(jobs or get_jobs_by_name() | get_file_jobs_by_name()).parse_args(
            argv
        )
    )
    job, save_to, num_rows = (job_args.pop(name) for name in ("job", "save_to", "show"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablegate").setLevel(logging.INFO)
    try:
        result = job(build_session(), **job_args)
    except VerdictError as exc:
        print(exc, file=sys.stderr)
        return 1
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=60)
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablegate", description="Data readiness and data quality on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--save-to", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="else print this many rows of it"
        )
        _add_job_arguments(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add a positional argument per required directory, and an option per parameter with a scalar or None default."""
    _session, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        option = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            subparser.add_argument(
                parameter.name, help=DIRECTORY_ARG_HELP[parameter.name]
            )
        elif isinstance(default, bool):
            subparser.add_argument(
                option, default=default, action=argparse.BooleanOptionalAction
            )
        elif isinstance(default, (int, float, str)):
            subparser.add_argument(
                option, default=default, type=type(default), help="default: %(default)s"
            )
        elif default is None:
            subparser.add_argument(option)
