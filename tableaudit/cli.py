"""Command-line interface with one subcommand per job, exposing the job's parameters as arguments and options."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from types import NoneType, UnionType
from typing import get_args

from tableaudit.periods import Period
from tableaudit.plans.catalog import discover_jobs
from tableaudit.session import build_session
from tableaudit.streaming.monitor import Monitor

# Read secrets from environment variables, because command-line arguments are visible in process listings.
SECRET_ENV_VARS = {
    "passphrase": "TABLEAUDIT_PASSPHRASE",
    "new_passphrase": "TABLEAUDIT_NEW_PASSPHRASE",
}
PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Period: Period.parse,
}


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run one job, and show or save its result. Failed checks are reported but do not affect the exit code."""
    parser = parser or build_parser()
    args = parser.parse_args(argv)
    job_kwargs = {}
    for parameter in _get_job_parameters(args.job):
        if env_var := SECRET_ENV_VARS.get(parameter.name):
            job_kwargs[parameter.name] = os.environ.get(env_var) or parser.error(
                f"{env_var} is not set"
            )
        elif parameter.name in args:
            job_kwargs[parameter.name] = getattr(args, parameter.name)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tableaudit").setLevel(logging.INFO)
    result = args.job(build_session(args.master), **job_kwargs)
    if isinstance(result, Monitor):
        result.start(args.every).awaitTermination()
        result = result.read()
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def build_parser(
    jobs: Mapping[str, Callable] | None = None,
    program: str = "tableaudit",
    program_description: str = "Audit large related tables on Apache Spark.",
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each of ``jobs``, which defaults to all discovered jobs."""
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to this new Parquet folder",
    )
    common.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=50,
        help="how many rows to print otherwise",
    )

    parser = argparse.ArgumentParser(prog=program, description=program_description)
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
        )
        command.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            _add_argument(command, parameter)
        if inspect.signature(job).return_annotation is Monitor:
            command.add_argument(
                "--every",
                metavar="INTERVAL",
                help='keep running, with a batch every "1 minute", say',
            )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _add_argument(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI argument for ``parameter``, unless it is a secret or its type cannot be parsed from a string."""
    param_type = parameter.annotation
    option = "--" + parameter.name.replace("_", "-")
    if isinstance(param_type, UnionType):
        [param_type] = set(get_args(param_type)) - {NoneType}
    if parameter.name == "as_of":
        command.add_argument(
            option,
            type=PARSERS[param_type],
            default=datetime.now(UTC),
            help="ISO time; default: now",
        )
    elif param_type is bool:
        command.add_argument(option, action="store_true")
    elif param_type == Sequence[int]:
        command.add_argument(
            option, type=int, nargs="+", default=parameter.default, metavar="N"
        )
    elif param_type == Sequence[str]:
        command.add_argument(
            option, nargs="+", default=parameter.default, metavar="NAME"
        )
    elif param_type not in PARSERS or parameter.name in SECRET_ENV_VARS:
        return
    elif parameter.default is parameter.empty:
        command.add_argument(parameter.name, type=PARSERS[param_type])
    else:
        command.add_argument(
            option,
            type=PARSERS[param_type],
            default=parameter.default,
            help="default: %(default)s",
        )
