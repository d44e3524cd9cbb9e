"""Command-line interface: ``python -m tillbook <job> --source <location> [options]``.

Each job's options are generated from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillbook import streaming
from tillbook.errors import ReportNotFoundError, TillbookError
from tillbook.plans import audits, customers, facts, intake, merchants, models, reports
from tillbook.session import build_session

EXIT_FAILED, EXIT_USAGE, EXIT_NOT_FOUND = 1, 2, 3

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (
        intake,
        facts,
        reports,
        streaming,
        audits,
        merchants,
        customers,
        models,
    )
    for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    job_name, master, output_path, num_rows = map(
        options.pop, ["job", "master", "output", "show"]
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        result_df = JOBS[job_name](build_session(master), **options)
    except ReportNotFoundError as error:
        return _report_error(error, EXIT_NOT_FOUND)
    except TillbookError as error:
        return _report_error(error, EXIT_FAILED)
    except ValueError as error:
        return _report_error(error, EXIT_USAGE)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=80)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillbook", description="Merchant reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _session, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
        subparser.add_argument("--master", help="a Spark master such as 'local[*]'")
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
    return parser


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type, kwargs = parameter.annotation, {}
    if get_origin(arg_type) is UnionType:
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    if get_origin(arg_type) is Sequence:
        (arg_type,) = get_args(arg_type)
        kwargs["nargs"] = "+"
    if arg_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        kwargs["type"] = date.fromisoformat if arg_type is date else arg_type
    # A scheduled run must never fall back to a hardcoded default date.
    if parameter.default is parameter.empty or (arg_type is date and parameter.default):
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}


def _report_error(error: Exception, exit_code: int) -> int:
    print(f"tillbook: {error}", file=sys.stderr)
    return exit_code
