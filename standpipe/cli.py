"""CLI with a SQL subcommand and one subcommand per job, exposing job parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from standpipe import plans, streaming
from standpipe.plans.views import register_folder_views
from standpipe.session import build_session
from standpipe.sources.exports import write_csv
from standpipe.sources.outputs import FolderInUseError, Outputs
from standpipe.sources.schemas import SchemaError

Job = Callable[..., DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return the public functions in the job packages that take `(spark, data_dir)`, by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(importlib.import_module(module.name), _is_job)
            jobs.update(member for member in members if not member[0].startswith("_"))
    return jobs


def build_arg_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    common_parser.add_argument(
        "--csv", metavar="FOLDER", help="export the result there instead"
    )
    common_parser.add_argument(
        "--conf", type=_setting, action="append", default=[], help="KEY=VALUE"
    )
    parser = argparse.ArgumentParser(
        prog="standpipe", description="Run a water survey job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        doc = inspect.getdoc(func)
        summary = doc.splitlines()[0]
        return subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=doc
        )

    command = add_command("sql", _run_sql)
    command.set_defaults(run=_run_sql)
    command.add_argument(
        "--input", required=True, action="append", help="folder; may be repeated"
    )
    command.add_argument("statement")
    for name, job in find_jobs().items():
        command = add_command(name, job)
        command.set_defaults(run=_run_job, job=job)
        command.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output", required=_writes_output(job), help="folder to store in"
        )
        for parameter in _get_job_parameters(job):
            _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print or export its result."""
    args = build_arg_parser().parse_args(argv)
    logging.basicConfig(format="standpipe: %(message)s")
    logging.getLogger("standpipe").setLevel(logging.INFO)
    try:
        result_df = args.run(build_session(settings=dict(args.conf)), args)
        if args.csv:
            write_csv(result_df, args.csv)
        elif args.show:
            result_df.show(args.show, truncate=60)
    except (SchemaError, FolderInUseError, AnalysisException) as error:
        print(f"standpipe: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job. If it writes no output itself, `--output` saves the result under the job name."""
    job = args.job
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if _writes_output(job):
        return job(spark, args.input, output_dir=args.output, **options)
    result_df = job(spark, args.input, **options)
    if args.output:
        return Outputs(spark, args.output).table(job.__name__).replace(result_df)
    return result_df


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL statement over the input tables, stored results and standard views."""
    register_folder_views(spark, *args.input)
    return spark.sql(args.statement)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def _writes_output(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [p for p in parameters if p.name not in ("spark", "data_dir", "output_dir")]


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if value_type is bool:
        command.add_argument(flag, action="store_true")
    else:
        command.add_argument(
            flag,
            type=value_type,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )
