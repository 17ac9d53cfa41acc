"""CLI that runs one corpus job on a directory of tables and writes the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from standpipe.llm import jobs
from standpipe.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="standpipe.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            command = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            command.set_defaults(job=job)
            command.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
            command.add_argument(
                "--output", required=True, help="new folder for the result"
            )
    args = parser.parse_args(argv)
    args.job(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
