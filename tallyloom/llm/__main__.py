"""Apply one training-data operator to a folder of tables and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyloom.llm import queries
from tallyloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line. The output folder must not already exist."""
    parser = ArgumentParser(prog="python -m tallyloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("run_"):
            job_parser = commands.add_parser(
                name.removeprefix("run_"), help=job.__doc__
            )
            job_parser.add_argument("data_dir")
            job_parser.add_argument("output")
            job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
