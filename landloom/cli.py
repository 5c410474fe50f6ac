"""Run a batch job from the command line."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from landloom.jobs import JOBS
from landloom.session import build_session
from landloom.sources.stored import output_table


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show the jobs and what each is for")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument(
        "data_dir", help="the folder with the input tables, as <table>.parquet"
    )
    run_parser.add_argument(
        "--output-dir",
        help="where to store the job's tables and result; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the night concerned, as yyyy-mm-dd; else today",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments, then list the available jobs or run the selected one."""
    args = _build_parser(jobs).parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = jobs[args.job]
    spark = build_session(args.master)
    job_params = inspect.signature(job).parameters
    result_df = job(
        spark,
        **{
            name: value
            for name, value in vars(args).items()
            if name in job_params and value
        },
    )
    if args.output_dir:
        table = output_table(spark, args.output_dir, f"{args.job}_result")
        print(f"{table.replace(result_df)} rows", *table.locations())
    else:
        result_df.show()
