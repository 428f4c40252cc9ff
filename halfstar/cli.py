"""Command-line interface: ``python -m halfstar list``, ``run <job>`` and ``study``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    diagnostics,
    effects,
    ingest,
    penalties,
    profiles,
    recommendations,
    refinements,
    scores,
    segments,
    serving,
    splits,
    study,
)
from halfstar.session import build_session
from halfstar.sources.scratch import discard_intermediates
from halfstar.sources.store import write_table
from halfstar.streaming import jobs as streaming_jobs

JOB_MODULES = (
    ingest,
    splits,
    profiles,
    effects,
    scores,
    penalties,
    diagnostics,
    serving,
    study,
    recommendations,
    refinements,
    segments,
    streaming_jobs,
)

# Register every public function in these modules whose first two parameters are (spark, data_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="halfstar", description="Analyze and predict star ratings with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job on a folder of site tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the site tables")
    run_parser.add_argument(
        "--output", help="folder in which to store the job's tables"
    )

    study_parser = subparsers.add_parser(
        "study",
        parents=[common_parser],
        help="run the whole analysis on two export files",
    )
    study_parser.add_argument(
        "--ratings",
        required=True,
        help="file or folder of user::movie::rating::time lines",
    )
    study_parser.add_argument(
        "--movies", required=True, help="file or folder of movie::title::genres lines"
    )
    study_parser.add_argument(
        "--output", required=True, help="folder for the stages; finished ones are kept"
    )
    study_parser.add_argument(
        "--report", action="store_true", help="end with the comparison of all models"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
            print(f"{name:28} {summary}")
        return

    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        _run(spark, args).show(args.show, truncate=60)
    finally:
        discard_intermediates(spark)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "study":
        analysis = study.Study(spark, args.ratings, args.movies, args.output)
        return analysis.model_report() if args.report else analysis.holdout_score()
    job = JOBS[args.job]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.data, args.output)
    result_df = job(spark, args.data)
    return (
        write_table(result_df, f"{args.output}/{args.job}")
        if args.output
        else result_df
    )
