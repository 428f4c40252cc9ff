"""Command-line interface: ``python -m halfstar.llm <job> --data <folder> --output <folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from halfstar.llm import jobs
from halfstar.session import build_session
from halfstar.sources.scratch import discard_intermediates
from halfstar.sources.store import write_table

JOBS = {
    job.__name__: job
    for job in (
        jobs.archived_pages,
        jobs.url_verdicts,
        jobs.page_texts,
        jobs.document_languages,
        jobs.near_duplicate_classes,
        jobs.similar_document_classes,
        jobs.repeated_passages,
        jobs.benchmark_overlap,
        jobs.personal_data_report,
        jobs.packed_pieces,
        jobs.nearest_embeddings,
        jobs.whitened_embeddings,
        jobs.conversation_repairs,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to the table ``<output>/<job>``."""
    parser = argparse.ArgumentParser(
        prog="halfstar.llm",
        description="Prepare a text corpus for training language models.",
        epilog="\n".join(
            f"{name:24} {inspect.getdoc(job).splitlines()[0]}"
            for name, job in JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the corpus tables")
    parser.add_argument(
        "--output", required=True, help="folder in which to store the job's tables"
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = JOBS[args.job]
    job_kwargs = (
        {"output_dir": args.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    try:
        write_table(
            job(spark, args.data, **job_kwargs), f"{args.output}/{args.job}"
        ).show(truncate=60)
    finally:
        discard_intermediates(spark)


if __name__ == "__main__":
    main()
