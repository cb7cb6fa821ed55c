"""Command-line interface for the corpus jobs: ``python -m axlewise.llm <job> --data FOLDER``."""

import argparse
from collections.abc import Sequence

from axlewise.llm import jobs
from axlewise.session import build_session
from axlewise.sources.sinks import Output, write_output

JOBS = (
    jobs.rate_quality,
    jobs.rate_toxicity,
    jobs.deduplicate_documents,
    jobs.deduplicate_passages,
    jobs.deduplicate_embeddings,
    jobs.report_contamination,
    jobs.pack_documents,
    jobs.shard_documents,
    jobs.archive_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``."""
    parser = argparse.ArgumentParser(
        prog="axlewise.llm", description="Prepare a text corpus on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder with one <table>.parquet per table"
        )
        subparser.add_argument(
            "--output", help="new folder for the result, in place of the console"
        )
    args = parser.parse_args(argv)
    write_output(
        args.job(build_session(f"axlewise-{args.job.__name__}"), args.data),
        Output(args.output),
    )


if __name__ == "__main__":
    main()
