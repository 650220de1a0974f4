"""Run one of the training-data jobs on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from topicsieve.llm import jobs
from topicsieve.session import start_session
from topicsieve.sources.folders import require_path_absent

JOBS = {
    job.__name__: job
    for job in (
        jobs.near_duplicates,
        jobs.license_matches,
        jobs.quality_verdicts,
        jobs.benchmark_leaks,
        jobs.toxicity_scores,
        jobs.pages_without_boilerplate,
        jobs.page_languages,
        jobs.source_mix,
        jobs.archive_pages,
        jobs.quality_scores,
        jobs.token_alignments,
        jobs.repeated_passages,
        jobs.benchmark_like_sample,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="topicsieve.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--archives", help="for archive_pages, a new folder for the WARC files"
    )
    args = parser.parse_args(argv)
    if args.archives and JOBS[args.job] is not jobs.archive_pages:
        parser.error(f"{args.job} writes no archives")
    spark = start_session()
    options = {"folder": args.archives} if args.archives else {}
    require_path_absent(spark, args.output)
    JOBS[args.job](spark, args.data, **options).write.parquet(args.output)


if __name__ == "__main__":
    main()
