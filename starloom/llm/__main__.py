"""Run a corpus job on the tables in a folder and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starloom.llm import queries
from starloom.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.exact_copy_groups,
        queries.near_copy_groups,
        queries.similar_embeddings,
        queries.repeated_passages,
        queries.toxicity_scores,
        queries.document_languages,
        queries.personal_data_spans,
        queries.document_licenses,
        queries.token_round_trip,
        queries.packing_layout,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m starloom.llm",
        description=__doc__,
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("folder")
    parser.add_argument("output", help="a new folder")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.job)
    JOBS[args.job](spark, args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
