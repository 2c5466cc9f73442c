"""CLI for the corpus jobs. Each job reads a directory of tables and writes its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from groundtime.llm import (
    alignment,
    chat,
    decontamination,
    duplicates,
    licenses,
    negatives,
    privacy,
    quality,
    sharding,
    tokens,
    toxicity,
)
from groundtime.runtime.session import build_session

JOBS = {
    "filter": quality.write_typical,
    "score": quality.write_scores,
    "deduplicate": duplicates.write_deduplicated,
    "decontaminate": decontamination.write_decontaminated,
    "sanitise": privacy.write_sanitised,
    "licenses": licenses.write_license_report,
    "count": tokens.write_token_counts,
    "pack": tokens.write_sequences,
    "shard": sharding.write_shards,
    "chat": chat.write_examples,
    "toxicity": toxicity.write_toxicity,
    "detoxify": toxicity.write_detoxified,
    "negatives": negatives.write_triples,
    "align": alignment.write_alignment,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = ArgumentParser(
        prog="groundtime.llm", description="Spark jobs that prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--tables", required=True, help="folder of <table>.parquet"
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.tables, args.output
    )


if __name__ == "__main__":
    main()
