"""Run a corpus query on a folder of tables, and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyard.llm import queries
from tallyard.session import build_session

_QUERIES = (
    queries.quality_classifier,
    queries.line_dedup,
    queries.minhash_dedup,
    queries.embedding_dedup,
    queries.decontamination,
    queries.pii_sanitization,
    queries.license_scan,
    queries.token_counts,
    queries.harmonic_packing,
    queries.warc_archive,
)


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tallyard.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one Spark is set up with"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.partition("\n")[0]
        )
        subparser.add_argument(
            "--tables", required=True, help="folder of Parquet corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the report"
        )
        subparser.set_defaults(query=query)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    given = parse()
    with build_session(master=given.master) as session:
        run(session, given)
