"""Runs one of the corpus queries over a folder of tables, and stores its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pipekit.llm import queries
from pipekit.session import build_session

QUERIES = (
    queries.quality_verdicts,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.deduplicated_bytes,
    queries.deduplicated_passages,
    queries.simhash_groups,
    queries.benchmark_contamination,
    queries.packed_pieces,
    queries.training_shards,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query selected by the command-line arguments."""
    parser = argparse.ArgumentParser(prog="pipekit.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="QUERY")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=inspect.getdoc(query).splitlines()[0]
        )
        command.add_argument(
            "--data-dir",
            required=True,
            help="holds documents, labels and benchmark as NAME.parquet",
        )
        command.add_argument(
            "--save-to", required=True, help="a new folder for the result"
        )
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"pipekit {args.command}")
    args.query(spark, args.data_dir).write.parquet(args.save_to)


if __name__ == "__main__":
    main()
