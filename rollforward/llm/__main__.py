"""Run one text query from the command line and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollforward.llm import queries
from rollforward.session import build_session

QUERIES = (
    queries.toxicity_scores,
    queries.mixing_rates,
    queries.exact_duplicate_groups,
    queries.chat_examples,
    queries.piece_round_trips,
    queries.frequent_line_removals,
    queries.near_duplicate_components,
    queries.url_verdicts,
    queries.repeated_passage_removals,
    queries.quality_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rollforward.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.replace("%", "%%"),
            description=query.__doc__,
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--data", required=True, help="the folder of tables")
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
    flags = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"rollforward {flags.query.__name__}"
    )
    flags.query(spark, flags.data).write.parquet(flags.output)


if __name__ == "__main__":
    main()
