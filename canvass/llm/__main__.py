"""Run a ready-made corpus query and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from canvass.llm import queries
from canvass.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.filter_interactions,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.sentencepiece_round_trip,
    queries.packed_pieces,
    queries.benchmark_matches,
    queries.top_inner_products,
    queries.nearest_neighbours,
    queries.warc_round_trip,
    queries.url_verdicts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="python -m canvass.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names it"
        )
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
