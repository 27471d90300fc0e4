"""Run one of the training-data queries on a dataset folder, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from meterhouse.query_index import discover_queries
from meterhouse.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries = {query.__name__: query for query in discover_queries(["llm"]).values()}
    parser = argparse.ArgumentParser(
        prog="python -m meterhouse.llm", description=__doc__
    )
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with a <table>.parquet for each input table",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    args = parser.parse_args(argv)
    queries[args.query](get_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
