"""Apply one corpus operator to the tables of a folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from lakeferry.catalog import get_area_queries
from lakeferry.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(
        prog="python -m lakeferry.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_area_queries("llm").items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument("--source", required=True, help="folder of input tables")
        subparser.add_argument("--output", required=True, help="new Parquet folder")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
