"""`python -m linkvox.llm QUERY TABLES OUTPUT` writes the result of a corpus query as a Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkvox.llm import queries
from linkvox.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkvox.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            cmd = subparsers.add_parser(name, help=query.__doc__.splitlines()[0])
            cmd.add_argument(
                "tables",
                help="the folder with documents.parquet and the other corpus tables",
            )
            cmd.add_argument("output", help="a folder that does not exist yet")
            cmd.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(
        SparkSession.getActiveSession() or build_session(parser.prog), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
