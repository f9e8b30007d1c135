"""Run one text query on a corpus folder and save its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spreadloom.llm import queries
from spreadloom.menu import discover_queries
from spreadloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(prog="python -m spreadloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, query in discover_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus", help="the folder with the tables")
        subparser.add_argument("result", help="a new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.corpus).write.parquet(args.result)


if __name__ == "__main__":
    main()
