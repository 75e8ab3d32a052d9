"""Run a built-in corpus query on a data directory and write the result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from spendlens.llm.queries import BUILTIN_QUERIES
from spendlens.plans.scratch import tidied
from spendlens.session import build_session, size_shuffles


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="spendlens.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in BUILTIN_QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, help="folder of NAME.parquet tables"
        )
        command.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = build_session()
    size_shuffles(spark, args.data)
    with tidied(spark):
        args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
