"""Apply one of the corpus operators to a folder of Parquet tables."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from answerscape.llm import queries
from answerscape.session import build_session
from answerscape.sources.outputs import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query, and store its result under that name in the output folder."""
    parser = ArgumentParser(prog="python -m answerscape.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument("tables", help="folder of the input tables")
            subparser.add_argument("output", help="folder in which to store the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_table(
        args.query(build_session(), args.tables), args.output, args.query.__name__
    )


if __name__ == "__main__":
    main()
