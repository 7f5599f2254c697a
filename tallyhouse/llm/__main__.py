"""Run a corpus query on a directory of Parquet tables, write the result and show its first rows."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyhouse.llm.queries import QUERIES, token_export
from tallyhouse.session import build_session
from tallyhouse.sinks.versions import publish


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        query_parser.set_defaults(query=query)
        query_parser.add_argument("tables", help="the folder of the Parquet tables")
        query_parser.add_argument("output", help="where to store the result")
    options = parser.parse_args(argv)

    query_kwargs = (
        {"output": f"{options.output}/corpus"} if options.query is token_export else {}
    )
    result_df = options.query(
        build_session(options.master), options.tables, **query_kwargs
    )
    publish(result_df, options.output).show(truncate=60)


if __name__ == "__main__":
    main()
