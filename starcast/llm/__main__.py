"""Run a predefined corpus query: ``python -m starcast.llm QUERY DATA_DIR [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from starcast.llm import queries
from starcast.session import build_session
from starcast.workspace import scratch_scope, write_table

QUERIES = {
    name: member
    for name, member in inspect.getmembers(queries, inspect.isfunction)
    if member.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and show its first rows."""
    parser = argparse.ArgumentParser(
        prog="starcast.llm",
        description="Prepare a text corpus with Apache Spark.",
        epilog="\n".join(
            f"{name:28}{inspect.getdoc(query)}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the names below"
    )
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument(
        "--output", help="new folder in which to keep the result as Parquet"
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or all local cores"
    )
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        result = QUERIES[args.query](spark, args.data_dir)
        (write_table(result, args.output) if args.output else result).show(truncate=40)


if __name__ == "__main__":
    main()
