"""Run a corpus query over a data folder: `python -m tillfold.llm --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillfold.catalog import get_package_queries
from tillfold.session import build_session
from tillfold.sinks.outputs import save


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show its first rows, or write the full result to `<output>/<name>`."""
    queries = get_package_queries("llm")
    query_help = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        "tillfold.llm", epilog=query_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="folder to write into")
    args = parser.parse_args(argv)
    result_df = queries[args.name](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        save(result_df, f"{args.output}/{args.name}")
    else:
        result_df.show()


if __name__ == "__main__":
    main()
