"""Run one of the corpus queries over a folder of tables, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from tillhouse.cli import get_module_queries
from tillhouse.llm import queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    options = parser.parse_args(argv)
    queries_by_name[options.query](
        build_session(options.master), options.data
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
