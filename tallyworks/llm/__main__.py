"""`python -m tallyworks.llm QUERY DATA_DIR OUTPUT` applies a corpus operator to a directory of stored tables."""

import argparse
from collections.abc import Sequence

from tallyworks.catalog import collect_queries
from tallyworks.llm import queries
from tallyworks.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write its result to a new Parquet directory."""
    queries_by_name = collect_queries(queries)
    parser = argparse.ArgumentParser(
        prog="tallyworks.llm", description="Apply a corpus operator to stored tables."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args(argv)
    queries_by_name[options.query](
        build_session(f"tallyworks {options.query}"), options.data_dir
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
