"""Run a predefined corpus query, and show or write the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from draftlens.llm import queries
from draftlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    available_queries = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
        and "data_dir" in inspect.signature(function).parameters
    }
    parser = argparse.ArgumentParser(
        prog="python -m draftlens.llm", description=__doc__
    )
    parser.add_argument("name", choices=available_queries)
    parser.add_argument("--input", required=True, help="folder of corpus tables")
    parser.add_argument("--output", help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    options = parser.parse_args(argv)
    result = available_queries[options.name](
        build_session(options.master), options.input
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
