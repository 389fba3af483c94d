"""Run one operator with default settings: ``python -m clickloom.llm <query> --input <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from clickloom.llm import queries
from clickloom.session import build_session
from clickloom.sources.workspace import tidy_workspace


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: query
        for name, query in functions
        if [*inspect.signature(query).parameters] == ["spark", "folder"]
    }
    parser = argparse.ArgumentParser(
        "clickloom.llm", description="Prepare text for language-model training."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the documents, pages or conversations",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    with tidy_workspace(spark):
        queries_by_name[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
