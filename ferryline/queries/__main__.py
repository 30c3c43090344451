"""Run one query on an export, and show its first rows or write the full result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ferryline.queries.catalog import QUERIES
from ferryline.session import create_session_builder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    help_lines = (
        f"  {name:32}{query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m ferryline.queries",
        description=__doc__,
        epilog="queries:\n" + "\n".join(help_lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    parser.add_argument("folder", help="folder of <table>.parquet; only read")
    parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    parser.add_argument(
        "--model-folder", help="where predict_sync_failure finds or stores its model"
    )
    args = parser.parse_args(argv)
    if args.model_folder and args.query != "predict_sync_failure":
        parser.error(f"{args.query} has no model")
    query_kwargs = {"model_folder": args.model_folder} if args.model_folder else {}

    spark = spark or create_session_builder(f"ferryline {args.query}").getOrCreate()
    result = QUERIES[args.query](spark, args.folder, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
