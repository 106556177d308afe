"""Apply a corpus operator to a directory of Parquet tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tellerlens.llm.queries import QUERIES


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("python -m tellerlens.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        command = commands.add_parser(query.__name__, help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument("folder", help="the folder that holds <table>.parquet")
        command.add_argument(
            "--output", help="a new folder for the answer; default: print a few"
        )
    options = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    result = options.query(spark, options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
