"""CLI for running one operator on a corpus folder: ``python -m rollbook.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from rollbook.llm.reports import REPORTS
from rollbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected report as Parquet and show its first rows."""
    parser = argparse.ArgumentParser(
        prog="rollbook.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "--corpus", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the report"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)

    spark = build_session()
    args.report(spark, args.corpus).write.parquet(args.output)
    spark.read.parquet(args.output).show(truncate=40)


if __name__ == "__main__":
    main()
