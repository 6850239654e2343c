"""Run a corpus report over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tidewheel.llm.queries import REPORTS
from tidewheel.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected report."""
    parser = argparse.ArgumentParser(
        prog="python -m tidewheel.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        summary = report.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            report.__name__, help=summary.replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = build_session(f"tidewheel {args.report.__name__}")
    args.report(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
