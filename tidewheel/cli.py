"""Run a job or a query by name.

Commands mirror the Python functions: locations are positional, and keyword parameters are options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, get_args, get_type_hints

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.plans.catalog import get_all_jobs, get_all_queries
from tidewheel.session import build_session
from tidewheel.sinks.outputs import Output, get_schema_ddl
from tidewheel.streaming.retention import obsolete_folders
from tidewheel.streaming.runner import stop_after_batch

STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)

# Help text by parameter. An unlisted positional parameter is the path to the table of that name.
_HELP = {
    "block_size": "the most ids or values in one row",
    "bound": "uniform values lie below this",
    "condition": "a SQL condition on a record",
    "constant": "the value to emit in every row",
    "counters": "the most words to keep in the state",
    "data_dir": "the folder that holds the tables, each as <name>.parquet",
    "delay_us": "how far the watermark stays behind the newest event time, in microseconds",
    "every": "the pace of micro-batches, such as '10 seconds'; with none, end with the input",
    "feeds": "the number of feeds that take turns",
    "fires": "the SQL condition on a record that makes it fire",
    "fraction": "the share of records to keep",
    "idle_us": "the silence after which a key is flushed, in microseconds",
    "interval_us": "the time between watermarks, in microseconds",
    "keep": "the weight that older examples keep with each new one",
    "length": "the number of values in a history",
    "limit": "the sum above which a group closes",
    "max_passes": "the most passes that a pair makes at a time",
    "max_rounds": "how often unfinished pairs are taken up",
    "model": "the output folder of the job that published the model",
    "n_rows": "the number of rows to generate",
    "one_in": "sample one in this many records",
    "output": "the folder for the output tables and, for a stream, its state and checkpoint",
    "pattern": "a regular expression that matches one word of lowercased text",
    "period": "the number of the period, from 1",
    "periods": "the number of a feed's periods above which a gap is a stall",
    "places": "the number of words to list",
    "prior_weight": "how strongly the fit is pulled towards the starting multiplier",
    "rows_per_batch": "the number of rows in each micro-batch",
    "seed": "the seed of a random choice, or the value from which an aggregate starts",
    "share": "the share of all words above which a word is reported",
    "text_files": "a folder of plain UTF-8 text files",
    "threshold": "the value that has to be exceeded",
    "unfinished": "the table of that name in the output folder of count_down",
    "weight": "the weight of each new value",
    "window_us": "the length of a window, in microseconds",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand for each job and each query."""
    parser = argparse.ArgumentParser(prog="tidewheel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="{job,query,obsolete}")
    job_parser = subparsers.add_parser(
        "job", help="run a job from input locations to an output folder"
    )
    _add_commands(job_parser, get_all_jobs(), _run_job)
    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of tables"
    )
    for command in _add_commands(query_parser, get_all_queries(), _run_query):
        command.add_argument(
            "--output", help="write the result here rather than show its start"
        )
    obsolete_parser = subparsers.add_parser(
        "obsolete", help="list the folders that a job no longer needs"
    )
    obsolete_parser.set_defaults(run=_print_lines, function=obsolete_folders)
    _add_parameters(obsolete_parser, obsolete_folders)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI. On invalid arguments, print the usage and exit before Spark starts."""
    arguments = vars(build_parser().parse_args(argv))
    run = arguments.pop("run")
    function = arguments.pop("function")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tidewheel").setLevel(logging.INFO)
    run(build_session(f"tidewheel {function.__name__}"), function, **arguments)


def _add_commands(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable], run: Callable
) -> list[argparse.ArgumentParser]:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, function in functions.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(run=run, function=function)
        _add_parameters(command, function)
    return list(subparsers.choices.values())


def _add_parameters(command: argparse.ArgumentParser, function: Callable) -> None:
    hints = get_type_hints(function)
    for name, parameter in inspect.signature(function).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            value_type, *_ = get_args(hints[name]) or [hints[name]]
            command.add_argument(
                f"--{name.replace('_', '-')}",
                type=value_type,
                default=parameter.default,
                help=f"{_HELP[name]} (default: %(default)s)",
            )
        elif name != "spark":
            command.add_argument(
                name, help=_HELP.get(name, f"the location of the table {name}")
            )


def _run_job(spark: SparkSession, job: Callable, **arguments: Any) -> None:
    with _stop_on_signal(spark):
        result = job(spark, **arguments)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()


def _run_query(
    spark: SparkSession, query: Callable, output: str | None, **arguments: Any
) -> None:
    result_df = query(spark, **arguments)
    if output is None:
        result_df.show()
    else:
        Output(query.__name__, get_schema_ddl(result_df)).replace(result_df, output)


def _print_lines(spark: SparkSession, function: Callable, **arguments: Any) -> None:
    for line in function(spark, **arguments):
        print(line)


@contextmanager
def _stop_on_signal(spark: SparkSession) -> Iterator[None]:
    """On SIGINT or SIGTERM, stop the active streams gracefully, or exit if there are none.

    Outputs are published only when complete, so the same command can safely be rerun.
    """

    def stop_streams() -> bool:
        streams = spark.streams.active
        for stream in streams:
            stop_after_batch(stream)
        return bool(streams)

    def handle_signal(signum: int, _frame: object) -> None:
        # This thread's Py4J connection is blocked in a call, so reach Spark from another thread.
        with ThreadPoolExecutor(1) as pool:
            if not pool.submit(stop_streams).result():
                sys.exit(128 + signum)

    previous_handlers = {
        signum: signal.signal(signum, handle_signal) for signum in STOP_SIGNALS
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
