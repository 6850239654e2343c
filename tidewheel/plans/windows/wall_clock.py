"""Streaming processing-time (wall-clock) windows, for records without a usable timestamp."""

from __future__ import annotations

import itertools
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.operators.rows import union_with_label
from tidewheel.operators.sums import sum_by_key
from tidewheel.operators.windows import with_window
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import WINDOW_US
from tidewheel.sinks.outputs import Output
from tidewheel.sources.deliveries import hourly
from tidewheel.sources.records import to_records, get_records_with_value
from tidewheel.sources.tables import READINGS
from tidewheel.streaming.replay import run_until_caught_up, replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch, stop_after_batch
from tidewheel.streaming.windows import update_window_totals

WALL_CLOCK_SUMS = Output(
    "window_sums", "window_us bigint, parity bigint, n bigint, total bigint"
)
FINAL_SUMS = Output("final_sums", WALL_CLOCK_SUMS.schema)

# Spark checkpoints this timestamp per micro-batch, so a retried batch falls into the same window.
_BATCH_TIME_US = "unix_micros(current_timestamp())"


@job
def sum_by_wall_clock(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    window_us: int = WINDOW_US,
    every: str | None = None,
) -> StreamingQuery:
    """Sum records per parity, windowed by the start time of their micro-batch.

    The latest window is written to ``batch=open`` immediately and finalized once a later one starts.
    """

    def process_batch(batch: MicroBatch) -> None:
        sums = update_window_totals(
            batch, "open_window", batch.rows, ["parity"], n="1", total="v"
        )
        batch.append_closed(WALL_CLOCK_SUMS, sums)

    records = get_records_with_value(READINGS.read_stream(spark, readings)).select(
        "parity", "v"
    )
    windowed_records = with_window(records, _BATCH_TIME_US, window_us)
    return for_each_batch(windowed_records, output, process_batch, every)


@query
def wall_clock_window_sums_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay readings and return counts and sums per 4-second processing-time window and parity."""
    output = replay(spark, sum_by_wall_clock, data_dir, [READINGS], hourly)
    return WALL_CLOCK_SUMS.read(spark, output)


@job
def close_windows_on_time(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    window_us: int = WINDOW_US,
    every: str | None = None,
) -> StreamingQuery:
    """Write each processing-time window's sums per parity when it ends, even without new input.

    The readings are unioned with a rate source that emits one row per second, so there is always a
    micro-batch to close a window. Without ``every``, the job runs until all ingested records are
    in closed windows.
    """
    batch_counter = itertools.count()
    drained_event = threading.Event()

    def process_batch(batch: MicroBatch) -> None:
        sum_exprs = {
            "taken_in": "source = 'readings'",
            "n": "v IS NOT NULL",
            "total": "v",
        }
        sums = update_window_totals(
            batch, "open_window", batch.rows, ["parity"], **sum_exprs
        )
        is_final = "NOT is_open AND n > 0"
        is_pending = "is_open AND taken_in > 0"
        any_final, any_pending = sums.selectExpr(
            f"any({is_final})", f"any({is_pending})"
        ).first()
        if any_final:
            batch.append(FINAL_SUMS, sums.where(is_final))
        # After a restart, the first batch may be a retry, with new input still to be processed.
        if next(batch_counter) and not any_pending:
            drained_event.set()

    sources = {
        "readings": to_records(READINGS.read_stream(spark, readings)).select(
            "parity", "v"
        ),
        "ticks": spark.readStream.format("rate")
        .option("numPartitions", 1)
        .load()
        .select(),
    }
    windowed_records = with_window(
        union_with_label("source", sources), _BATCH_TIME_US, window_us
    )
    streaming_query = for_each_batch(
        windowed_records, output, process_batch, every or "0 seconds"
    )
    while every is None and not streaming_query.awaitTermination(0.1):
        if drained_event.is_set():
            stop_after_batch(streaming_query)
    return streaming_query


@query
def timer_closed_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum per parity over all finalized windows after the stream drains."""
    windows = FINAL_SUMS.read(
        spark, run_until_caught_up(spark, close_windows_on_time, data_dir, READINGS)
    )
    return sum_by_key(windows, ["parity"], n="n", total="total")
