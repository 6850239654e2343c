"""Streaming event-time windows that either drop late records or upsert revised results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tidewheel.operators.windows import window_sums
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import WINDOW_US
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.sources.deliveries import hourly
from tidewheel.sources.records import get_timestamped_records
from tidewheel.sources.tables import READINGS
from tidewheel.streaming.replay import replay
from tidewheel.streaming.runner import MicroBatch, append_to_file_sink, for_each_batch
from tidewheel.streaming.windows import group_by_watermarked_window

CLOSED_WINDOWS = Output(
    "closed_windows", "window_us bigint, parity bigint, n bigint, total bigint"
)
REVISED_WINDOWS = VersionedTable(
    "windows",
    f"{CLOSED_WINDOWS.schema}, first_total bigint, n_revisions bigint",
    ["window_us", "parity"],
)


@job
def sum_until_watermark(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    window_us: int = WINDOW_US,
    delay_us: int = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Emit each window's sum per parity once the watermark has passed it, and drop late records.

    The watermark is the maximum event time of earlier micro-batches minus the delay, so the first
    micro-batch drops nothing. State is limited to three rows per open window.
    """
    records = get_timestamped_records(READINGS.read_stream(spark, readings))
    windows = group_by_watermarked_window(
        records, "event_us", window_us, ["parity"], delay_us=delay_us
    )
    sums = windows.agg(expr("count(*) AS n"), expr("sum(v) AS total"))
    return append_to_file_sink(
        sums, output, CLOSED_WINDOWS, every, max_state_partitions=32
    )


@query
def watermarked_window_sums_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 4-second window sums finalized by a zero-delay watermark in an hourly replay."""
    output = replay(spark, sum_until_watermark, data_dir, [READINGS], hourly)
    return CLOSED_WINDOWS.read(spark, output)


@job
def revise_window_sums(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    window_us: int = WINDOW_US,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of sums per window and parity, upserting as late records arrive."""

    def process_batch(batch: MicroBatch) -> None:
        join_keys = list(REVISED_WINDOWS.keys)
        batch_sums = window_sums(
            batch.rows, "event_us", window_us, ["parity"], more="1", amount="v"
        )
        updated_sums = batch_sums.join(
            batch.state(REVISED_WINDOWS, batch_sums), join_keys, "left"
        ).selectExpr(
            *join_keys,
            "coalesce(n, 0) + more AS n",
            "coalesce(total, 0) + amount AS total",
            "coalesce(first_total, amount) AS first_total",
            "coalesce(n_revisions + 1, 0) AS n_revisions",
        )
        batch.upsert(REVISED_WINDOWS, updated_sums)

    records = get_timestamped_records(READINGS.read_stream(spark, readings))
    return for_each_batch(
        records.select("event_us", "parity", "v"), output, process_batch, every
    )


@query
def late_window_upserts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 4-second window's sum, initial sum and revision count after an hourly replay."""
    output = replay(spark, revise_window_sums, data_dir, [READINGS], hourly)
    return REVISED_WINDOWS.read(spark, output)
