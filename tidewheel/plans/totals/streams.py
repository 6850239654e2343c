"""Streaming running aggregates that emit one row per record. Input must be in ``seq`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.plans.catalog import job, query
from tidewheel.sinks.outputs import Output
from tidewheel.sources.deliveries import by_seq
from tidewheel.sources.records import get_records_with_value
from tidewheel.sources.tables import READINGS
from tidewheel.streaming.keyed import update_linear_recurrence, update_running_sums
from tidewheel.streaming.replay import replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch

PARITY_TOTALS = Output("totals", "seq bigint, parity bigint, v bigint, total bigint")
SMOOTHED_LEVELS = Output(
    "levels", "feed_id bigint, n bigint, seq bigint, smoothed double"
)


@job
def sum_by_parity(
    spark: SparkSession, readings: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Emit each record's running sum by parity, spreading the few keys across all tasks."""

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.cached(batch.rows)
        totals = update_running_sums(
            batch, "totals", batch_df, ["parity"], "seq", total="v"
        )
        batch.append(PARITY_TOTALS, totals.rows)

    records = get_records_with_value(READINGS.read_stream(spark, readings))
    return for_each_batch(
        records.select("seq", "parity", "v"), output, process_batch, every
    )


@query
def parity_running_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with the inclusive running sum for its parity."""
    return PARITY_TOTALS.read(
        spark, replay(spark, sum_by_parity, data_dir, [READINGS], by_seq)
    )


@job
def smooth_feeds(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    weight: float = 0.1,
    every: str | None = None,
) -> StreamingQuery:
    """Emit the per-feed exponential moving average for each record.

    The average is initialized to the feed's first value, and ``weight`` is the smoothing factor.
    """

    def process_batch(batch: MicroBatch) -> None:
        weighted_value = f"IF(n = 1, v, {weight}D * v)"
        levels = update_linear_recurrence(
            batch,
            "levels",
            batch.rows,
            ["feed_id"],
            "seq",
            keep=f"1 - {weight}D",
            smoothed=weighted_value,
        )
        batch.append(SMOOTHED_LEVELS, levels)

    records = get_records_with_value(READINGS.read_stream(spark, readings))
    return for_each_batch(
        records.select("feed_id", "seq", "v"), output, process_batch, every
    )


@query
def smoothed_level_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's row number and exponential moving average within its feed."""
    return SMOOTHED_LEVELS.read(
        spark, replay(spark, smooth_feeds, data_dir, [READINGS], by_seq)
    )
