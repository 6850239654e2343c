"""Streaming window aggregations by arrival time.

Input must be in ``arrival_ts`` order. A window is finalized once a later one starts; until then,
its rows are written to the ``batch=open`` output partition. Records that arrive after their window
is finalized are routed to ``out_of_turn/records``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.functions.aggregators import (
    moments,
    seeded_sum,
    squaring_checksum,
    combine_aggregators,
)
from tidewheel.functions.time import HOUR, SECOND
from tidewheel.functions.values import add_seed
from tidewheel.operators.blocks import Blocks, split_into_blocks
from tidewheel.operators.folds import concat_values_in_chunks, concat_values
from tidewheel.operators.rows import union_with_label
from tidewheel.operators.running import Sum
from tidewheel.operators.sums import sum_by_key
from tidewheel.operators.windows import with_window
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import SUM_SEED, WINDOW_US
from tidewheel.sinks.outputs import Output
from tidewheel.sources.deliveries import by_arrival
from tidewheel.sources.records import get_records_with_value
from tidewheel.sources.tables import READINGS
from tidewheel.streaming.keyed import update_running_sums
from tidewheel.streaming.replay import replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch
from tidewheel.streaming.windows import (
    update_window_aggregates,
    buffer_window_records,
    update_window_totals,
)

SOURCE_VALUES = Output("src", "window_us bigint, parity bigint, i bigint")
SUMS = Output("sum", SOURCE_VALUES.schema)
SEEDED_SUMS = Output("sum2", SOURCE_VALUES.schema)
ALL_VALUES = Output("all", "window_us bigint, parity bigint, vs string")
VALUE_LISTS = Output(
    "value_lists", "window_us bigint, parity bigint, n bigint, vs string"
)
VALUE_BLOCKS = Output(
    "value_blocks",
    "window_us bigint, parity bigint, block_no bigint, n bigint, vs string",
)
FOLDS = Output(
    "folds", "window_us bigint, parity bigint, seeded_total bigint, digest string"
)
RUNNING_TOTALS = Output(
    "running_totals",
    "window_us bigint, parity bigint, total bigint, running_total bigint",
)
HOURLY_MOMENTS = Output(
    "moments",
    "feed_id bigint, hour_us bigint, n bigint, mean_v double, variance_v double",
)


def _read_windowed_records(
    spark: SparkSession, readings: str, window_us: int, *extra_cols: str
) -> DataFrame:
    records = get_records_with_value(READINGS.read_stream(spark, readings))
    return with_window(records, "arrival_us", window_us).select(
        "window_us", *extra_cols, "seq", "v"
    )


def _partition_in_seq_order(windowed_records: DataFrame) -> Blocks:
    return split_into_blocks(
        windowed_records, ["window_us", "parity", "is_open"], ["seq"]
    )


@job
def aggregate_parity_windows(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    window_us: int = WINDOW_US,
    seed: int = SUM_SEED,
    every: str | None = None,
) -> StreamingQuery:
    """Write the records and their sum, seeded sum and ordered values per window and parity.

    All four outputs share a single read of each micro-batch. Sums are pre-aggregated before the
    shuffle. Each value list is a single row, so use ``block_window_values`` for very large windows.
    """

    def process_batch(batch: MicroBatch) -> None:
        windowed_records = buffer_window_records(batch, "open_window", batch.rows)
        sums = batch.cached(
            sum_by_key(windowed_records, ["window_us", "parity", "is_open"], i="v")
        )
        value_lists = batch.cached(
            concat_values(_partition_in_seq_order(windowed_records), "v")
        )
        batch.append(
            SOURCE_VALUES, windowed_records.where("is_new").withColumnRenamed("v", "i")
        )
        batch.append_closed(SUMS, sums)
        batch.append_closed(SEEDED_SUMS, sums.withColumn("i", add_seed("i", seed)))
        batch.append_closed(ALL_VALUES, value_lists.withColumnRenamed("text", "vs"))

    records = _read_windowed_records(spark, readings, window_us, "parity")
    return for_each_batch(records, output, process_batch, every)


@query
def parity_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records and their aggregates per 4-second window and parity, labelled by output."""
    output = replay(spark, aggregate_parity_windows, data_dir, [READINGS], by_arrival)
    tables = SOURCE_VALUES, SUMS, SEEDED_SUMS, ALL_VALUES
    return union_with_label(
        "name", {table.name: table.read(spark, output) for table in tables}
    )


@job
def list_window_values(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    window_us: int = 30 * SECOND,
    every: str | None = None,
) -> StreamingQuery:
    """Collect each window's values into one ordered list per parity."""

    def process_batch(batch: MicroBatch) -> None:
        blocks = _partition_in_seq_order(
            buffer_window_records(batch, "open_window", batch.rows)
        )
        value_lists = batch.cached(concat_values(blocks, "v", n=Sum("1")))
        batch.append_closed(VALUE_LISTS, value_lists.withColumnRenamed("text", "vs"))

    records = _read_windowed_records(spark, readings, window_us, "parity")
    return for_each_batch(records, output, process_batch, every)


@query
def window_value_lists_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered values per 30-second window and parity."""
    output = replay(spark, list_window_values, data_dir, [READINGS], by_arrival)
    return VALUE_LISTS.read(spark, output)


@job
def block_window_values(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    window_us: int = 30 * SECOND,
    block_size: int = 100,
    every: str | None = None,
) -> StreamingQuery:
    """Write ordered values per window and parity in numbered chunks of at most ``block_size``."""

    def process_batch(batch: MicroBatch) -> None:
        blocks = _partition_in_seq_order(
            buffer_window_records(batch, "open_window", batch.rows)
        )
        chunks = batch.cached(concat_values_in_chunks(blocks, "v", block_size))
        column_renames = {"piece_no": "block_no", "text": "vs"}
        batch.append_closed(VALUE_BLOCKS, chunks.withColumnsRenamed(column_renames))

    records = _read_windowed_records(spark, readings, window_us, "parity")
    return for_each_batch(records, output, process_batch, every)


@query
def window_value_blocks_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered values per 30-second window and parity, up to 100 per row."""
    output = replay(spark, block_window_values, data_dir, [READINGS], by_arrival)
    return VALUE_BLOCKS.read(spark, output)


@job
def fold_windows(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    window_us: int = WINDOW_US,
    seed: int = SUM_SEED,
    every: str | None = None,
) -> StreamingQuery:
    """Compute a seeded sum and a checksum per window and parity, as user-defined aggregates.

    Each is defined only by its initial value, update step and finalizer.
    """

    def process_batch(batch: MicroBatch) -> None:
        aggregator = combine_aggregators(seeded_sum(seed), squaring_checksum(seed))
        order_cols = ["arrival_us", "seq"]
        aggregates = update_window_aggregates(
            batch, "open_window", batch.rows, ["parity"], order_cols, "v", aggregator
        )
        batch.append_closed(FOLDS, aggregates)

    records = _read_windowed_records(spark, readings, window_us, "parity", "arrival_us")
    return for_each_batch(records, output, process_batch, every)


@query
def window_fold_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seeded sum and checksum per 4-second window and parity."""
    return FOLDS.read(
        spark, replay(spark, fold_windows, data_dir, [READINGS], by_arrival)
    )


@job
def accumulate_window_sums(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    window_us: int = WINDOW_US,
    every: str | None = None,
) -> StreamingQuery:
    """Sum values per window and parity, and maintain a running total across windows."""

    def process_batch(batch: MicroBatch) -> None:
        sums = update_window_totals(
            batch, "open_window", batch.rows, ["parity"], total="v"
        )
        is_closed = "NOT is_open"
        totals = update_running_sums(
            batch,
            "totals",
            sums,
            ["parity"],
            "window_us",
            settled=is_closed,
            running_total="total",
        )
        batch.append_closed(RUNNING_TOTALS, totals.rows)

    records = _read_windowed_records(spark, readings, window_us, "parity").drop("seq")
    return for_each_batch(records, output, process_batch, every)


@query
def window_running_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and inclusive running total per 4-second window and parity."""
    output = replay(spark, accumulate_window_sums, data_dir, [READINGS], by_arrival)
    return RUNNING_TOTALS.read(spark, output)


@job
def describe_feeds_hourly(
    spark: SparkSession, readings: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Compute each feed's mean and variance per hour, as a user-defined aggregate."""

    def process_batch(batch: MicroBatch) -> None:
        hourly_stats = update_window_aggregates(
            batch, "open_window", batch.rows, ["feed_id"], ["seq"], "v", moments()
        )
        column_renames = {
            "window_us": "hour_us",
            "mean": "mean_v",
            "variance": "variance_v",
        }
        batch.append_closed(
            HOURLY_MOMENTS, hourly_stats.withColumnsRenamed(column_renames)
        )

    records = _read_windowed_records(spark, readings, HOUR, "feed_id")
    return for_each_batch(records, output, process_batch, every)


@query
def window_moments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and variance of values per feed and hour."""
    output = replay(spark, describe_feeds_hourly, data_dir, [READINGS], by_arrival)
    return HOURLY_MOMENTS.read(spark, output)
