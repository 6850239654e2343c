"""Tumbling windows on a stream. A window is identified by its start time, ``window_us``.

Unordered input needs a watermark to close its windows. When rows arrive in window order, the first
row of a window closes all earlier windows, so only the latest one needs state. The functions for
ordered input return each micro-batch's windows with an ``is_open`` flag; see
:mod:`tidewheel.streaming.keyed` for their other arguments. Late records for a closed window are
routed to ``out_of_turn/records``, so no window is emitted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window

from tidewheel.functions.aggregators import Aggregator
from tidewheel.functions.time import YEAR_ONE_US
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.folds import accumulate, merge_accumulators, finished
from tidewheel.operators.sums import sum_by_key
from tidewheel.operators.windows import with_window
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.streaming.keyed import define_state_table, union_with_state
from tidewheel.streaming.runner import MicroBatch


def get_clock_shift(size_us: int) -> int:
    """Return the window-aligned offset that :func:`group_by_watermarked_window` adds to event times.

    Spark's watermark starts at the Unix epoch, so earlier events would otherwise be dropped as late.
    """
    return -(YEAR_ONE_US // size_us) * size_us


def group_by_watermarked_window(
    stream: DataFrame,
    time_col: str,
    size_us: int,
    keys: Sequence[str],
    *,
    delay_us: int = 0,
) -> GroupedData:
    """Group a stream by ``window_us`` and ``keys``, with a watermark on ``time_col``.

    Spark keeps the aggregates in its state store and evicts a window once the watermark has passed
    its end.

    Args:
        delay_us: how far the watermark lags behind the maximum event time seen.
    """
    timestamped = with_window(stream, time_col, size_us).withColumn(
        "_clock", expr(f"timestamp_micros({time_col} + {get_clock_shift(size_us):d}L)")
    )
    watermarked = timestamped.withWatermark("_clock", f"{delay_us:d} microseconds")
    return watermarked.groupBy(
        window("_clock", f"{size_us:d} microseconds"), "window_us", *keys
    )


def update_window_totals(
    batch: MicroBatch,
    state_name: str,
    records: DataFrame,
    keys: Sequence[str],
    **sums: str,
) -> DataFrame:
    """Sum each named integer expression per window and key."""
    group_cols = ["window_us", *keys]
    increments = records.selectExpr(
        *group_cols, *(f"bigint({sql}) AS {column}" for column, sql in sums.items())
    )
    state_table = define_state_table(state_name, increments)
    rows = increments.unionByName(batch.state(state_table))
    totals = batch.cached(
        sum_by_key(rows, group_cols, **{column: column for column in sums})
    )
    return _buffer_open_window(batch, state_table, totals, records)


def buffer_window_records(
    batch: MicroBatch, state_name: str, records: DataFrame
) -> DataFrame:
    """Return the batch's records, flagged ``is_new``, along with their windows' buffered records.

    Use this when the result depends on a sort order that may differ from the windows' time order.
    """
    state_table = define_state_table(state_name, records)
    rows = batch.cached(union_with_state(records, batch.state(state_table)))
    return _buffer_open_window(batch, state_table, rows, records)


def update_window_aggregates(
    batch: MicroBatch,
    state_name: str,
    records: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    aggregator: Aggregator,
) -> DataFrame:
    """Apply a user-defined aggregate per window and key, storing the open window's accumulators."""
    group_cols = ["window_us", *keys]
    state_table = define_state_table(
        state_name, records.select(*group_cols, aggregator.start.alias("acc"))
    )
    state = batch.state(state_table)
    if aggregator.add_all:
        batch_accumulators = records.groupBy(*group_cols).agg(
            aggregator.add_all(expr(value)).alias("acc")
        )
        accumulators = merge_accumulators(
            state, batch_accumulators, group_cols, aggregator
        )
    else:
        blocks = split_into_blocks(batch.cached(records), group_cols, order_cols)
        accumulators = accumulate(blocks, value, aggregator, state)
    windows = _buffer_open_window(
        batch, state_table, batch.cached(accumulators), records
    )
    return finished(windows, aggregator)


def _buffer_open_window(
    batch: MicroBatch, state_table: VersionedTable, rows: DataFrame, records: DataFrame
) -> DataFrame:
    """Flag the rows of the latest window as ``is_open`` and store them for the next batch.

    Rows older than the previously open window are dropped, and their ``records`` reported as late.
    """
    windows = rows.selectExpr("window_us", "bigint(NULL) AS held_us").union(
        batch.state(state_table).select("window_us", "window_us")
    )
    bounds = windows.agg(F.min("window_us"), F.max("held_us"), F.max("window_us"))
    earliest_window, previous_open_window, latest_window = bounds.first()
    if previous_open_window is not None and earliest_window < previous_open_window:
        batch.report_out_of_turn(
            "records", records.where(col("window_us") < previous_open_window)
        )
        rows = rows.where(col("window_us") >= previous_open_window)
    flagged = rows.withColumn("is_open", col("window_us") == lit(latest_window))
    batch.store(state_table, flagged.where("is_open"))
    return flagged
