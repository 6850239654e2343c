"""Record how far a streaming query's watermark lags behind wall-clock time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tidewheel.folders import FileSystem
from tidewheel.functions.time import MILLISECOND
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.publisher import Publisher
from tidewheel.streaming.runner import CHECKPOINT, get_last_committed_batch

LAG_METRICS = Output(
    "lag_metrics",
    "batch_id bigint, observed_us bigint, watermark_us bigint, lag_us bigint, n_rows bigint, "
    "n_state_rows bigint, duration_ms bigint",
)

_PROGRESS_COLUMNS = (
    "batch_id",
    "observed_ms",
    "watermark_ms",
    "n_rows",
    "n_state_rows",
    "duration_ms",
)


def record_lag(
    spark: SparkSession,
    query: StreamingQuery,
    output: str,
    shift_us: int,
    poll_seconds: int = 2,
) -> None:
    """Append a row to ``LAG_METRICS`` for each micro-batch of ``query`` until it terminates.

    The lag is the batch's end time minus its watermark. Lag and watermark are null until the query
    has a watermark. If a progress report was missed, for example because the job was killed, the
    row is recovered from the checkpoint, using the batch's start time and with null counts.

    Args:
        shift_us: the offset that the query adds to event times before passing them to Spark.
    """
    publisher = Publisher(spark, output)
    partitions = FileSystem(spark, output).names(f"{output}/{LAG_METRICS.name}/batch=*")
    last_recorded_id = max(
        (int(name.partition("=")[2]) for name in partitions), default=-1
    )
    last_committed_id = get_last_committed_batch(spark, output)
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(poll_seconds)
        # Idle queries also report progress, but without an addBatch duration.
        reports = {
            progress.batchId: progress
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        }
        pending_ids = range(
            last_recorded_id + 1, max([last_committed_id, *reports]) + 1
        )
        if not pending_ids:
            continue
        rows = [
            (
                _extract_progress_metrics(reports[n])
                if n in reports
                else _read_logged_batch_times(spark, output, n)
            )
            for n in pending_ids
        ]
        table = pa.table(
            [pa.array(column, pa.int64()) for column in zip(*rows)], _PROGRESS_COLUMNS
        )
        metrics = spark.createDataFrame(table).selectExpr(
            "*",
            f"observed_ms * {MILLISECOND} AS observed_us",
            f"nullif(watermark_ms, 0) * {MILLISECOND} - {shift_us:d} AS watermark_us",
            "observed_us - watermark_us AS lag_us",
        )
        last_recorded_id = pending_ids[-1]
        publisher.publish(LAG_METRICS.batch(metrics.coalesce(1), last_recorded_id))


def _extract_progress_metrics(progress: StreamingQueryProgress) -> tuple[int, ...]:
    return (
        progress.batchId,
        _parse_epoch_ms(progress.timestamp) + progress.batchDuration,
        _parse_epoch_ms(progress.eventTime["watermark"]),
        progress.numInputRows,
        sum(operator.numRowsTotal for operator in progress.stateOperators),
        progress.batchDuration,
    )


def _read_logged_batch_times(
    spark: SparkSession, output: str, batch_id: int
) -> tuple[int | None, ...]:
    """Read a batch's timestamp and watermark from the offset log, unless its entry was purged."""
    offset_path = f"{output}/{CHECKPOINT}/offsets/{batch_id}"
    batch_times = None, None
    if FileSystem(spark, offset_path).exists(offset_path):
        reader = spark.read.schema("batchTimestampMs bigint, batchWatermarkMs bigint")
        batch_times = reader.json(offset_path).dropna().first()
    return batch_id, *batch_times, None, None, None


def _parse_epoch_ms(timestamp: str) -> int:
    return int(np.datetime64(timestamp.removesuffix("Z"), "ms").astype(np.int64))
