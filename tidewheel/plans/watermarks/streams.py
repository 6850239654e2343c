"""Watermark lag monitoring for streaming queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.functions.values import PARITIES
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import FIRE_CONDITION, WATERMARK_INTERVAL_US, WINDOW_US
from tidewheel.plans.windows.event_time import sum_until_watermark
from tidewheel.sinks.outputs import Output
from tidewheel.sources.deliveries import by_seq, hourly
from tidewheel.sources.records import get_records_with_value
from tidewheel.sources.tables import READINGS
from tidewheel.streaming.histories import update_unbounded_histories
from tidewheel.streaming.keyed import update_source_watermarks
from tidewheel.streaming.monitor import LAG_METRICS, record_lag
from tidewheel.streaming.replay import replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch
from tidewheel.streaming.windows import get_clock_shift

_LAG_COLUMNS = "run_id bigint, parity bigint, n bigint, seq bigint, watermark_us bigint, lag_us bigint"
RECORD_LAGS = Output("record_lags", f"{_LAG_COLUMNS}, fires boolean")
LAGGED_FIRINGS = Output("firings", f"{_LAG_COLUMNS}, history string")


@job
def emit_histories_with_lag(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    fires: str = FIRE_CONDITION,
    interval_us: int = WATERMARK_INTERVAL_US,
    every: str | None = None,
) -> StreamingQuery:
    """Emit each record's watermark lag, and the value history for records matching ``fires``.

    Each run is a separate source with its own watermark. Histories are unbounded, so they include
    late records and those with a null event time. Input must be in ``seq`` order.
    """

    def process_batch(batch: MicroBatch) -> None:
        count_conditions = {
            f"n{index}": f"parity = {parity}" for index, parity in enumerate(PARITIES)
        }
        batch_df = batch.cached(batch.rows)
        watermarked = update_source_watermarks(
            batch,
            "watermarks",
            batch_df,
            ["run_id"],
            "seq",
            "event_us",
            interval_us,
            **count_conditions,
        )
        when_clauses = " ".join(
            f"WHEN {condition} THEN {count_col}"
            for count_col, condition in count_conditions.items()
        )
        lags = watermarked.with_columns(
            n=f"CASE {when_clauses} END", lag_us="arrival_us - watermark_us"
        )
        batch.append(RECORD_LAGS, lags.rows)
        by_parity = replace(lags, keys=("run_id", "parity"))
        output_cols = ["seq", "watermark_us", "lag_us"]
        firings = update_unbounded_histories(
            batch, "pages", by_parity, "v", "fires", output_cols
        )
        batch.append(LAGGED_FIRINGS, firings)

    records = get_records_with_value(READINGS.read_stream(spark, readings))
    flagged = records.selectExpr("* EXCEPT (feed_id)", f"({fires}) IS TRUE AS fires")
    return for_each_batch(flagged, output, process_batch, every)


@query
def watermarked_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's watermark and lag at arrival, plus its history if the trigger fired."""
    output = replay(spark, emit_histories_with_lag, data_dir, [READINGS], by_seq)
    non_firing_records = (
        RECORD_LAGS.read(spark, output).where("NOT fires").drop("fires")
    )
    return LAGGED_FIRINGS.read(spark, output).unionByName(
        non_firing_records, allowMissingColumns=True
    )


@job
def monitor_window_lag(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    delay_us: int = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``sum_until_watermark`` until it terminates, recording the lag of each micro-batch."""
    streaming_query = sum_until_watermark(
        spark, readings, output, delay_us=delay_us, every=every
    )
    record_lag(spark, streaming_query, output, get_clock_shift(WINDOW_US))
    return streaming_query


@query
def live_lag_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermark's lag behind the wall clock for each micro-batch of an hourly replay."""
    output = replay(spark, monitor_window_lag, data_dir, [READINGS], hourly)
    return LAG_METRICS.read(spark, output)
