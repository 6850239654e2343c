"""Copy and route records between directories with exactly-once delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.operators.rows import union_with_label
from tidewheel.plans.catalog import job, query
from tidewheel.session import new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sources.records import to_records
from tidewheel.sources.tables import READINGS
from tidewheel.streaming.replay import run_until_caught_up
from tidewheel.streaming.runner import MicroBatch, append_to_file_sink, for_each_batch

COPIED_READINGS = Output("readings", READINGS.schema)
ABOVE_THRESHOLD = Output("above", "seq bigint, v bigint, parity bigint")
REMAINING_RECORDS = Output("rest", ABOVE_THRESHOLD.schema)


@job
def export_readings(spark: SparkSession, readings: str, output: str) -> DataFrame:
    """Copy the readings table unchanged, overwriting any previous export."""
    return COPIED_READINGS.replace(READINGS.read(spark, readings), output)


@query
def batch_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exported readings, with timestamps in microseconds."""
    exported_df = export_readings(
        spark, READINGS.path(data_dir), new_scratch_dir(spark)
    )
    return to_records(exported_df).drop("parity")


@job
def relay_readings(
    spark: SparkSession, readings: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Forward each record in a stream of readings exactly once."""
    stream_df = READINGS.read_stream(spark, readings, any_order=True)
    return append_to_file_sink(stream_df, output, COPIED_READINGS, every)


@query
def stream_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, event time and value of each relayed reading."""
    relayed_df = COPIED_READINGS.read(
        spark, run_until_caught_up(spark, relay_readings, data_dir, READINGS)
    )
    return to_records(relayed_df).select("seq", "event_us", "v")


@job
def split_readings(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    condition: str = "v > 50",
    every: str | None = None,
) -> StreamingQuery:
    """Route streamed readings that match ``condition`` to ``above`` and all others to ``rest``."""

    def process_batch(batch: MicroBatch) -> None:
        batch.append_split(batch.rows, "is_above", ABOVE_THRESHOLD, REMAINING_RECORDS)

    records_df = to_records(READINGS.read_stream(spark, readings, any_order=True))
    flagged_df = records_df.selectExpr(
        "seq", "v", "parity", f"({condition}) AS is_above"
    )
    return for_each_batch(flagged_df, output, process_batch, every)


@query
def split_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its parity and the name of the branch it was routed to."""
    output = run_until_caught_up(spark, split_readings, data_dir, READINGS)
    return union_with_label(
        "name",
        {
            sink.name: sink.read(spark, output)
            for sink in (ABOVE_THRESHOLD, REMAINING_RECORDS)
        },
    )
