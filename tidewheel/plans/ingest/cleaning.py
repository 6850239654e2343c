"""Parse, validate and deduplicate input for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tidewheel.functions.frames import parse_frame
from tidewheel.operators.joins import join_lookup_table
from tidewheel.plans.catalog import job, query
from tidewheel.session import new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sources.deliveries import by_seq
from tidewheel.sources.records import to_records
from tidewheel.sources.tables import FEEDS, RAW_FRAMES, READINGS
from tidewheel.streaming.duplicates import deduplicate_stream
from tidewheel.streaming.replay import run_until_caught_up, replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch, for_each_change

DEFAULT_VALUE_BOUND = 100

PARSED_FRAMES = Output(
    "records",
    "frame_id bigint, feed_id bigint, arrival_ts timestamp, event_us bigint, v bigint",
)
QUARANTINED_FRAMES = Output("quarantine", f"{RAW_FRAMES.schema}, status string")
CHECKED_READINGS = Output(
    "checked",
    f"{READINGS.schema}, verdict string, section string",
    partition_by=["section"],
)
DEDUPLICATED_READINGS = Output("readings", READINGS.schema)


@job
def parse_frames(
    spark: SparkSession, raw_frames: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Parse a stream of text frames into typed records and quarantine malformed frames."""

    def process_batch(batch: MicroBatch) -> None:
        frames_df = batch.cached(batch.rows)
        batch.append_split(
            frames_df, "status = 'ok'", PARSED_FRAMES, QUARANTINED_FRAMES
        )

    stream_df = RAW_FRAMES.read_stream(spark, raw_frames, any_order=True)
    parsed_df = stream_df.withColumn("frame", parse_frame("payload"))
    return for_each_batch(
        parsed_df.selectExpr("* EXCEPT (frame)", "frame.*"),
        output,
        process_batch,
        every,
    )


@query
def ingest_raw_frames_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frame with its parse status and, if parsing succeeded, its event time and value."""
    output = run_until_caught_up(spark, parse_frames, data_dir, RAW_FRAMES)
    parsed_df = PARSED_FRAMES.read(spark, output).withColumn("status", lit("ok"))
    frames_df = parsed_df.unionByName(
        QUARANTINED_FRAMES.read(spark, output), allowMissingColumns=True
    )
    return frames_df.select("frame_id", "feed_id", "status", "event_us", "v")


def with_verdict(readings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add ``verdict``: the first validation rule that the reading fails, or ``ok``."""
    bounds_df = feeds.selectExpr(
        "feed_id", f"coalesce(value_bound, {DEFAULT_VALUE_BOUND}) AS bound"
    )
    verdict_expr = """
        CASE WHEN bound IS NULL THEN 'unknown_feed'
             WHEN v IS NULL THEN 'no_value'
             WHEN v < 0 OR v >= bound THEN 'out_of_range'
             WHEN event_ts IS NULL THEN 'no_time'
             ELSE 'ok' END AS verdict"""
    return join_lookup_table(readings, bounds_df, ["feed_id"]).selectExpr(
        *readings.columns, verdict_expr
    )


@job
def check_readings(
    spark: SparkSession, readings: str, feeds: str, output: str
) -> DataFrame:
    """Validate readings and write them to the ``clean`` and ``quarantine`` partitions in one pass."""
    validated_df = with_verdict(
        READINGS.read(spark, readings), FEEDS.read(spark, feeds)
    )
    partition_expr = expr("IF(verdict = 'ok', 'clean', 'quarantine')")
    return CHECKED_READINGS.replace(
        validated_df.withColumn("section", partition_expr), output
    )


@query
def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the result of validating its feed, value range and timestamp."""
    input_paths = READINGS.path(data_dir), FEEDS.path(data_dir)
    validated_df = check_readings(spark, *input_paths, new_scratch_dir(spark))
    return validated_df.selectExpr("seq", "feed_id", "bigint(v) AS v", "verdict")


@job
def drop_redelivered(
    spark: SparkSession, readings: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Deduplicate a stream of readings, keeping the first delivery of each record.

    A resent record gets a new ``seq``, so the deduplication key is run, event time and value.
    Records without an event time can only be identified by ``seq``. Duplicates may arrive
    arbitrarily late, so keys are never evicted from the state store.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.append(DEDUPLICATED_READINGS, batch.rows)

    stream_df = READINGS.read_stream(spark, readings).withColumn(
        "unstamped_seq", expr("IF(event_ts IS NULL, seq, NULL)")
    )
    deduplicated_df = deduplicate_stream(
        stream_df, ["run_id", "event_ts", "v", "unstamped_seq"], "seq"
    )
    return for_each_change(deduplicated_df, output, process_batch, every)


@query
def drop_redelivered_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first delivery of each record."""
    output = replay(spark, drop_redelivered, data_dir, [READINGS], by_seq)
    return to_records(DEDUPLICATED_READINGS.read(spark, output)).drop(
        "arrival_us", "parity"
    )
