"""Keyed streaming triggers that fire on a value condition, a sum limit or an idle timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.functions.arrays import join_array
from tidewheel.functions.time import SECOND
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import FIRE_CONDITION
from tidewheel.sinks.outputs import Output
from tidewheel.sources.deliveries import by_arrival, by_seq
from tidewheel.sources.records import get_records_with_value
from tidewheel.sources.tables import READINGS
from tidewheel.streaming.histories import (
    update_capped_histories,
    update_unbounded_histories,
    sessionize,
    emit_and_purge_histories,
)
from tidewheel.streaming.keyed import segment_by_sum_limit, update_running_sums
from tidewheel.streaming.replay import replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch

RUN_KEYS = ["run_id", "parity"]
FEED_KEYS = ["feed_id", "parity"]

FIRINGS = Output(
    "firings", "run_id bigint, parity bigint, n bigint, seq bigint, history string"
)
CAPPED_FIRINGS = Output(
    "firings", "parity bigint, n bigint, seq bigint, history string"
)
PURGED_FIRINGS = Output(
    "firings",
    "feed_id bigint, parity bigint, firing_no bigint, seq bigint, n bigint, history string",
)
CLOSED_GROUPS = Output(
    "groups",
    "feed_id bigint, group_no bigint, first_seq bigint, last_seq bigint, n bigint, total bigint",
)
SESSIONS = Output(
    "stretches",
    "run_id bigint, parity bigint, first_us bigint, last_us bigint, n bigint, history string",
)


def _read_with_fire_flag(
    spark: SparkSession, readings: str, keys: list[str], fires: str
) -> DataFrame:
    """Stream the readings, adding a ``fires`` column with the result of the trigger condition."""
    records_df = get_records_with_value(READINGS.read_stream(spark, readings))
    return records_df.selectExpr(*keys, "seq", "v", f"({fires}) AS fires")


@job
def emit_histories(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    fires: str = FIRE_CONDITION,
    every: str | None = None,
) -> StreamingQuery:
    """Emit the full history of a run and parity whenever a record matches ``fires``.

    Input must arrive in ``seq`` order.
    """

    def process_batch(batch: MicroBatch) -> None:
        numbered = update_running_sums(
            batch, "lengths", batch.cached(batch.rows), RUN_KEYS, "seq", n="1"
        )
        batch.append(
            FIRINGS,
            update_unbounded_histories(batch, "pages", numbered, "v", "fires", ["seq"]),
        )

    return for_each_batch(
        _read_with_fire_flag(spark, readings, RUN_KEYS, fires),
        output,
        process_batch,
        every,
    )


@query
def threshold_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each value above 50, return the history of its run and parity, including that value."""
    return FIRINGS.read(
        spark, replay(spark, emit_histories, data_dir, [READINGS], by_seq)
    )


@job
def emit_recent_values(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    fires: str = FIRE_CONDITION,
    length: int = 20,
    every: str | None = None,
) -> StreamingQuery:
    """Emit the last ``length`` values with the same parity whenever a record matches ``fires``.

    Input must arrive in ``seq`` order. State and output per firing are bounded, so this suits keys
    that stay active indefinitely.
    """

    def process_batch(batch: MicroBatch) -> None:
        records_df = update_capped_histories(
            batch, "recent", batch.rows, ["parity"], "seq", "v", length
        )
        firings_df = records_df.where("fires").withColumn(
            "history", join_array("recent")
        )
        batch.append(CAPPED_FIRINGS, firings_df)

    return for_each_batch(
        _read_with_fire_flag(spark, readings, ["parity"], fires),
        output,
        process_batch,
        every,
    )


@query
def capped_threshold_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each value above 50, return the last 20 values with the same parity."""
    output = replay(spark, emit_recent_values, data_dir, [READINGS], by_seq)
    return CAPPED_FIRINGS.read(spark, output)


@job
def emit_and_clear_histories(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    fires: str = FIRE_CONDITION,
    every: str | None = None,
) -> StreamingQuery:
    """Emit and purge the history of a feed and parity whenever a record matches ``fires``.

    Each value is therefore emitted at most once. Input must arrive in ``seq`` order.
    """

    def process_batch(batch: MicroBatch) -> None:
        firings_df = emit_and_purge_histories(
            batch, "pending", batch.rows, FEED_KEYS, "seq", "v", "fires"
        )
        batch.append(PURGED_FIRINGS, firings_df)

    return for_each_batch(
        _read_with_fire_flag(spark, readings, FEED_KEYS, fires),
        output,
        process_batch,
        every,
    )


@query
def purging_threshold_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each value above 50, return the history of its feed and parity since the last firing."""
    output = replay(spark, emit_and_clear_histories, data_dir, [READINGS], by_seq)
    return PURGED_FIRINGS.read(spark, output)


@job
def group_by_sum(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    limit: int = 500,
    every: str | None = None,
) -> StreamingQuery:
    """Group each feed's consecutive records, closing a group once its sum exceeds ``limit``.

    Input must arrive in ``seq`` order.
    """

    def process_batch(batch: MicroBatch) -> None:
        groups_df = segment_by_sum_limit(
            batch, "open_groups", batch.rows, ["feed_id"], "seq", "v", limit
        )
        column_renames = {"first": "first_seq", "last": "last_seq"}
        batch.append(CLOSED_GROUPS, groups_df.withColumnsRenamed(column_renames))

    records_df = get_records_with_value(READINGS.read_stream(spark, readings))
    return for_each_batch(
        records_df.select("feed_id", "seq", "v"), output, process_batch, every
    )


@query
def sum_triggered_batches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's groups of consecutive records, closed as soon as the sum exceeds 500."""
    return CLOSED_GROUPS.read(
        spark, replay(spark, group_by_sum, data_dir, [READINGS], by_seq)
    )


@job
def flush_idle_histories(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    idle_us: int = 30 * SECOND,
    every: str | None = None,
) -> StreamingQuery:
    """Emit and purge the history of a run and parity once it is idle for longer than ``idle_us``.

    Input must be ordered by arrival time. Sessions that are still open are written to the
    ``batch=open`` output partition.
    """

    def process_batch(batch: MicroBatch) -> None:
        sessions = sessionize(
            batch,
            "open_stretches",
            batch.rows,
            RUN_KEYS,
            ("arrival_us", "seq"),
            "v",
            idle_us,
        )
        batch.append_closed(SESSIONS, sessions)

    records_df = get_records_with_value(READINGS.read_stream(spark, readings))
    return for_each_batch(
        records_df.drop("feed_id", "event_us"), output, process_batch, every
    )


@query
def idle_flush_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of each run and parity, split into sessions at gaps over 30 seconds."""
    output = replay(spark, flush_idle_histories, data_dir, [READINGS], by_arrival)
    return SESSIONS.read(spark, output)
