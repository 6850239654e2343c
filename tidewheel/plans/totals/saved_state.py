"""Resuming from the totals and histories that a previous deployment saved per feed and parity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tidewheel.functions.arrays import join_array, last_elements, collect_ordered_list
from tidewheel.operators.rows import get_top_n_per_key
from tidewheel.operators.sums import sum_by_key
from tidewheel.plans.catalog import job, query
from tidewheel.session import new_scratch_dir
from tidewheel.sinks.claims import record_or_verify_fingerprint
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.publisher import Publisher
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.sources.deliveries import by_seq
from tidewheel.sources.records import get_records_with_value
from tidewheel.sources.tables import READINGS, SAVED_STATE
from tidewheel.streaming.keyed import update_running_sums
from tidewheel.streaming.replay import replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch

KEYS = ["feed_id", "parity"]
MAX_RECENT_VALUES = 20

RESUMED_TOTALS = Output(
    "totals", "feed_id bigint, parity bigint, n bigint, seq bigint, total bigint"
)
KEY_STATE = VersionedTable(
    "key_state",
    "feed_id bigint, parity bigint, total bigint, n bigint, recent array<bigint>, "
    "first_period bigint, last_period bigint",
    KEYS,
)


def _get_latest_saved_state(snapshots: DataFrame) -> DataFrame:
    """Return each key's latest snapshot, with null totals as 0 and null history values dropped."""
    return get_top_n_per_key(snapshots, KEYS, "state_id DESC", 1).selectExpr(
        "feed_id",
        "bigint(parity) AS parity",
        "coalesce(total, 0) AS total",
        "coalesce(array_compact(history), array()) AS history",
    )


@job
def resume_sums(
    spark: SparkSession,
    readings: str,
    saved_state: str,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Emit a running sum per feed and parity that starts from the saved totals.

    The first micro-batch copies those totals into the job's own state. They are not read again,
    so they can be deleted after that batch. Readings must arrive in ``seq`` order.
    """

    def process_batch(batch: MicroBatch) -> None:
        def load_initial_state() -> DataFrame:
            snapshots = SAVED_STATE.read(batch.spark, saved_state)
            return _get_latest_saved_state(snapshots).selectExpr("*", "0L AS n")

        totals = update_running_sums(
            batch,
            "totals",
            batch.rows,
            KEYS,
            "seq",
            opening=load_initial_state,
            n="1",
            total="v",
        )
        batch.append(RESUMED_TOTALS, totals.rows)

    records = get_records_with_value(READINGS.read_stream(spark, readings))
    return for_each_batch(
        records.select(*KEYS, "seq", "v"), output, process_batch, every
    )


@query
def resume_running_sum_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's per-key row number and running sum, resumed from the saved total."""

    def start_query(spark: SparkSession, readings: str, output: str) -> StreamingQuery:
        return resume_sums(spark, readings, SAVED_STATE.path(data_dir), output)

    return RESUMED_TOTALS.read(
        spark, replay(spark, start_query, data_dir, [READINGS], by_seq)
    )


def _build_initial_state(snapshots: DataFrame) -> DataFrame:
    return (
        _get_latest_saved_state(snapshots)
        .withColumn("recent", last_elements("history", MAX_RECENT_VALUES))
        .selectExpr("*", "size(history) AS n", "0 AS first_period", "0 AS last_period")
    )


def _compute_state_updates(
    state: DataFrame, records: DataFrame, period: int
) -> DataFrame:
    """Return the new state for keys in ``records``. Only their most recent values are shuffled."""
    recent_values = (
        get_top_n_per_key(records, KEYS, "seq DESC", MAX_RECENT_VALUES)
        .groupBy(*KEYS)
        .agg(collect_ordered_list("v", ["seq"]).alias("tail"))
    )
    increments = sum_by_key(records, KEYS, more="1", amount="v").join(
        recent_values, KEYS
    )
    return increments.join(state, KEYS, "left").withColumns(
        {
            "total": expr("coalesce(total, 0) + amount"),
            "n": expr("coalesce(n, 0) + more"),
            "recent": last_elements(
                "concat(coalesce(recent, array()), tail)", MAX_RECENT_VALUES
            ),
            "first_period": expr(f"coalesce(first_period, {period:d})"),
            "last_period": lit(period),
        }
    )


@job
def merge_period(
    spark: SparkSession,
    readings: str,
    saved_state: str,
    output: str,
    *,
    period: int = 1,
) -> DataFrame:
    """Merge one period's readings into a table with each key's total and recent values.

    The table is initialized from the saved state, and each period creates a new version. Merging
    a period is therefore idempotent, and a failed merge leaves the previous version intact.
    Rerunning a merged period with different readings raises an error.
    """
    merged_periods = KEY_STATE.versions(spark, output)
    if period < 1 or (
        period not in merged_periods and period < max(merged_periods, default=0)
    ):
        raise ValueError(
            f"cannot merge period {period}: periods count from 1 and go in order"
        )
    publisher = Publisher(spark, output)
    if not merged_periods:
        publisher.publish(
            KEY_STATE.snapshot(
                _build_initial_state(SAVED_STATE.read(spark, saved_state)), 0
            )
        )

    records = get_records_with_value(
        READINGS.read(spark, readings).where("feed_id IS NOT NULL")
    )
    record_or_verify_fingerprint(
        output, f"period-{period}", records, has_results=period in merged_periods
    )
    changes = _compute_state_updates(
        KEY_STATE.read(spark, output, before=period), records, period
    )
    publisher.publish(KEY_STATE.upsert(changes, output, period))
    return KEY_STATE.read(spark, output)


@query
def merge_saved_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's state and merge action after merging in the readings."""
    input_paths = READINGS.path(data_dir), SAVED_STATE.path(data_dir)
    action_expr = """
        CASE WHEN first_period > 0 THEN 'inserted' WHEN last_period > 0 THEN 'updated'
             ELSE 'kept' END AS merge_action"""
    state = merge_period(spark, *input_paths, new_scratch_dir(spark))
    return state.select(
        *KEYS, expr(action_expr), "total", "n", join_array("recent").alias("recent")
    )
