"""Batch scoring of stored readings: live scores by arrival time, final scores by event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewheel.operators.asof import asof_join
from tidewheel.operators.sums import sum_by_key
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import START_MULTIPLIER
from tidewheel.plans.scoring.updates import get_accepted_updates
from tidewheel.session import checkpointed, new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.sources.records import (
    to_records,
    get_timestamped_records,
    get_records_with_value,
)
from tidewheel.sources.tables import PARAM_UPDATES, READINGS

FINAL_SCORES = Output(
    "scores", "seq bigint, update_id bigint, multiplier bigint, score bigint"
)
LIVE_SCORES = VersionedTable(
    "live_scores",
    "seq bigint, event_us bigint, v bigint, live_score bigint, score bigint",
    ["seq"],
)
CORRECTIONS = Output(
    "corrections", "seq bigint, live_score bigint, final_score bigint, delta bigint"
)


def _join_updates_asof(
    records: DataFrame,
    param_updates: DataFrame,
    record_time_col: str,
    update_time_col: str,
) -> DataFrame:
    return asof_join(
        records,
        get_accepted_updates(param_updates),
        {"update_id": None, "multiplier": START_MULTIPLIER},
        data_order=(record_time_col, "seq"),
        update_order=(update_time_col, "update_id"),
    )


def with_update_asof_arrival(records: DataFrame, param_updates: DataFrame) -> DataFrame:
    """Add the latest ``update_id`` and ``multiplier`` received as of the record's arrival time."""
    return _join_updates_asof(records, param_updates, "arrival_us", "arrival_us")


def with_update_asof_event_time(
    records: DataFrame, param_updates: DataFrame
) -> DataFrame:
    """Add the latest ``update_id`` and ``multiplier`` issued as of the record's event time."""
    return _join_updates_asof(records, param_updates, "event_us", "issued_us")


@job
def backfill_scores(
    spark: SparkSession, readings: str, param_updates: str, output: str
) -> DataFrame:
    """Score stored readings with the multiplier in effect at their event time."""
    records = with_update_asof_event_time(
        to_records(READINGS.read(spark, readings)),
        PARAM_UPDATES.read(spark, param_updates),
    )
    return FINAL_SCORES.replace(
        records.selectExpr("*", "v * multiplier AS score"), output
    )


@query
def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its score and the update in effect at its event time."""
    input_paths = READINGS.path(data_dir), PARAM_UPDATES.path(data_dir)
    return backfill_scores(spark, *input_paths, new_scratch_dir(spark))


@job
def store_live_scores(
    spark: SparkSession, readings: str, param_updates: str, output: str
) -> DataFrame:
    """Store the arrival-time score of each distinct timestamped reading for later correction."""
    records = with_update_asof_arrival(
        get_timestamped_records(READINGS.read(spark, readings)),
        PARAM_UPDATES.read(spark, param_updates),
    )
    scores = records.selectExpr(
        "seq", "event_us", "v", "v * multiplier AS live_score"
    ).distinct()
    LIVE_SCORES.apply(scores.selectExpr("*", "live_score AS score"), output)
    return LIVE_SCORES.read(spark, output)


@job
def correct_live_scores(
    spark: SparkSession, param_updates: str, output: str
) -> DataFrame:
    """Reconcile the scores that ``store_live_scores`` wrote to ``output`` with event-time scores.

    Only rows with an incorrect stored score are updated, so the job is idempotent. All
    differences from the live scores are written to a corrections table.
    """
    stored = LIVE_SCORES.read(spark, output)
    rescored = with_update_asof_event_time(
        stored, PARAM_UPDATES.read(spark, param_updates)
    ).selectExpr(
        *stored.columns,
        "v * multiplier AS final_score",
        "v * multiplier - live_score AS delta",
    )
    affected = checkpointed(rescored.where("delta != 0 OR score != final_score"))
    corrections = CORRECTIONS.replace(affected.where("delta != 0"), output)
    rows_to_update = affected.where("score != final_score").drop("score")
    LIVE_SCORES.apply(rows_to_update.withColumnRenamed("final_score", "score"), output)
    return corrections


@query
def late_update_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections for live scores affected by a late-arriving reading or update."""
    updates_path = PARAM_UPDATES.path(data_dir)
    output = new_scratch_dir(spark)
    store_live_scores(spark, READINGS.path(data_dir), updates_path, output)
    return correct_live_scores(spark, updates_path, output)


def summarize_impact_by_update(
    records: DataFrame, param_updates: DataFrame
) -> DataFrame:
    """Aggregate live scores per accepted update, including updates that scored no records.

    The row with a null ``update_id`` represents the initial multiplier.
    """
    scored = with_update_asof_arrival(records, param_updates)
    keys = ["update_id", "multiplier"]
    initial_version = records.sparkSession.sql(
        f"SELECT NULL AS update_id, {START_MULTIPLIER} AS multiplier"
    )
    versions = get_accepted_updates(param_updates).select(*keys).union(initial_version)
    rows = scored.selectExpr(*keys, "1 AS n", "v").union(
        versions.selectExpr(*keys, "0", "0")
    )
    return sum_by_key(rows, keys, n="n", total_v="v").selectExpr(
        "*",
        "total_v * multiplier AS total_score",
        f"total_v * (multiplier - {START_MULTIPLIER}) AS lift",
    )


@query
def version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted update's score totals and lift over the initial multiplier."""
    records = get_records_with_value(READINGS.load(spark, data_dir))
    return summarize_impact_by_update(records, PARAM_UPDATES.load(spark, data_dir))
