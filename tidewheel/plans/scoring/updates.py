"""Parameter update acceptance and multiplier validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull

from tidewheel.functions.draws import random_flag
from tidewheel.functions.values import INT64_MAX
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.running import Last, Min, Sum, with_running_aggregates
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import START_MULTIPLIER
from tidewheel.session import checkpointed, new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.sources.deliveries import iter_hourly_loads
from tidewheel.sources.tables import ARRIVAL_US, PARAM_UPDATES

ACCEPTANCE_SEED = 42

DECISIONS = Output(
    "decisions", "update_id bigint, val bigint, accepted boolean, multiplier bigint"
)
VALIDITY_INTERVALS = VersionedTable(
    "multiplier_versions",
    "update_id bigint, multiplier bigint, from_us bigint, to_us bigint",
    ["from_us"],
)


def with_accepted_flag(param_updates: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag that is true for about half of the updates with a non-null value."""
    has_value = expr("val IS NOT NULL")
    return param_updates.withColumn(
        "accepted", has_value & random_flag("update_id", ACCEPTANCE_SEED)
    )


def get_accepted_updates(param_updates: DataFrame) -> DataFrame:
    """Return ``update_id, issued_us, arrival_us, multiplier`` for the accepted updates."""
    accepted = with_accepted_flag(param_updates).where("accepted")
    return accepted.selectExpr(
        "update_id",
        "unix_micros(issued_ts) AS issued_us",
        f"{ARRIVAL_US} AS arrival_us",
        "bigint(val) AS multiplier",
    )


@job
def audit_updates(spark: SparkSession, param_updates: str, output: str) -> DataFrame:
    """Write each distinct update's acceptance decision and the resulting multiplier."""
    updates = PARAM_UPDATES.read(spark, param_updates).selectExpr(
        "update_id", f"{ARRIVAL_US} AS arrival_us", "val"
    )
    blocks = split_into_blocks(updates, [], ["arrival_us", "update_id"], distinct=True)
    decisions = with_running_aggregates(
        blocks.with_rows(with_accepted_flag(blocks.rows)),
        multiplier=Last("IF(accepted, val, NULL)"),
    )
    return DECISIONS.replace(
        decisions.rows.fillna({"multiplier": START_MULTIPLIER}), output
    )


@query
def update_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct update with its random acceptance flag and the resulting multiplier."""
    return audit_updates(spark, PARAM_UPDATES.path(data_dir), new_scratch_dir(spark))


def compute_changed_intervals(
    stored_intervals: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the validity intervals that accepted ``updates`` insert, close, split or replace.

    Stored intervals that end before the earliest update cannot change, so they are skipped.
    """
    new_intervals = updates.selectExpr(
        "update_id", "multiplier", "issued_us AS from_us"
    )
    min_from_us = new_intervals.agg(F.min("from_us")).scalar()
    affected = stored_intervals.where(
        coalesce(col("to_us") > min_from_us, isnull("to_us"))
    )
    candidates = affected.selectExpr("*", "update_id AS stored_id").unionByName(
        new_intervals, allowMissingColumns=True
    )

    # Deduplicate by start time, keeping the highest id. Only the initial interval has a null id,
    # and no other interval shares its start time.
    deduplicated = candidates.groupBy("from_us").agg(
        expr("max(update_id) AS update_id"),
        expr("coalesce(max_by(multiplier, update_id), max(multiplier)) AS multiplier"),
        expr("max(stored_id) AS stored_id"),
        expr("max(to_us) AS stored_to_us"),
    )

    # In descending start-time order, each interval ends at the previous row's start time.
    with_sort_key = checkpointed(
        deduplicated.selectExpr("*", f"coalesce(-from_us, {INT64_MAX}) AS age")
    )
    newest_first = split_into_blocks(with_sort_key, [], ["age"])
    intervals = with_running_aggregates(
        newest_first, to_us=Min("from_us", before=True)
    ).rows
    return intervals.where("NOT (update_id <=> stored_id AND to_us <=> stored_to_us)")


@job
def load_multiplier_versions(
    spark: SparkSession, param_updates: str, output: str
) -> DataFrame:
    """Merge updates into an SCD Type 2 table of multipliers in hourly batches.

    Updates are effective from their issue time, so a late-arriving one splits a stored interval.
    Reloading the same updates is a no-op.
    """
    if not VALIDITY_INTERVALS.versions(spark, output):
        initial_interval_sql = (
            f"NULL update_id, {START_MULTIPLIER} multiplier, NULL from_us, NULL to_us"
        )
        VALIDITY_INTERVALS.apply(spark.sql(f"SELECT {initial_interval_sql}"), output)
    updates = get_accepted_updates(PARAM_UPDATES.read(spark, param_updates))
    for _, hourly_updates in iter_hourly_loads(
        updates.where("issued_us IS NOT NULL"), "arrival_us"
    ):
        VALIDITY_INTERVALS.apply(
            compute_changed_intervals(
                VALIDITY_INTERVALS.read(spark, output), hourly_updates
            ),
            output,
        )
    return VALIDITY_INTERVALS.read(spark, output)


@query
def multiplier_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the multiplier versions numbered by effective time, with 0 for the initial value.

    Version numbers are not stored, because one late update would renumber all later versions.
    """
    intervals = load_multiplier_versions(
        spark, PARAM_UPDATES.path(data_dir), new_scratch_dir(spark)
    )
    numbered = with_running_aggregates(
        split_into_blocks(intervals, [], ["from_us"]), place=Sum("1")
    ).rows
    return numbered.selectExpr("place - 1 AS version_no", *intervals.columns)
