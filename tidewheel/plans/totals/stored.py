"""Per-key totals, value lists and checksums over stored readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel.functions.aggregators import checksum
from tidewheel.functions.values import (
    INT32_MAX,
    INT32_MIN,
    INT64_MAX,
    add_seed,
    wrap_to_int32,
)
from tidewheel.operators.blocks import Blocks, split_into_blocks
from tidewheel.operators.folds import fold, concat_values
from tidewheel.operators.running import Sum, with_running_aggregates
from tidewheel.operators.sums import sum_by_key
from tidewheel.plans.catalog import query
from tidewheel.plans.defaults import SUM_SEED
from tidewheel.sources.records import to_records, get_records_with_value
from tidewheel.sources.tables import READINGS


def _partition_in_event_order(
    records: DataFrame, key: str, distinct: bool = False
) -> Blocks:
    """Order each key's records by event time (nulls last), breaking ties by ``seq``."""
    sortable_records = records.selectExpr(
        "* EXCEPT (event_us)", f"coalesce(event_us, {INT64_MAX}) AS time"
    )
    return split_into_blocks(
        sortable_records, [key], ["time", "seq"], distinct=distinct
    )


@query
def feed_parity_totals(
    spark: SparkSession, data_dir: str, *, seed: int = SUM_SEED
) -> DataFrame:
    """Return the count, sum and seeded sum per feed and parity."""
    records = get_records_with_value(READINGS.load(spark, data_dir))
    totals = sum_by_key(records, ["feed_id", "parity"], n="1", total="v")
    return totals.withColumn("seeded_total", add_seed("total", seed))


@query
def parity_running_sum_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated records with a running sum per parity in event-time order."""
    records = get_records_with_value(READINGS.load(spark, data_dir)).drop(
        "feed_id", "run_id", "arrival_us"
    )
    blocks = _partition_in_event_order(records, "parity", distinct=True)
    return with_running_aggregates(blocks, total=Sum("v")).rows.select(
        "seq", "parity", "v", "total"
    )


@query
def run_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's values concatenated in event-time order."""
    blocks = _partition_in_event_order(
        to_records(READINGS.load(spark, data_dir)), "run_id"
    )
    value_lists = concat_values(blocks, "v", n=Sum("int(v IS NOT NULL)"))
    return value_lists.selectExpr("run_id", "n", "coalesce(text, '') AS vs")


@query
def ordered_fold_checksum(
    spark: SparkSession, data_dir: str, *, seed: int = SUM_SEED
) -> DataFrame:
    """Return an order-dependent checksum of each feed's values, for comparing replays."""
    records = get_records_with_value(READINGS.load(spark, data_dir))
    return fold(split_into_blocks(records, ["feed_id"], ["seq"]), "v", checksum(seed))


def count_overflows(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the records per key at which the running sum is outside the int32 range."""
    running_sums = with_running_aggregates(
        split_into_blocks(records, keys, ["seq"]), so_far=Sum("v")
    ).rows
    is_overflow = f"so_far NOT BETWEEN {INT32_MIN} AND {INT32_MAX}"
    return running_sums.groupBy(*keys).agg(
        expr("sum(v) AS total"),
        wrap_to_int32("sum(v)").alias("wrapped_total"),
        expr(f"count_if({is_overflow}) AS n_wrong"),
        expr(f"min(seq) FILTER (WHERE {is_overflow}) AS first_wrong_seq"),
    )


@query
def wraparound_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where an int32 running sum would first overflow, per feed and parity."""
    return count_overflows(
        get_records_with_value(READINGS.load(spark, data_dir)), ["feed_id", "parity"]
    )
