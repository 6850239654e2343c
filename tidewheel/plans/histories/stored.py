"""Batch queries for threshold-triggered histories over stored readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel.functions.arrays import join_array
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.histories import emit_when
from tidewheel.operators.running import Sum, with_recent_values, with_running_aggregates
from tidewheel.plans.catalog import query
from tidewheel.plans.defaults import FIRE_CONDITION
from tidewheel.sources.records import get_records_with_value
from tidewheel.sources.tables import READINGS


@query
def threshold_history_backfill(
    spark: SparkSession, data_dir: str, *, fires: str = FIRE_CONDITION
) -> DataFrame:
    """Recompute the output of ``threshold_history_job`` in a single stateless batch."""
    records_df = get_records_with_value(READINGS.load(spark, data_dir))
    return emit_when(
        split_into_blocks(records_df, ["run_id", "parity"], ["seq"]),
        "v",
        fires,
        ["seq"],
    )


@query
def capped_threshold_history(
    spark: SparkSession, data_dir: str, *, fires: str = FIRE_CONDITION, length: int = 20
) -> DataFrame:
    """For each record matching ``fires``, return the last ``length`` values with the same parity.

    Unlike with unbounded histories, the output size is linear in the input size.
    """
    blocks = split_into_blocks(
        get_records_with_value(READINGS.load(spark, data_dir)), ["parity"], ["seq"]
    )
    firings_df = with_recent_values(blocks, "v", length, n=Sum("1")).rows.where(fires)
    return firings_df.select(
        "parity", "n", "seq", join_array("recent").alias("history")
    )


def compute_history_costs(
    records_df: DataFrame, keys: Sequence[str], fires: str
) -> DataFrame:
    """Count the values ``emit_when`` would buffer and emit per key, without building histories."""
    numbered = with_running_aggregates(
        split_into_blocks(records_df, keys, ["seq"]), place=Sum("1")
    )
    lengths_df = numbered.with_columns(emitted=f"IF({fires}, place, 0)").rows
    return lengths_df.groupBy(*keys).agg(
        expr("count(*) AS n"),
        expr("count_if(emitted > 0) AS n_firings"),
        expr("sum(emitted) AS n_emitted"),
        expr("count(*) - max(emitted) AS n_pending"),
    )


@query
def history_cost_report(
    spark: SparkSession, data_dir: str, *, fires: str = FIRE_CONDITION
) -> DataFrame:
    """Report how many values an unbounded history would emit per feed and parity."""
    records_df = get_records_with_value(READINGS.load(spark, data_dir))
    return compute_history_costs(records_df, ["feed_id", "parity"], fires)
