"""Batch window aggregations over stored readings. Late records are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewheel.functions.time import DAY, HOUR, MINUTE, SECOND, window_start
from tidewheel.functions.values import add_seed
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.folds import concat_values
from tidewheel.operators.running import Sum
from tidewheel.operators.sums import sum_by_key
from tidewheel.operators.windows import rollup_window_sums, with_window
from tidewheel.plans.catalog import query
from tidewheel.plans.defaults import SUM_SEED, WINDOW_US
from tidewheel.sources.records import get_timestamped_records
from tidewheel.sources.tables import READINGS

ROLLUP_SIZES_US = (WINDOW_US, MINUTE, HOUR, DAY)


@query
def event_time_window_aggregates(
    spark: SparkSession,
    data_dir: str,
    *,
    window_us: int = WINDOW_US,
    seed: int = SUM_SEED,
) -> DataFrame:
    """Return the sum, seeded sum and ordered values per feed, parity and event-time window."""
    records = with_window(
        get_timestamped_records(READINGS.load(spark, data_dir)), "event_us", window_us
    )
    keys = ["feed_id", "parity", "window_us"]
    windows = concat_values(
        split_into_blocks(records, keys, ["seq"]), "v", total=Sum("v")
    )
    return windows.withColumn("seeded_total", add_seed("total", seed)).selectExpr(
        *keys, "total", "seeded_total", "text AS vs"
    )


@query
def window_rollup(
    spark: SparkSession, data_dir: str, *, seed: int = SUM_SEED
) -> DataFrame:
    """Return sums per parity in 4-second, 1-minute, 1-hour and 1-day event-time windows."""
    records = get_timestamped_records(READINGS.load(spark, data_dir))
    sums = rollup_window_sums(
        records, "event_us", ROLLUP_SIZES_US, ["parity"], n="1", total="v"
    )
    with_size_seconds = sums.selectExpr(
        f"size_us DIV {SECOND} AS size_s", "* EXCEPT (size_us)"
    )
    return with_size_seconds.withColumn("seeded_total", add_seed("total", seed))


def aggregate_event_and_arrival_windows(
    records: DataFrame, window_us: int
) -> DataFrame:
    """Compute counts and sums per window and parity, by both event time and arrival time.

    Records are pre-aggregated per pair of windows, so they are read and shuffled only once.
    """
    windowed_records = records.withColumns(
        {
            "by_event": window_start("event_us", window_us),
            "by_arrival": window_start("arrival_us", window_us),
        }
    )
    partial_sums = sum_by_key(
        windowed_records, ["by_event", "by_arrival", "parity"], n="1", total="v"
    )
    unpivot_expr = (
        "stack(2, true, by_event, false, by_arrival) AS (is_event, window_us)"
    )
    return sum_by_key(
        partial_sums.selectExpr("*", unpivot_expr),
        ["window_us", "parity"],
        event_n="IF(is_event, n, 0)",
        event_total="IF(is_event, total, 0)",
        arrival_n="IF(is_event, 0, n)",
        arrival_total="IF(is_event, 0, total)",
        both_n="IF(is_event AND by_event = by_arrival, n, 0)",
    )


@query
def event_vs_arrival_windows(
    spark: SparkSession, data_dir: str, *, window_us: int = WINDOW_US
) -> DataFrame:
    """Compare event-time and arrival-time windows to show the effect of switching between them."""
    return aggregate_event_and_arrival_windows(
        get_timestamped_records(READINGS.load(spark, data_dir)), window_us
    )
