"""Reports on out-of-order records and stalled sources, for choosing a watermark delay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel.functions.time import MILLISECOND
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.joins import join_lookup_table
from tidewheel.operators.running import Max, with_running_aggregates
from tidewheel.operators.sums import sum_by_key
from tidewheel.operators.windows import with_window
from tidewheel.plans.catalog import query
from tidewheel.plans.defaults import WINDOW_US
from tidewheel.sources.records import to_records, get_timestamped_records
from tidewheel.sources.tables import FEEDS, READINGS

CANDIDATE_DELAYS_MS = (0, 2_500, 10_000, 60_000, 600_000, 3_600_000)
DEFAULT_PERIOD_MS = 1_000


def count_out_of_order_by_feed(records: DataFrame) -> DataFrame:
    """Count the records per feed whose event time is below the running maximum for their run."""
    with_max_event_time = with_running_aggregates(
        split_into_blocks(records, ["run_id"], ["seq"]), newest=Max("event_us")
    ).rows
    return with_max_event_time.groupBy("feed_id").agg(
        expr("count(*) AS n"),
        expr("count_if(event_us IS NULL) AS n_unstamped"),
        expr("count_if(event_us < newest) AS n_late"),
        expr("nullif(max(newest - event_us), 0) AS max_late_us"),
    )


@query
def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of out-of-order readings and their maximum lateness per feed."""
    return count_out_of_order_by_feed(to_records(READINGS.load(spark, data_dir)))


def compute_drops_by_delay(
    records: DataFrame, delays_ms: Sequence[int], window_us: int
) -> DataFrame:
    """Summarize the records a global watermark would drop for each delay, in a single pass."""
    with_max_event_time = with_running_aggregates(
        split_into_blocks(records, [], ["seq"]), newest=Max("event_us", before=True)
    ).rows
    sum_exprs = {"n": "1"}
    struct_exprs = []
    for i, delay_ms in enumerate(delays_ms):
        is_dropped = f"window_us + {window_us:d} <= newest - {delay_ms * MILLISECOND:d}"
        sum_exprs |= {
            f"n_{i}": f"IF({is_dropped}, 1, 0)",
            f"total_{i}": f"IF({is_dropped}, v, 0)",
        }
        struct_exprs.append(
            f"struct({delay_ms:d}L AS delay_ms, sum(n) AS n, sum(n_{i}) AS n_lost, "
            f"sum(total_{i}) AS lost_total, count_if(n_{i} > 0) AS n_windows)"
        )
    windows = sum_by_key(
        with_window(with_max_event_time, "event_us", window_us),
        ["window_us"],
        **sum_exprs,
    )
    return windows.selectExpr(f"inline(array({', '.join(struct_exprs)}))").fillna(0)


@query
def watermark_delay_tradeoff(
    spark: SparkSession, data_dir: str, *, window_us: int = WINDOW_US
) -> DataFrame:
    """Count dropped records and affected windows for watermark delays from zero to one hour."""
    records = get_timestamped_records(READINGS.load(spark, data_dir))
    return compute_drops_by_delay(records, CANDIDATE_DELAYS_MS, window_us)


def find_stalls(records: DataFrame, feeds: DataFrame, periods: int) -> DataFrame:
    """Return records that arrived after a gap longer than ``periods`` times their feed's period.

    A duplicate has the same arrival time as the preceding row, so no deduplication is needed.
    """
    feed_periods = feeds.where("period_ms > 0").select("feed_id", "period_ms")
    blocks = split_into_blocks(records, ["run_id"], ["arrival_us", "seq"])
    gaps = with_running_aggregates(blocks, from_us=Max("arrival_us", before=True)).rows
    period_expr = f"bigint(coalesce(period_ms, {DEFAULT_PERIOD_MS})) AS period_ms"
    return (
        join_lookup_table(gaps, feed_periods, ["feed_id"])
        .selectExpr(
            "seq", "run_id", "feed_id", period_expr, "from_us", "arrival_us AS to_us"
        )
        .where(f"to_us - from_us > period_ms * {periods * MILLISECOND:d}")
    )


@query
def run_stalls(spark: SparkSession, data_dir: str, *, periods: int = 5) -> DataFrame:
    """Return the intervals in which a run was idle, stalling its watermark."""
    return find_stalls(
        to_records(READINGS.load(spark, data_dir)), FEEDS.load(spark, data_dir), periods
    )
