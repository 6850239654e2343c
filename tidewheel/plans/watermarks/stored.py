"""Watermarks and watermark lag reconstructed from stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel.functions.time import HOUR, window_start
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.joins import join_lookup_table
from tidewheel.operators.marks import find_spaced_marks
from tidewheel.operators.running import Max, with_running_aggregates
from tidewheel.operators.windows import with_window
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import WATERMARK_INTERVAL_US
from tidewheel.session import checkpointed, new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sources.records import to_records
from tidewheel.sources.tables import FEEDS, READINGS

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

RECORD_LAGS = Output(
    "record_lags", "seq bigint, watermark_us bigint, lag_us bigint, late boolean"
)


@query
def watermark_marks(
    spark: SparkSession, data_dir: str, *, interval_us: int = WATERMARK_INTERVAL_US
) -> DataFrame:
    """Return each feed's watermarks, at least ``interval_us`` apart from its first event onward."""
    records = to_records(READINGS.load(spark, data_dir).where("event_ts IS NOT NULL"))
    blocks = split_into_blocks(
        records.select("feed_id", "seq", "event_us"), ["feed_id"], ["seq"]
    )
    watermark_records = find_spaced_marks(blocks, "event_us", interval_us).rows.where(
        "is_mark"
    )
    return watermark_records.selectExpr(
        "feed_id", "n_marks + 1 AS mark_no", "seq", "event_us AS mark_us"
    )


def with_periodic_watermark(records: DataFrame, interval_us: int) -> DataFrame:
    """Add ``watermark_us``, the maximum event time across all earlier arrival intervals.

    The running maximum is computed over one row per interval and joined back to the records.
    """
    windowed_records = with_window(records, "arrival_us", interval_us)
    intervals = checkpointed(
        windowed_records.groupBy("window_us").agg(expr("max(event_us) AS newest"))
    )
    watermarks = with_running_aggregates(
        split_into_blocks(intervals, [], ["window_us"]),
        watermark_us=Max("newest", before=True),
    )
    watermark_lookup = watermarks.rows.select("window_us", "watermark_us")
    return join_lookup_table(windowed_records, watermark_lookup, ["window_us"]).drop(
        "window_us"
    )


@job
def backfill_watermark_lag(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    interval_us: int = WATERMARK_INTERVAL_US,
) -> DataFrame:
    """Write the global watermark and its lag at each reading's arrival to a metrics table."""
    records = with_periodic_watermark(
        to_records(READINGS.read(spark, readings)), interval_us
    )
    lags = records.selectExpr(
        "*",
        "arrival_us - watermark_us AS lag_us",
        "(event_us < watermark_us) IS TRUE AS late",
    )
    return RECORD_LAGS.replace(lags, output)


@query
def watermark_lag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's watermark at arrival, watermark lag and late flag."""
    return backfill_watermark_lag(
        spark, READINGS.path(data_dir), new_scratch_dir(spark)
    )


def with_run_lag(records: DataFrame) -> DataFrame:
    """Add ``lag_us``, the arrival time minus the run's maximum event time at any lower ``seq``.

    Duplicates reuse the watermark of the first row with their ``seq``. Otherwise they would pick
    up their own event time from the preceding row.
    """
    with_previous_max = with_running_aggregates(
        split_into_blocks(records, ["run_id"], ["seq"]),
        newest=Max("event_us", before=True),
        previous=Max("seq", before=True),
    )
    watermarks = with_running_aggregates(
        with_previous_max, newest=Max("IF(previous = seq, NULL, newest)")
    ).result()
    return watermarks.selectExpr(*records.columns, "arrival_us - newest AS lag_us")


def summarize_lag_by_site(records: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute the count, maximum and approximate p50, p95 and p99 of lag per site and hour."""
    sites = feeds.select("feed_id", "site")
    lags = with_run_lag(records).where("lag_us IS NOT NULL")
    quantiles_expr = (
        f"percentile_approx(lag_us, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        join_lookup_table(lags, sites, ["feed_id"])
        .groupBy("site", window_start("arrival_us", HOUR).alias("hour_us"))
        .agg(
            expr("count(*) AS n"),
            expr("max(lag_us) AS max_us"),
            expr(f"{quantiles_expr} AS q"),
        )
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS p50_us", "q[1] AS p95_us", "q[2] AS p99_us"
        )
    )


@query
def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail lag per site and hour, to detect slow sites or clock skew."""
    return summarize_lag_by_site(
        to_records(READINGS.load(spark, data_dir)), FEEDS.load(spark, data_dir)
    )
