"""Deterministic sampling: for a given seed, a record's inclusion depends only on its ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel.functions.draws import sample_flag
from tidewheel.functions.time import HOUR, window_start
from tidewheel.plans.catalog import query
from tidewheel.sources.records import to_records
from tidewheel.sources.tables import READINGS


@query
def sample_readings(
    spark: SparkSession, data_dir: str, *, fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Sample each distinct reading with probability ``fraction``."""
    records_df = to_records(READINGS.load(spark, data_dir)).select(
        "seq", "feed_id", "v"
    )
    return records_df.where(sample_flag("seq", fraction, seed)).distinct()


def estimate_hourly_totals(records_df: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Estimate hourly counts and sums by scaling up a sample of the distinct records.

    Unsampled records are kept only so that every hour appears in the result. They become identical
    rows, which Spark collapses before the shuffle, so only the sample is shuffled for deduplication.
    """
    sample_df = (
        records_df.withColumn("is_sampled", sample_flag("seq", 1 / one_in, seed))
        .withColumn("hour_us", window_start("arrival_us", HOUR))
        .selectExpr(
            "hour_us", "IF(is_sampled, seq, NULL) AS seq", "IF(is_sampled, v, 0) AS v"
        )
        .distinct()
    )
    return sample_df.groupBy("hour_us").agg(
        expr(f"{one_in:d} * count(seq) AS n_estimate"),
        expr(f"{one_in:d} * sum(v) AS total_estimate"),
    )


@query
def sampled_total_estimates(
    spark: SparkSession, data_dir: str, *, one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Estimate the hourly count and sum of in-range values (0 to 99) from a sample."""
    in_range_df = READINGS.load(spark, data_dir).where("v BETWEEN 0 AND 99")
    return estimate_hourly_totals(to_records(in_range_df), one_in, seed)
