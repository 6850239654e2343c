"""Normalize readings into the records jobs use: 64-bit values and epoch microsecond timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewheel.functions.values import parity


def to_records(readings: DataFrame) -> DataFrame:
    """Return ``seq, feed_id, run_id, event_us, arrival_us, v, parity`` for a table or stream."""
    records = readings.selectExpr(
        "seq",
        "feed_id",
        "run_id",
        "unix_micros(event_ts) AS event_us",
        "unix_micros(arrival_ts) AS arrival_us",
        "bigint(v) AS v",
    )
    return records.withColumn("parity", parity("v"))


def get_records_with_value(readings: DataFrame) -> DataFrame:
    """Return the records with a non-null value."""
    return to_records(readings.where("v IS NOT NULL"))


def get_timestamped_records(readings: DataFrame) -> DataFrame:
    """Return the records whose value and event time are both non-null."""
    return get_records_with_value(readings.where("event_ts IS NOT NULL"))
