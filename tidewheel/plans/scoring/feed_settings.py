"""Per-feed multiplier and alert threshold settings. A change may set either, both or neither."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.operators.running import Last
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import START_MULTIPLIER
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.sources.deliveries import by_arrival
from tidewheel.sources.records import to_records
from tidewheel.sources.tables import ARRIVAL_US, FEED_PARAMS, READINGS
from tidewheel.streaming.connected import (
    connect,
    split_connected_batch,
    with_current_settings,
)
from tidewheel.streaming.replay import run_until_caught_up, replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch, for_each_change

DEFAULT_SETTINGS = {"multiplier": START_MULTIPLIER, "threshold": 50}

CURRENT_SETTINGS = VersionedTable(
    "feed_settings",
    "feed_id bigint, multiplier bigint, threshold bigint, changed_us bigint",
    ["feed_id"],
)
FEED_SCORES = Output(
    "scores",
    "seq bigint, feed_id bigint, multiplier bigint, threshold bigint, score bigint, alert boolean",
)


def _normalize_changes(feed_params: DataFrame) -> DataFrame:
    return feed_params.selectExpr(
        "feed_id",
        "change_id",
        f"{ARRIVAL_US} AS arrival_us",
        "unix_micros(coalesce(issued_ts, arrival_ts)) AS changed_us",
        "bigint(val) AS multiplier",
        "bigint(threshold) AS threshold",
    )


@job
def keep_feed_settings(
    spark: SparkSession, feed_params: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each feed's latest settings into a table. Changes may arrive out of order.

    The state store tracks each setting's timestamp, so an older change cannot overwrite it.
    """

    def process_batch(batch: MicroBatch) -> None:
        batch.upsert(CURRENT_SETTINGS, batch.rows.fillna(DEFAULT_SETTINGS))

    latest_value_aggs = [
        Last(column).aggregate(["changed_us", "change_id"]).alias(column)
        for column in (*DEFAULT_SETTINGS, "changed_us")
    ]
    changes = _normalize_changes(
        FEED_PARAMS.read_stream(spark, feed_params, any_order=True)
    )
    return for_each_change(
        changes.groupBy("feed_id").agg(*latest_value_aggs), output, process_batch, every
    )


@query
def current_feed_params_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current settings and latest change time for each feed that has changes."""
    output = run_until_caught_up(spark, keep_feed_settings, data_dir, FEED_PARAMS)
    return CURRENT_SETTINGS.read(spark, output)


@job
def score_by_feed(
    spark: SparkSession,
    readings: str,
    feed_params: str,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Score each reading and flag alerts using its feed's settings as of its arrival time.

    A change must land in its input directory no later than the readings that arrived after it.
    """

    def process_batch(batch: MicroBatch) -> None:
        enriched = with_current_settings(
            batch,
            "settings",
            *split_connected_batch(batch),
            DEFAULT_SETTINGS,
            data_order=("arrival_us", "seq"),
            update_order=("arrival_us", "change_id"),
            keys=["feed_id"],
        )
        scores = enriched.selectExpr(
            "*",
            "v * multiplier AS score",
            "(v * multiplier > threshold) IS TRUE AS alert",
        )
        batch.append(FEED_SCORES, scores)

    records = to_records(READINGS.read_stream(spark, readings))
    data = records.select("feed_id", "arrival_us", "seq", "v")
    control = _normalize_changes(FEED_PARAMS.read_stream(spark, feed_params))
    return for_each_batch(connect(data, control), output, process_batch, every)


@query
def feed_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its feed's settings as of arrival, its score and its alert flag."""
    output = replay(spark, score_by_feed, data_dir, [READINGS, FEED_PARAMS], by_arrival)
    return FEED_SCORES.read(spark, output)
