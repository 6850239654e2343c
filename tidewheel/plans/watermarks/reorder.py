"""Event-time reordering of an out-of-order stream, for jobs that require ordered input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.operators.joins import join_lookup_table
from tidewheel.operators.rows import union_with_label, split_by
from tidewheel.operators.running import MinFollowing
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import WATERMARK_INTERVAL_US
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.sources.deliveries import by_seq
from tidewheel.sources.records import to_records
from tidewheel.sources.tables import READINGS
from tidewheel.streaming.duplicates import deduplicate_by_increasing_id
from tidewheel.streaming.keyed import update_running_sums, update_source_watermarks
from tidewheel.streaming.replay import replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch

_RECORD_SCHEMA = "seq bigint, run_id bigint, v bigint, event_us bigint"
RELEASED = Output(
    "released", f"{_RECORD_SCHEMA}, release_no bigint, released_by bigint"
)
REJECTED = Output("set_aside", f"{_RECORD_SCHEMA}, status string")
REORDER_BUFFER = VersionedTable("held", _RECORD_SCHEMA, ["seq"])

_RUN_KEYS = ["run_id"]
# A record that advances or exactly matches its run's watermark triggers its own release.
_AT_WATERMARK = "is_mark OR event_us = watermark_us"


@job
def reorder_readings(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    interval_us: int = WATERMARK_INTERVAL_US,
    every: str | None = None,
) -> StreamingQuery:
    """Buffer records until their run's watermark reaches them, then emit in event-time order.

    Records with a null event time, or that arrive behind the watermark, are written to
    ``REJECTED``. Input must be in ``seq`` order, and duplicates are dropped.
    """

    def process_batch(batch: MicroBatch) -> None:
        deduplicated = deduplicate_by_increasing_id(
            batch, "newest_seq", batch.cached(batch.rows), "seq"
        )
        watermarked = update_source_watermarks(
            batch, "watermarks", deduplicated, _RUN_KEYS, "seq", "event_us", interval_us
        )
        rejected, on_time = split_by(
            watermarked.result(), "event_us IS NULL OR event_us < watermark_us"
        )
        status_expr = "IF(event_us IS NULL, 'unstamped', 'late') AS status"
        batch.append(REJECTED, rejected.selectExpr("*", status_expr))

        pending = on_time.unionByName(
            batch.state(REORDER_BUFFER), allowMissingColumns=True
        )
        watermark_records = on_time.where(_AT_WATERMARK)
        latest_watermarks = batch.cached(
            watermark_records.groupBy(*_RUN_KEYS)
            .max("event_us")
            .toDF(*_RUN_KEYS, "reached_us")
        )
        flagged = join_lookup_table(pending, latest_watermarks, _RUN_KEYS).selectExpr(
            *deduplicated.columns,
            f"IF({_AT_WATERMARK}, seq, NULL) AS released_by",
            "event_us <= reached_us AS is_due",
        )
        ready_records, buffered_records = split_by(batch.cached(flagged), "is_due")
        batch.store(REORDER_BUFFER, buffered_records)
        batch.append(RELEASED, _with_releasing_record(batch, ready_records))

    records = to_records(READINGS.read_stream(spark, readings))
    return for_each_batch(
        records.select("seq", *_RUN_KEYS, "v", "event_us"), output, process_batch, every
    )


def _with_releasing_record(batch: MicroBatch, ready_records: DataFrame) -> DataFrame:
    """Fill ``released_by`` from the next watermark record in event time, and add ``release_no``.

    Both columns share one sort. This relies on a watermark record being the first with its event
    time, and on later watermark records never having a smaller ``seq``.
    """
    released_by_agg = {"released_by": MinFollowing("released_by")}
    return update_running_sums(
        batch,
        "counts",
        ready_records,
        _RUN_KEYS,
        "event_us",
        "seq",
        alongside=released_by_agg,
        release_no="1",
    ).rows


@query
def event_time_reorder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's status and, if released, its release order and triggering record."""
    output = replay(spark, reorder_readings, data_dir, [READINGS], by_seq)
    tables = {
        table.name: table.read(spark, output) for table in (RELEASED, REORDER_BUFFER)
    }
    accepted = union_with_label("status", tables)
    records = accepted.unionByName(
        REJECTED.read(spark, output), allowMissingColumns=True
    )
    return records.select("seq", *_RUN_KEYS, "v", "status", "release_no", "released_by")
