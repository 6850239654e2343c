"""Streaming countdown jobs. Records are independent, so the jobs are stateless."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.operators.loops import iterate
from tidewheel.plans.catalog import job, query
from tidewheel.plans.loops.bodies import COUNTDOWN, MAX_PASSES
from tidewheel.session import new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sources.records import get_records_with_value
from tidewheel.sources.tables import READINGS, Table
from tidewheel.streaming.replay import run_until_caught_up
from tidewheel.streaming.runner import MicroBatch, for_each_batch

FINISHED = Output(
    "finished", "seq bigint, x bigint, y bigint, passes bigint, finished boolean"
)
UNFINISHED = Output("unfinished", FINISHED.schema)
FINISHED_BY_KEY = Output(
    "finished",
    "seq bigint, parity bigint, x bigint, y bigint, finished boolean",
    partition_by=["parity"],
)
UNFINISHED_WITH_KEY = Output("unfinished", FINISHED_BY_KEY.schema)


def _read_pair_stream(spark: SparkSession, readings: str) -> DataFrame:
    records = get_records_with_value(
        READINGS.read_stream(spark, readings, any_order=True)
    )
    return records.selectExpr("seq", "parity", "v AS x", "v AS y")


@job
def count_down(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    max_passes: int = MAX_PASSES,
    every: str | None = None,
) -> StreamingQuery:
    """Count streamed values down to zero; route those exceeding ``max_passes`` to a side output."""

    def process_batch(batch: MicroBatch) -> None:
        pairs = iterate(batch.cached(batch.rows), COUNTDOWN, max_passes, shared=True)
        batch.append_split(pairs, "finished", FINISHED, UNFINISHED)

    return for_each_batch(
        _read_pair_stream(spark, readings).drop("parity"), output, process_batch, every
    )


@query
def countdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value with its final countdown state and iteration count."""
    output = run_until_caught_up(spark, count_down, data_dir, READINGS)
    return FINISHED.read(spark, output).unionByName(UNFINISHED.read(spark, output))


@job
def finish_countdowns(
    spark: SparkSession, unfinished: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Complete each countdown that ``count_down`` left unfinished, exactly once.

    The counters are positive and decrease by one per iteration, so exactly ``y`` iterations remain.
    There may be billions, so the result is computed in closed form.
    """

    def process_batch(batch: MicroBatch) -> None:
        final_state_exprs = "0 AS y", "passes + y AS passes", "true AS finished"
        batch.append(FINISHED, batch.rows.selectExpr("seq", "x", *final_state_exprs))

    pairs = Table(UNFINISHED.name, UNFINISHED.schema).read_stream(
        spark, unfinished, any_order=True
    )
    return for_each_batch(pairs, output, process_batch, every)


@query
def countdown_completion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value's completed countdown and whether it had to be resumed."""
    countdown_dir = run_until_caught_up(spark, count_down, data_dir, READINGS)
    completion_dir = new_scratch_dir(spark)
    finish_countdowns(
        spark, f"{countdown_dir}/{UNFINISHED.name}", completion_dir
    ).awaitTermination()
    direct, resumed = (
        FINISHED.read(spark, path).drop("finished")
        for path in (countdown_dir, completion_dir)
    )
    return direct.selectExpr("*", "false AS resumed").union(
        resumed.selectExpr("*", "true")
    )


@job
def count_down_by_parity(
    spark: SparkSession,
    readings: str,
    output: str,
    *,
    max_passes: int = MAX_PASSES,
    every: str | None = None,
) -> StreamingQuery:
    """Count down each streamed value and write the finished pairs partitioned by parity.

    The key is only used to partition the output, so the pairs are not shuffled by it.
    """

    def process_batch(batch: MicroBatch) -> None:
        pairs = iterate(batch.cached(batch.rows), COUNTDOWN, max_passes, shared=True)
        batch.append_split(pairs, "finished", FINISHED_BY_KEY, UNFINISHED_WITH_KEY)

    return for_each_batch(
        _read_pair_stream(spark, readings), output, process_batch, every
    )


@query
def keyed_countdown_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value with its parity and final countdown state."""
    output = run_until_caught_up(spark, count_down_by_parity, data_dir, READINGS)
    return FINISHED_BY_KEY.read(spark, output).unionByName(
        UNFINISHED_WITH_KEY.read(spark, output)
    )
