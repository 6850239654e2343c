"""Scoring the stream of readings with multipliers that another job trains and publishes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.plans.catalog import job, query
from tidewheel.plans.learning.fits import (
    LEAST_SQUARES_MODEL,
    fit_least_squares_multipliers,
    predict,
)
from tidewheel.session import new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sources.tables import ARRIVAL_US, OUTCOMES, READINGS
from tidewheel.streaming.replay import replay_logs
from tidewheel.streaming.runner import MicroBatch, for_each_batch

MODEL_SCORES = Output(
    "scores", "seq bigint, feed_id bigint, v bigint, score double, model_version bigint"
)


@job
def score_with_model(
    spark: SparkSession,
    readings: str,
    model: str,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Score each streamed reading with its feed's latest published least-squares multiplier.

    Each micro-batch pins the latest model version, so a refitted model can be published at any
    time and takes effect without a restart.
    """

    def process_batch(batch: MicroBatch) -> None:
        version = LEAST_SQUARES_MODEL.newest(batch.spark, model)
        if version < 0:
            raise FileNotFoundError(f"no multipliers have been published in {model}")
        scores = predict(
            batch.rows,
            LEAST_SQUARES_MODEL.read(batch.spark, model, version + 1),
            "score",
        )
        batch.append(
            MODEL_SCORES, scores.selectExpr("*", f"{version} AS model_version")
        )

    stream = READINGS.read_stream(spark, readings, any_order=True)
    return for_each_batch(
        stream.select("seq", "feed_id", "v"), output, process_batch, every
    )


@query
def model_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's score, refitting the model at the midpoint of the arrival time range.

    The first model is fitted on outcomes that arrived by the midpoint, the second on all outcomes.
    """
    readings = READINGS.load(spark, data_dir)
    outcomes = OUTCOMES.load(spark, data_dir)
    (midpoint_us,) = readings.selectExpr(
        f"(min({ARRIVAL_US}) + max({ARRIVAL_US})) DIV 2"
    ).first()
    is_after_midpoint = f"{ARRIVAL_US} > {midpoint_us or 0}"
    model_dir = new_scratch_dir(spark)
    training_sets = iter([outcomes.where(f"NOT {is_after_midpoint}"), outcomes])

    def refit_and_score(
        spark: SparkSession, input_dir: str, output: str
    ) -> StreamingQuery:
        LEAST_SQUARES_MODEL.replace(
            fit_least_squares_multipliers(next(training_sets)), model_dir
        )
        return score_with_model(spark, input_dir, model_dir, output)

    output = replay_logs(
        refit_and_score,
        [readings.selectExpr("*", f"int({is_after_midpoint}) AS delivery")],
    )
    return MODEL_SCORES.read(spark, output)
