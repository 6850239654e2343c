"""Online learning of per-feed multipliers from a stream of labelled examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import START_MULTIPLIER
from tidewheel.plans.learning.fits import IS_VALID_EXAMPLE
from tidewheel.sinks.outputs import Output
from tidewheel.sources.deliveries import make_range_schedule
from tidewheel.sources.tables import OUTCOMES
from tidewheel.streaming.duplicates import deduplicate_by_increasing_id
from tidewheel.streaming.keyed import update_linear_recurrence
from tidewheel.streaming.replay import replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch

ONLINE_PREDICTIONS = Output(
    "predictions",
    "outcome_id bigint, feed_id bigint, multiplier double, predicted double",
)


@job
def learn_online(
    spark: SparkSession,
    outcomes: str,
    output: str,
    *,
    keep: float = 0.99,
    prior_weight: float = 100.0,
    every: str | None = None,
) -> StreamingQuery:
    """Predict each example by least squares over its feed's earlier ones, then update the fit.

    ``keep`` is the forgetting factor: each new example scales the weights of older ones by it.
    ``prior_weight`` regularizes the fit towards the initial multiplier. Outcomes must arrive in id
    order; out-of-order outcomes are written to ``out_of_turn/messages``.
    """

    def process_batch(batch: MicroBatch) -> None:
        deduplicated = deduplicate_by_increasing_id(
            batch, "newest_outcome", batch.rows, "outcome_id"
        )
        terms = {"products": "v * actual", "squares": "double(v) * v"}
        sums = update_linear_recurrence(
            batch, "sums", deduplicated, ["feed_id"], "outcome_id", f"{keep}D", **terms
        )
        multiplier_expr = (
            f"({prior_weight * START_MULTIPLIER}D + products_before)"
            f" / ({prior_weight}D + squares_before)"
        )
        predictions = sums.selectExpr("*", f"{multiplier_expr} AS multiplier")
        batch.append(
            ONLINE_PREDICTIONS,
            predictions.selectExpr("*", "v * multiplier AS predicted"),
        )

    stream = (
        OUTCOMES.read_stream(spark, outcomes).where(IS_VALID_EXAMPLE).drop("arrival_ts")
    )
    return for_each_batch(stream, output, process_batch, every)


@query
def online_multiplier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct example's multiplier and prediction, based only on earlier examples."""
    output = replay(
        spark, learn_online, data_dir, [OUTCOMES], make_range_schedule("outcome_id")
    )
    return ONLINE_PREDICTIONS.read(spark, output)
