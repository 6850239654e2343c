"""Scoring a stream of readings with a global multiplier updated by a control stream.

Both streams are ordered by arrival time, with updates first on ties. An update must land in its
input directory no later than the readings that follow it. Scores are never revised; readings and
updates that arrive too late to be processed in order are recorded under ``out_of_turn``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.operators.rows import union_with_label
from tidewheel.operators.windows import with_window
from tidewheel.plans.catalog import job, query
from tidewheel.plans.defaults import START_MULTIPLIER, UPDATE_MARKER, WINDOW_US
from tidewheel.plans.scoring.updates import get_accepted_updates
from tidewheel.sinks.outputs import Output
from tidewheel.sources.deliveries import by_arrival
from tidewheel.sources.records import to_records, get_records_with_value
from tidewheel.sources.tables import PARAM_UPDATES, READINGS
from tidewheel.streaming.connected import (
    connect,
    split_connected_batch,
    with_current_settings,
)
from tidewheel.streaming.histories import update_unbounded_histories
from tidewheel.streaming.keyed import update_running_sums
from tidewheel.streaming.replay import replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch
from tidewheel.streaming.windows import update_window_totals

ECHOED_READINGS = Output("readings", READINGS.schema)
ECHOED_UPDATES = Output("param_updates", PARAM_UPDATES.schema)
RESULTS = Output("results", "kind string, id bigint, result bigint")
SCORE_SUMS = Output(
    "score_sums", "window_us bigint, parity bigint, n bigint, total bigint"
)
SCORE_FIRINGS = Output(
    "firings", "run_id bigint, n bigint, seq bigint, score bigint, history string"
)


def _score_batch(
    batch: MicroBatch, records: DataFrame, param_updates: DataFrame
) -> DataFrame:
    """Add ``score`` to a micro-batch's records, and save the multiplier for the next batch."""
    enriched = with_current_settings(
        batch,
        "multiplier",
        records,
        get_accepted_updates(param_updates),
        {"multiplier": START_MULTIPLIER},
        data_order=("arrival_us", "seq"),
        update_order=("arrival_us", "update_id"),
    )
    return enriched.selectExpr("* EXCEPT (v, multiplier)", "v * multiplier AS score")


@job
def score_live(
    spark: SparkSession,
    readings: str,
    param_updates: str,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Emit a score for each reading and a marker for each update, and echo both inputs."""

    def process_batch(batch: MicroBatch) -> None:
        data, control = split_connected_batch(batch)
        scores = _score_batch(batch, to_records(data), control)
        results = {
            "data": scores.selectExpr("seq AS id", "score AS result"),
            "control": control.selectExpr(
                "update_id AS id", f"{UPDATE_MARKER} AS result"
            ),
        }
        batch.append(RESULTS, union_with_label("kind", results))
        batch.append(ECHOED_READINGS, data)
        batch.append(ECHOED_UPDATES, control)

    streams = READINGS.read_stream(spark, readings), PARAM_UPDATES.read_stream(
        spark, param_updates
    )
    return for_each_batch(connect(*streams), output, process_batch, every)


@query
def live_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival-time score of each reading and a marker for each update."""
    output = replay(spark, score_live, data_dir, [READINGS, PARAM_UPDATES], by_arrival)
    return RESULTS.read(spark, output)


@job
def sum_scores(
    spark: SparkSession,
    readings: str,
    param_updates: str,
    output: str,
    *,
    window_us: int = WINDOW_US,
    every: str | None = None,
) -> StreamingQuery:
    """Sum the live scores per parity over arrival-time windows."""

    def process_batch(batch: MicroBatch) -> None:
        scores = with_window(
            _score_batch(batch, *split_connected_batch(batch)), "arrival_us", window_us
        )
        sums = update_window_totals(
            batch, "open_window", scores, ["parity"], n="1", total="score"
        )
        batch.append_closed(SCORE_SUMS, sums)

    records = get_records_with_value(READINGS.read_stream(spark, readings))
    data = records.select("arrival_us", "seq", "parity", "v")
    control = PARAM_UPDATES.read_stream(spark, param_updates)
    return for_each_batch(connect(data, control), output, process_batch, every)


@query
def scored_window_sums_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum of live scores per parity in each 4-second window."""
    output = replay(spark, sum_scores, data_dir, [READINGS, PARAM_UPDATES], by_arrival)
    return SCORE_SUMS.read(spark, output)


@job
def emit_score_histories(
    spark: SparkSession,
    readings: str,
    param_updates: str,
    output: str,
    *,
    threshold: int = 500,
    every: str | None = None,
) -> StreamingQuery:
    """Emit a run's full history of live scores whenever a score exceeds ``threshold``."""

    def process_batch(batch: MicroBatch) -> None:
        scores = batch.cached(_score_batch(batch, *split_connected_batch(batch)))
        numbered = update_running_sums(
            batch, "lengths", scores, ["run_id"], "arrival_us", "seq", n="1"
        )
        trigger_condition = f"score > {threshold:d}"
        firings = update_unbounded_histories(
            batch, "pages", numbered, "score", trigger_condition, ["seq", "score"]
        )
        batch.append(SCORE_FIRINGS, firings)

    records = get_records_with_value(READINGS.read_stream(spark, readings))
    data = records.select("arrival_us", "seq", "run_id", "v")
    control = PARAM_UPDATES.read_stream(spark, param_updates)
    return for_each_batch(connect(data, control), output, process_batch, every)


@query
def scored_threshold_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each live score above 500 with its run's score history up to and including it."""
    output = replay(
        spark, emit_score_histories, data_dir, [READINGS, PARAM_UPDATES], by_arrival
    )
    return SCORE_FIRINGS.read(spark, output)
