"""Iterative batch jobs over stored pairs and readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewheel.folders import FileSystem
from tidewheel.operators.loops import iterate, iterate_until_finished, trace_iterations
from tidewheel.operators.rows import split_by, spread
from tidewheel.operators.sums import sum_by_key
from tidewheel.plans.catalog import job, query
from tidewheel.plans.loops.bodies import COLLATZ, COUNTDOWN, MAX_PASSES
from tidewheel.session import MIN_SPLIT_ROWS, new_scratch_dir
from tidewheel.sinks.claims import record_or_verify_fingerprint
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.publisher import Publisher
from tidewheel.sources.records import get_records_with_value
from tidewheel.sources.tables import INT_PAIRS, READINGS

PROGRESS = Output(
    "progress",
    "pair_id bigint, x bigint, y bigint, passes bigint, rounds bigint, finished boolean",
    partition_by=["finished"],
)
UNFINISHED_PAIRS = Output("unfinished", PROGRESS.schema)


def _cast_to_bigint(int_pairs: DataFrame) -> DataFrame:
    return int_pairs.selectExpr("pair_id", "bigint(x) AS x", "bigint(y) AS y")


@job
def work_off_pairs(
    spark: SparkSession,
    int_pairs: str,
    output: str,
    *,
    max_passes: int = MAX_PASSES,
    max_rounds: int = 10,
) -> DataFrame:
    """Count down stored pairs in rounds of ``max_passes`` iterations, saving progress each round.

    A restart with the same output directory resumes from the saved progress, and fails if the
    input pairs or the limits have changed. Pairs that remain unfinished or have a null counter are
    written to a separate table.
    """
    pairs = _cast_to_bigint(INT_PAIRS.read(spark, int_pairs))
    has_progress = FileSystem(spark, output).exists(f"{output}/{PROGRESS.name}")
    record_or_verify_fingerprint(
        output,
        "pairs",
        pairs,
        has_results=has_progress,
        max_passes=max_passes,
        max_rounds=max_rounds,
    )
    initial_state = pairs.selectExpr(
        "*", "0L AS passes", "0L AS rounds", "false AS finished"
    )
    pending, without_counter = split_by(initial_state, "y IS NOT NULL")
    publisher = Publisher(spark, output)
    for round_no in range(1, max_rounds + 1):
        pending_count = pending.count()
        if pending_count == 0:
            break
        is_large_input = pending_count > MIN_SPLIT_ROWS.get(spark)
        iterated = iterate(
            spread(pending), COUNTDOWN, max_passes, shared=is_large_input
        )
        progress = iterated.selectExpr("* EXCEPT (rounds)", f"{round_no} AS rounds")
        publisher.publish(PROGRESS.batch(progress, round_no))
        pending = PROGRESS.read(spark, output, f"batch = {round_no} AND NOT finished")
    unfinished = UNFINISHED_PAIRS.replace(pending.unionByName(without_counter), output)
    return PROGRESS.read(spark, output, "finished").unionByName(unfinished)


@query
def resume_pair_countdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's state and iteration count after at most 10 rounds of 100 iterations."""
    return work_off_pairs(spark, INT_PAIRS.path(data_dir), new_scratch_dir(spark))


@query
def countdown_trace(
    spark: SparkSession, data_dir: str, *, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return each pair's state after every countdown iteration, and the branch it took next."""
    pairs = _cast_to_bigint(
        spread(INT_PAIRS.load(spark, data_dir).where("y IS NOT NULL"))
    )
    trace = trace_iterations(pairs, COUNTDOWN, max_passes, shared=True)
    branch_expr = "IF(finished, 'done', 'again') AS name"
    return trace.selectExpr("pair_id", "pass_no", "x", "y", branch_expr)


def count_records_by_pass(records: DataFrame, max_passes: int) -> DataFrame:
    """Count the records per parity that enter, exit and are fed back in each countdown iteration.

    Equal values iterate identically, so they are pre-aggregated and run through the loop once.
    """
    value_counts = sum_by_key(
        records.withColumnRenamed("v", "y"), ["parity", "y"], n="1"
    )
    iterated = iterate(value_counts, COUNTDOWN, max_passes)
    exit_condition = "finished AND pass_no = passes"
    return sum_by_key(
        iterated.selectExpr("*", "explode(sequence(1, passes)) AS pass_no"),
        ["parity", "pass_no"],
        n_entered="n",
        n_exited=f"IF({exit_condition}, n, 0)",
        n_fed_back=f"IF({exit_condition}, 0, n)",
    )


@query
def loop_load_profile(
    spark: SparkSession, data_dir: str, *, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Return the record counts for each countdown iteration, to help tune ``max_passes``."""
    return count_records_by_pass(
        get_records_with_value(READINGS.load(spark, data_dir)), max_passes
    )


@query
def custom_step_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's final Collatz state. The iteration count is not known in advance."""
    pairs = _cast_to_bigint(INT_PAIRS.load(spark, data_dir).where("y IS NOT NULL"))
    finished = iterate_until_finished(pairs.selectExpr("*", "y AS peak"), COLLATZ)
    return finished.select("pair_id", "x", "y", "passes", "peak")
