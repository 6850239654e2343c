"""Synthetic input for trying out and load testing the other jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.plans.catalog import job, query
from tidewheel.sinks.outputs import Output
from tidewheel.sources.generator import Constant, Uniform, generate, generate_stream
from tidewheel.sources.tables import PARAM_UPDATES, READINGS
from tidewheel.streaming.runner import append_to_file_sink

VALUES = Output(
    "values", "seq bigint, v bigint, digit bigint, ones bigint, twos bigint"
)
GENERATED_READINGS = Output(READINGS.name, READINGS.schema)
GENERATED_UPDATES = Output(PARAM_UPDATES.name, PARAM_UPDATES.schema)


def _build_value_generators(
    seed: int, bound: int, constant: int
) -> dict[str, Uniform | Constant]:
    return {
        "v": Uniform(bound, seed),
        "digit": Uniform(10, seed + 1),
        "ones": Constant(constant),
        "twos": Constant(2 * constant),
    }


@query
def generate_values(
    spark: SparkSession,
    data_dir: str,
    *,
    n_rows: int | None = None,
    seed: int = 42,
    bound: int = 100,
    constant: int = 1,
) -> DataFrame:
    """Generate reproducible uniform and constant values, with one row per reading by default."""
    if n_rows is None:
        n_rows = READINGS.load(spark, data_dir).count()
    return generate(spark, n_rows, **_build_value_generators(seed, bound, constant))


@job
def emit_values(
    spark: SparkSession,
    output: str,
    *,
    rows_per_batch: int = 1_000,
    seed: int = 42,
    bound: int = 100,
    constant: int = 1,
    every: str = "1 second",
) -> StreamingQuery:
    """Emit the rows of ``generate_values`` as an unbounded stream."""
    stream_df = generate_stream(
        spark, rows_per_batch, **_build_value_generators(seed, bound, constant)
    )
    return append_to_file_sink(stream_df, output, VALUES, every)


@job
def emit_readings(
    spark: SparkSession,
    output: str,
    *,
    rows_per_batch: int = 1,
    feeds: int = 1,
    seed: int = 42,
    bound: int = 100,
    constant: int | None = None,
    every: str = "1 second",
) -> StreamingQuery:
    """Continuously emit readings with processing-time timestamps and uniform or constant values."""
    value_generator = Uniform(bound, seed) if constant is None else Constant(constant)
    readings_df = generate_stream(spark, rows_per_batch, v=value_generator).selectExpr(
        "*",
        f"seq % {feeds:d} AS feed_id",
        f"seq % {feeds:d} AS run_id",
        "current_timestamp() AS event_ts",
        "current_timestamp() AS arrival_ts",
    )
    return append_to_file_sink(readings_df, output, GENERATED_READINGS, every)


@job
def emit_updates(
    spark: SparkSession,
    output: str,
    *,
    seed: int = 43,
    bound: int = 10,
    every: str = "10 seconds",
) -> StreamingQuery:
    """Continuously emit parameter updates with processing-time timestamps and uniform multipliers."""
    updates_df = generate_stream(spark, 1, val=Uniform(bound, seed)).selectExpr(
        "seq AS update_id",
        "val",
        "current_timestamp() AS issued_ts",
        "current_timestamp() AS arrival_ts",
    )
    return append_to_file_sink(updates_df, output, GENERATED_UPDATES, every)
