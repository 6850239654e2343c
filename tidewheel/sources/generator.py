"""Distributed generators of constant and uniform integer records, reproducible from a seed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel.functions.draws import draw


@dataclass(frozen=True)
class Uniform:
    """Generates uniform integers in ``[0, bound)``, determined only by the seed and ``seq``."""

    bound: int
    seed: int

    def column(self) -> Column:
        return draw("seq", self.seed, self.bound)


@dataclass(frozen=True)
class Constant:
    """Generates the same value for every row."""

    value: int

    def column(self) -> Column:
        return expr(f"{self.value:d}L")


def generate(
    spark: SparkSession, n_rows: int, **generators: Uniform | Constant
) -> DataFrame:
    """Return ``n_rows`` rows with a zero-based ``seq`` and one column per named generator."""
    return _with_values(spark.range(n_rows).toDF("seq"), generators)


def generate_stream(
    spark: SparkSession, rows_per_batch: int, **generators: Uniform | Constant
) -> DataFrame:
    """Return the rows of :func:`generate` as an unbounded stream; the trigger controls the rate."""
    rate_reader = spark.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", rows_per_batch
    )
    return _with_values(rate_reader.load().selectExpr("value AS seq"), generators)


def _with_values(
    seq_df: DataFrame, generators: dict[str, Uniform | Constant]
) -> DataFrame:
    return seq_df.withColumns(
        {name: generator.column() for name, generator in generators.items()}
    )
