"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
    map_from_arrays,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tidewheel.operators.joins import SKEWED_KEYS_PER_TASK, large_key_sizes
from tidewheel.session import MIN_SPLIT_ROWS, get_parallelism, temporary_folder

# Computes a DataFrame once and returns a scan of the result.
Materializer = Callable[[DataFrame], DataFrame]


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or not unique."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def sanitized_text() -> Column:
    """Return ``text`` as valid UTF-8 for Python: null becomes empty, invalid bytes become U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def get_unused_column_names(df: DataFrame, *names: str) -> list[str]:
    """Prefix ``names`` with underscores so that they do not collide with any column of ``df``."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), body)[0]


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer that writes to a shared temporary directory, deleted on exit."""
    table_ids = itertools.count()
    with temporary_folder(spark) as temp_dir:
        yield lambda df: materialize_to_parquet(df, f"{temp_dir}/{next(table_ids)}")


def materialize_with_metrics(
    df: DataFrame, materialize: Materializer, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with the values of ``aggregates`` over all its rows.

    The metrics are observed during the write. A separate query would rescan the table, and Spark
    retains a query's plan and tasks in memory long after it has finished.
    """
    observation = Observation()
    names = [f"value{index}" for index in range(len(aggregates))]
    metric_exprs = (aggregate.alias(name) for aggregate, name in zip(aggregates, names))
    materialized = materialize(df.observe(observation, *metric_exprs))
    metrics = observation.get
    return materialized, [metrics[name] for name in names]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    most_rows: float = math.inf,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, salting skewed join keys to spread them across tasks.

    Rows with a skewed key are salted with a row hash, and the matching ``lookup`` rows are
    replicated for each salt. ``rows`` is sampled first, so it should be cheap to scan.

    Args:
        how: ``inner`` or ``left``.
        most_rows: an upper bound on the rows per key, if known. Sampling is skipped if no key can
            be large enough to need salting. It never affects the result.
    """
    spark = rows.sparkSession
    key_sizes = (
        large_key_sizes(rows, [key]) if most_rows > MIN_SPLIT_ROWS.get(spark) else {}
    )
    if not key_sizes:
        return rows.join(lookup, key, how)
    max_salts = get_parallelism(spark)
    rows_per_salt = MIN_SPLIT_ROWS.get(spark) / SKEWED_KEYS_PER_TASK
    salt_counts = map_from_arrays(
        lit(list(key_sizes)),
        lit(
            [
                min(math.ceil(size / rows_per_salt), max_salts)
                for size in key_sizes.values()
            ]
        ),
    )
    key_hash = xxhash64(key)
    n_salts = when(key_hash.isin(list(key_sizes)), salt_counts[key_hash]).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
