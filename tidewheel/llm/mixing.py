"""Mix sources to target weights by repeating each document a Poisson-distributed number of times.

A document's copy count depends only on the seed, the document and its source's rate. Sources are
never ranked or collected, and a retried task produces the same copies.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    isnull,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tidewheel.llm.frames import materialize_with_metrics, get_unused_column_names
from tidewheel.operators.joins import join_lookup_table, estimate_size_bytes
from tidewheel.operators.rows import split_by
from tidewheel.session import checkpointed, get_parallelism

# Above this rate, generating all copies in the few tasks that read a source would cause skew.
STEEP_RATE = 16

_DOUBLE_BITS = 53


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the repetition rate each source needs to reach its target share of bytes.

    A document's size is its text length in bytes plus 1, so a source with only null or empty texts
    still has a nonzero size. A null source is treated as a regular source.

    Args:
        weights: relative weight of each source. Unlisted sources get zero weight, and the weight of
            a source with no documents is redistributed to the others.
        temperature: if ``weights`` is omitted, each source's weight is ``size ** (1 / temperature)``.
        epochs: size of the mixture, as a multiple of the input size.

    Returns:
        ``source``, ``n_bytes``, ``share`` and ``rate``.
    """
    numeric_args = [epochs, temperature, *(weights or {}).values()]
    if not temperature or not all(0 <= value < math.inf for value in numeric_args):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    doc_size = coalesce(octet_length("text"), lit(0)) + 1
    weight = (
        F.pow("n_bytes", 1 / temperature)
        if weights is None
        else _weight_by_source(weights)
    )
    sizes = docs.groupBy("source").agg(F.sum(doc_size).alias("n_bytes"))
    totals = F.sum("n_bytes"), F.sum(weight)
    sources, (total_bytes, total_weight) = materialize_with_metrics(
        sizes, checkpointed, *totals
    )
    share = weight / (total_weight or 1.0)
    rate = share * (epochs * (total_bytes or 0)) / col("n_bytes")
    # Round to float precision to mask nondeterminism from the order in which weights are summed.
    return sources.withColumns(
        {"share": share, "rate": rate.cast("float").cast("double")}
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, *, seed: int = 0, numbered: bool = False
) -> DataFrame:
    """Resample documents with Poisson counts whose mean is the source's rate, then shuffle them.

    Entire rows are replicated, regardless of their text. Sources without a positive rate are
    excluded. Null ids, texts and sources are treated as regular values. Duplicate rows get the same
    count, and each produces its own copies. Empty input produces empty output.

    Args:
        rates: one row per ``source``, with its ``rate``; see :func:`compute_repetition_rates`.
        numbered: add ``copy``, a zero-based copy index, and ``shuffle_key``, a value from 0 to 1 by
            which the rows are globally sorted. Existing columns with those names are overwritten.
    """
    source_col, rate_col, draw_col = get_unused_column_names(
        docs, "source", "rate", "draw"
    )
    count_col, copy_col, key_col = get_unused_column_names(docs, "count", "copy", "key")
    n_partitions = get_parallelism(docs.sparkSession)
    active_rates = (
        rates.where("rate > 0")
        .selectExpr("source", "double(rate)")
        .toDF(source_col, rate_col)
    )
    high_rates, low_rates = split_by(active_rates, f"{rate_col} > {STEEP_RATE}")
    is_high_rate = col(rate_col) > STEEP_RATE
    n_bytes, n_high_rates = active_rates.agg(
        estimate_size_bytes(active_rates.columns), count_if(is_high_rate)
    ).first()
    keyed_docs = docs.withColumn(source_col, col("source"))

    def sample_copy_counts(source_rates: DataFrame) -> DataFrame:
        return (
            join_lookup_table(
                keyed_docs, source_rates, [source_col], "inner", n_bytes=n_bytes
            )
            .withColumn(draw_col, _hash_to_uniform(lit(seed), "doc_id", "text"))
            .withColumn(count_col, poisson_quantile(col(draw_col), col(rate_col)))
        )

    copies = sample_copy_counts(low_rates).withColumn(
        copy_col, _explode_range(lit(0), col(count_col))
    )
    if n_high_rates:
        # Explode into chunks and repartition first. Chunks of sqrt(count) give both steps equal fan-out.
        chunk_size = ceil(sqrt(count_col)).cast("int")
        copies = copies.union(
            sample_copy_counts(high_rates)
            .withColumn(copy_col, _explode_range(lit(0), col(count_col), chunk_size))
            .repartition(n_partitions, draw_col, copy_col)
            .withColumn(
                copy_col,
                _explode_range(
                    col(copy_col), least(col(copy_col) + chunk_size, count_col)
                ),
            )
        )
    copies = copies.withColumn(key_col, _hash_to_uniform(draw_col, copy_col)).drop(
        source_col, rate_col, draw_col, count_col
    )

    # The keys are uniform, so equal-width range partitions are balanced without a sampling pass.
    partition_id = (col(key_col) * n_partitions).cast("int")
    mixture = copies.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        key_col
    )
    if numbered:
        mixture = mixture.withColumns(
            {"copy": col(copy_col), "shuffle_key": col(key_col)}
        )
    return mixture.drop(copy_col, key_col)


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space to avoid underflow for a large ``mean``. The sum is truncated
    ten standard deviations above the mean, where the CDF equals 1 in double precision.
    """

    def make_state(log_mass: Column, cdf: Column, count: Column) -> Column:
        return struct(
            log_mass.alias("log_mass"), cdf.alias("below"), count.alias("count")
        )

    def update_state(acc: Column, next_count: Column) -> Column:
        cdf = acc["below"] + exp(acc["log_mass"])
        count = when(cdf <= probability, next_count).otherwise(acc["count"])
        return make_state(acc["log_mass"] + log(mean / next_count), cdf, count)

    counts = sequence(lit(1), (mean + 10 * sqrt(mean) + 10).cast("int"))
    return aggregate(counts, make_state(-mean, lit(0.0), lit(0)), update_state)["count"]


def _weight_by_source(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)).cast("array<string>"),
        lit(list(named_weights.values())).cast("array<double>"),
    )
    source_weight = coalesce(weight_map[col("source")], lit(0.0))
    return when(isnull("source"), float(weights.get(None, 0))).otherwise(source_weight)


def _explode_range(start: Column, end: Column, step: Column | None = None) -> Column:
    """Generate one row per value in ``[start, end)``, or no rows if the range is empty."""
    return explode(when(start < end, sequence(start, end - 1, step)))


def _hash_to_uniform(*cols: str | Column) -> Column:
    return shiftrightunsigned(xxhash64(*cols), 64 - _DOUBLE_BITS) / 2.0**_DOUBLE_BITS
