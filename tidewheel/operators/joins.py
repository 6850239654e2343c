"""Skew-aware joins that check a table's size before broadcasting it."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from tidewheel.session import MAX_BROADCAST_BYTES, MIN_SPLIT_ROWS, get_parallelism

log = logging.getLogger(__name__)

# Maximum number of keys a join treats as skewed, per task and in total. With a limit of N, any key
# outside the top N has less than 1/N of the rows.
SKEWED_KEYS_PER_TASK = 4
MAX_SKEWED_KEYS = 8192
# Number of sampled rows above which a key counts as skewed.
_SAMPLED_ROWS = 64


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. ``right`` must have one row per key."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = left.join(
        right.withColumnsRenamed(aliases), expr(condition or "true"), how
    )
    return joined.drop(*aliases.values())


def join_lookup_table(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    n_bytes: int | None = None,
) -> DataFrame:
    """Join ``lookup_df``, which has one row per key, to a possibly skewed ``fact_df``.

    The lookup table is broadcast if its estimated size is small enough. Otherwise only its rows for
    the skewed keys in ``fact_df`` are broadcast, and the remaining keys use a sort-merge join.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        n_bytes: upper bound on the lookup table's :func:`estimate_size_bytes`, if already known.
    """
    if n_bytes is None:
        n_bytes = lookup_df.agg(estimate_size_bytes(lookup_df.columns)).first()[0]
    if n_bytes <= MAX_BROADCAST_BYTES.get(fact_df.sparkSession):
        return null_safe_join(fact_df, broadcast(lookup_df), keys, how)

    log.info(
        "the table for %s has %d bytes, too many to broadcast", list(keys), n_bytes
    )
    is_skewed = xxhash64(*keys).isin(list(large_key_sizes(fact_df, keys)))
    skewed_df = null_safe_join(
        fact_df.where(is_skewed), broadcast(lookup_df.where(is_skewed)), keys, how
    )
    non_skewed_df = null_safe_join(
        fact_df.where(~is_skewed), lookup_df.hint("merge"), keys, how
    )
    return skewed_df.unionByName(non_skewed_df)


def large_key_sizes(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the ``xxhash64`` of each skewed key to its estimated row count, largest first.

    The estimates come from a sample and should only be used for load balancing.
    """
    spark = df.sparkSession
    fraction = min(_SAMPLED_ROWS / MIN_SPLIT_ROWS.get(spark), 1.0)
    sample = df.select(xxhash64(*keys).alias("hash")).sample(fraction, seed=0)
    top_keys = (
        sample.groupBy("hash")
        .agg(ceil(count("*") / fraction).alias("n_rows"))
        .where(col("n_rows") > MIN_SPLIT_ROWS.get(spark))
        .orderBy(desc("n_rows"))
        .limit(min(SKEWED_KEYS_PER_TASK * get_parallelism(spark), MAX_SKEWED_KEYS))
    )
    return dict(top_keys.collect())


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key exists in ``other``. Small key sets are broadcast to avoid a shuffle."""
    return (
        join_lookup_table(df, other.select(*keys).distinct(), keys, "left_semi")
        if keys
        else df
    )


def estimate_size_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate that estimates total size as string length plus 8 bytes per field."""
    row_bytes = octet_length(struct(*columns).cast("string")) + 8 * (len(columns) + 1)
    return coalesce(F.sum(row_bytes), lit(0))
