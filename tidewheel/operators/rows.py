"""Row-level operators: labelling, splitting, unioning, ranking and exploding."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from tidewheel.session import estimate_task_count

_CHUNKS_PER_TASK = 16
_WINDOW_GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def split_by(df: DataFrame, condition: str) -> tuple[DataFrame, DataFrame]:
    """Return the rows that match ``condition`` and the rest. A null result counts as false."""
    return df.where(condition), df.where(f"({condition}) IS NOT TRUE")


def union_with_label(label_col: str, branches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames, storing each row's branch name in ``label_col``.

    Columns missing from a branch are filled with nulls.
    """
    labelled_dfs = (
        df.select(lit(name).alias(label_col), "*") for name, df in branches.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        labelled_dfs,
    )


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per key by the SQL ``order_by``, with a 1-based ``rank_col``.

    Avoids shuffling all rows of a skewed key to one task. Spark pushes a small limit below the
    shuffle automatically; a larger one is first applied per key and input partition.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {order_by})"
        return input_df.withColumn(rank_col, expr(rank_expr)).where(
            f"{rank_col} <= {limit:d}"
        )

    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_CONF)):
        salted_df = df.withColumn("_share", spark_partition_id())
        df = rank_and_limit(salted_df, *keys, "_share").drop("_share")
    return rank_and_limit(df, *keys)


def sort_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Sort each group within a single partition and flag its first row in ``_first``."""
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_cols)}"
    flagged_df = df.withColumn("_first", expr(f"row_number() OVER ({window}) = 1"))
    return flagged_df.sortWithinPartitions(*group_cols, *order_cols)


def expand_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each inclusive range into one row per number, dropping ``start_col`` and ``end_col``.

    Eagerly computes the total size of the ranges. Long ranges are split into chunks, which are
    repartitioned across the cluster before being exploded.
    """
    n_rows = df.selectExpr(f"sum({end_col} - {start_col} + 1)").first()[0] or 0
    n_tasks = estimate_task_count(df.sparkSession, n_rows)
    step = n_rows // (n_tasks * _CHUNKS_PER_TASK) + 1
    chunks_df = df.withColumn(
        "_from", expr(f"explode(sequence({start_col}, {end_col}, {step}L))")
    )
    numbers = expr(f"explode(sequence(_from, least(_from + {step - 1}, {end_col})))")
    repartitioned_df = chunks_df.repartition(n_tasks, *chunks_df.columns)
    return repartitioned_df.withColumn(output_col, numbers).drop(
        "_from", start_col, end_col
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small file scan across all cores before heavy work. Large scans are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )
