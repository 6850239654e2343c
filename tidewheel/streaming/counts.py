"""Count occurrences of keys, such as words, across micro-batches.

Occurrences are partially aggregated before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tidewheel.operators.joins import null_safe_join
from tidewheel.operators.rows import expand_range, get_top_n_per_key
from tidewheel.operators.sums import sum_by_key
from tidewheel.streaming.keyed import define_state_table
from tidewheel.streaming.runner import MicroBatch


def running_counts(
    batch: MicroBatch, state_name: str, occurrences: DataFrame, key: str
) -> DataFrame:
    """Return one row per occurrence, with ``key`` and its running count ``n``.

    Occurrences of a key are indistinguishable, so no sort is needed: the output is generated from
    the range between the previous count and the new one.
    """
    batch_counts = sum_by_key(occurrences, [key], added="1")
    state_table = define_state_table(
        state_name, batch_counts.selectExpr(key, "added AS total"), [key]
    )
    counts = batch.cached(
        null_safe_join(
            batch_counts, batch.state(state_table, batch_counts), [key], "left"
        ).selectExpr(
            key,
            "coalesce(total, 0) + 1 AS first",
            "coalesce(total, 0) + added AS total",
        )
    )
    batch.upsert(state_table, counts)
    return expand_range(counts, "first", "total", "n")


def collect_first_occurrences(
    batch: MicroBatch, state_name: str, occurrences: DataFrame, key: str, count: int
) -> DataFrame:
    """Return the keys that reach ``count`` occurrences in this batch. Each key is emitted once.

    ``firsts`` holds those occurrences as structs of the non-key columns, sorted by those columns.
    Micro-batches must arrive in that order. Once a key has been emitted, its occurrences are
    cleared from state and only the key is retained.
    """
    order_by = ", ".join(column for column in occurrences.columns if column != key)
    new_occurrences = (
        get_top_n_per_key(occurrences, [key], order_by, count)
        .groupBy(key)
        .agg(expr(f"sort_array(collect_list(struct({order_by}))) AS fresh"))
    )
    state_table = define_state_table(
        state_name,
        new_occurrences.selectExpr(key, "fresh AS firsts", "false AS is_full"),
        [key],
    )
    merged_expr = f"slice(concat(coalesce(firsts, array()), fresh), 1, {count:d})"
    updated = batch.cached(
        null_safe_join(
            new_occurrences, batch.state(state_table, occurrences), [key], "left"
        )
        .where("is_full IS NOT TRUE")
        .selectExpr(
            key,
            f"{merged_expr} AS firsts",
            f"size({merged_expr}) = {count:d} AS is_full",
        )
    )
    batch.upsert(
        state_table, updated.withColumn("firsts", expr("IF(is_full, NULL, firsts)"))
    )
    return updated.where("is_full").drop("is_full")


def find_heavy_hitters(
    batch: MicroBatch,
    state_name: str,
    occurrences: DataFrame,
    key: str,
    min_share: float,
    n_counters: int,
) -> DataFrame:
    """Return keys that may account for ``min_share`` of all occurrences so far, with an ``estimate``.

    The state is a Misra-Gries summary of at most ``n_counters`` keys, merged as in Agarwal et al.,
    "Mergeable Summaries" (2012). After N occurrences, an estimate never overcounts and undercounts
    by at most ``N / (n_counters + 1)``. There are no false negatives.
    """
    if not 1 / (n_counters + 1) < min_share <= 1:
        raise ValueError(
            f"{n_counters} counters cannot find the keys with a share of {min_share}"
        )
    unit_counts = occurrences.selectExpr(key, "1L AS estimate")
    state_table = define_state_table(state_name, unit_counts)
    counts = unit_counts.unionByName(batch.state(state_table))
    merged = batch.cached(sum_by_key(counts, [key], estimate="estimate"))

    # Subtracting the (n_counters + 1)-th largest count from all counts leaves at most n_counters keys.
    key_counts = merged.where(f"{key} IS NOT NULL")
    first_evicted = key_counts.orderBy(desc("estimate")).offset(n_counters).first()
    cutoff = first_evicted["estimate"] if first_evicted else 0
    summary = key_counts.selectExpr(key, f"estimate - {cutoff} AS estimate").where(
        "estimate > 0"
    )

    # A sentinel row with a null key holds the total decrement, so the stored summary sums to N.
    decrement_expr = f"IF({key} IS NULL, estimate, least(estimate, {cutoff}))"
    totals = (
        sum_by_key(merged, [], seen="estimate", taken_off=decrement_expr)
        .fillna(0)
        .first()
    )
    batch.store(
        state_table, summary.union(batch.spark.sql(f"SELECT NULL, {totals.taken_off}L"))
    )
    max_error = totals.taken_off / (n_counters + 1)
    return summary.where(
        f"estimate >= {math.floor(min_share * totals.seen - max_error)}"
    )
