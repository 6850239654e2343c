"""Stateful per-key computations across micro-batches.

Each takes a ``state_name`` for its state table, the batch's ``records``, their ``keys`` and a
non-null integer column ``order_col``. Micro-batches must arrive in that order; rows within a batch
may be unordered. A key's state row has a null ``order_col``, so it sorts before the key's records.
The records are read several times, so cache them if they are expensive to compute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidewheel.operators.blocks import Blocks, split_into_blocks
from tidewheel.operators.marks import find_spaced_marks
from tidewheel.operators.recurrence import compute_linear_recurrence
from tidewheel.operators.running import Sum, RunningAggregate, with_running_aggregates
from tidewheel.operators.sums import sum_by_key
from tidewheel.sinks.outputs import get_schema_ddl
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.streaming.runner import MicroBatch


def define_state_table(
    name: str, template_df: DataFrame, keys: Sequence[str] | None = None
) -> VersionedTable:
    """Define a job's state table ``name`` with the schema of ``template_df``."""
    return VersionedTable(f"_state/{name}", get_schema_ddl(template_df), keys)


def union_with_state(records: DataFrame, state: DataFrame) -> DataFrame:
    """Union a batch's records with the state rows, flagging the batch's records as ``is_new``."""
    return records.selectExpr("*", "true AS is_new").union(
        state.selectExpr("*", "false")
    )


def partition_with_state(
    state: DataFrame, records: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Blocks:
    """Partition the records into blocks, with each key's state rows sorted first."""
    return split_into_blocks(
        records.unionByName(state, allowMissingColumns=True),
        keys,
        order_cols,
        like=records,
    )


def update_running_sums(
    batch: MicroBatch,
    state_name: str,
    records: DataFrame,
    keys: Sequence[str],
    *order_cols: str,
    opening: Callable[[], DataFrame] | None = None,
    settled: str = "true",
    alongside: Mapping[str, RunningAggregate] | None = None,
    **sums: str,
) -> Blocks:
    """Add the running sum of each named integer expression to the records.

    Args:
        opening: returns the initial sums per key. Called only for the query's first batch.
        settled: condition selecting the records that are added to the state. Other records also
            get running sums, but are expected to be passed again in a later batch.
        alongside: additional running aggregates over this batch only. They reuse the same sort.
    """
    records = records.withColumns(
        {column: expr(f"bigint({sql})") for column, sql in sums.items()}
    )
    state_table = define_state_table(state_name, records.select(*keys, *sums), keys)
    use_initial_state = opening is not None and batch.id == 0
    state = (
        opening().select(*keys, *sums)
        if use_initial_state
        else batch.state(state_table, records)
    )

    increments = records.where(settled).selectExpr(*keys, *sums, "1 AS _unsaved")
    merged = increments.unionByName(
        state.selectExpr("*", f"{use_initial_state:d} AS _unsaved")
    )
    totals = sum_by_key(
        merged, keys, **{column: column for column in (*sums, "_unsaved")}
    )
    batch.upsert(state_table, totals.where("_unsaved > 0"))

    blocks = partition_with_state(state, records, keys, order_cols)
    summed = with_running_aggregates(
        blocks, **{column: Sum(column) for column in sums}, **(alongside or {})
    )
    return summed.where(f"{order_cols[0]} IS NOT NULL")


def update_linear_recurrence(
    batch: MicroBatch,
    state_name: str,
    records: DataFrame,
    keys: Sequence[str],
    order_col: str,
    keep: str,
    **additive_terms: str,
) -> DataFrame:
    """Apply :func:`~tidewheel.operators.recurrence.compute_linear_recurrence` across micro-batches.

    Also adds ``n``, the row number within the key, which the expressions may reference.
    """
    state_cols = [f"0D AS {column}" for column in additive_terms]
    state_table = define_state_table(
        state_name, records.selectExpr(*keys, "0L AS n", *state_cols), keys
    )
    blocks = partition_with_state(
        batch.state(state_table, records), records, keys, [order_col]
    )
    inputs = {
        column: f"IF({order_col} IS NULL, {column}, {sql})"
        for column, sql in additive_terms.items()
    }
    recurrence = compute_linear_recurrence(
        with_running_aggregates(blocks, n=Sum("coalesce(n, 1)")),
        f"IF({order_col} IS NULL, 0, {keep})",
        **inputs,
    )
    rows = batch.cached(recurrence.result().where(f"{order_col} IS NOT NULL"))

    latest_exprs = [
        expr(f"max_by({column}, n) AS {column}") for column in ("n", *additive_terms)
    ]
    batch.upsert(state_table, rows.groupBy(*keys).agg(*latest_exprs))
    return rows


def update_source_watermarks(
    batch: MicroBatch,
    state_name: str,
    records: DataFrame,
    keys: Sequence[str],
    order_col: str,
    time_col: str,
    interval_us: int,
    **count_conditions: str,
) -> Blocks:
    """Add ``watermark_us``, the watermark of the record's source just before the record.

    A source's first timestamped record sets its watermark, and each record at least
    ``interval_us`` past the watermark advances it. These records are flagged ``is_mark``.

    Args:
        count_conditions: conditions by output column. Each adds a per-source running count of
            matching records. The counts use the same sort as the watermarks, so duplicates of a
            record, which get different watermarks, are counted in watermark order.
    """
    records = records.withColumns(
        {
            c: expr(f"IF({condition}, 1L, 0L)")
            for c, condition in count_conditions.items()
        }
    )
    state_table = define_state_table(
        state_name, records.select(*keys, time_col, *count_conditions), keys
    )
    blocks = partition_with_state(
        batch.state(state_table, records), records, keys, [order_col]
    )
    if count_conditions:
        blocks = with_running_aggregates(
            blocks, **{c: Sum(c) for c in count_conditions}
        )
    marked = find_spaced_marks(blocks, time_col, interval_us).rows.where(
        f"{order_col} IS NOT NULL"
    )
    marked = batch.cached(marked.drop("n_marks"))

    latest_watermark = expr(f"max(IF(is_mark, {time_col}, mark)) AS {time_col}")
    batch.upsert(
        state_table,
        marked.groupBy(*keys).agg(
            latest_watermark, *(F.max(c).alias(c) for c in count_conditions)
        ),
    )
    return blocks.with_rows(marked.withColumnRenamed("mark", "watermark_us"))


def segment_by_sum_limit(
    batch: MicroBatch,
    state_name: str,
    records: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: str,
    limit: int,
) -> DataFrame:
    """Close a key's group of records whenever its sum of ``value`` exceeds ``limit``.

    Returns the groups closed in this batch: the keys, ``group_no``, ``first`` and ``last`` (the
    ``order_col`` of their first and last record), ``n`` and ``total``.
    """
    partial_groups = records.selectExpr(
        *keys,
        "0L AS closed",
        f"{order_col} AS first",
        f"{order_col} AS last",
        "1L AS n",
        f"bigint({value}) AS total",
    )
    state_table = define_state_table(state_name, partial_groups.drop("last"), keys)
    summed = with_running_aggregates(
        partition_with_state(
            batch.state(state_table, partial_groups), partial_groups, keys, ["last"]
        ),
        level=Sum("total"),
        closed=Sum("closed"),
    )
    groups = batch.cached(
        find_spaced_marks(summed, "level", limit + 1, start=0)
        .rows.groupBy(*keys, expr("closed + n_marks + 1 AS group_no"))
        .agg(
            expr("min(first) AS first"),
            expr("max(last) AS last"),
            expr("sum(n) AS n"),
            expr("sum(total) AS total"),
        )
        .where("last IS NOT NULL")
    )

    is_closed = f"total > {limit:d}"
    reset_state = (
        "struct(group_no AS closed, bigint(NULL) AS first, 0L AS n, 0L AS total)"
    )
    open_state = "struct(group_no - 1 AS closed, first, n, total)"
    latest_state = expr(
        f"max_by(IF({is_closed}, {reset_state}, {open_state}), group_no) AS open"
    )
    batch.upsert(
        state_table, groups.groupBy(*keys).agg(latest_state).select(*keys, "open.*")
    )
    return groups.where(is_closed)
