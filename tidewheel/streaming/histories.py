"""Streaming history triggers. See :mod:`tidewheel.streaming.keyed` for the common arguments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tidewheel.operators.blocks import Blocks, split_into_blocks
from tidewheel.operators.histories import build_history_pages, assemble_full_histories
from tidewheel.operators.joins import null_safe_join
from tidewheel.operators.rows import get_top_n_per_key, split_by
from tidewheel.operators.running import Max, Sum, with_recent_values
from tidewheel.operators.segments import segment_by_firings, merge_sessions, with_is_due
from tidewheel.operators.sums import sum_by_key
from tidewheel.sinks.growing import AppendOnlyTable
from tidewheel.sinks.outputs import get_schema_ddl
from tidewheel.streaming.keyed import (
    partition_with_state,
    update_running_sums,
    define_state_table,
)
from tidewheel.streaming.runner import MicroBatch


def update_unbounded_histories(
    batch: MicroBatch,
    state_name: str,
    numbered: Blocks,
    value: str,
    trigger_condition: str,
    columns: Sequence[str],
) -> DataFrame:
    """Apply :func:`~tidewheel.operators.histories.emit_when` incrementally across micro-batches.

    ``numbered`` holds the records with ``n``, their running count across all batches. Each batch
    appends its pages to the state and reads only the partitions of keys whose trigger fires.
    """
    pages = batch.cached(
        build_history_pages(numbered, value, trigger_condition, columns)
    )
    state_table = AppendOnlyTable(
        f"_state/{state_name}", get_schema_ddl(pages.drop("firings")), numbered.keys
    )
    previous_pages = batch.extend(
        state_table, pages, recall=pages.where("size(firings) > 0")
    )
    return assemble_full_histories(
        pages.unionByName(previous_pages, allowMissingColumns=True), numbered.keys
    )


def update_capped_histories(
    batch: MicroBatch,
    state_name: str,
    records: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: str,
    max_length: int,
) -> DataFrame:
    """Add ``n``, the row number within the key, and the key's ``recent`` values to each record.

    The state holds each key's last ``max_length`` records. The latest one stores the key's count.
    """
    weighted = records.selectExpr("*", "1L AS n")
    state_table = define_state_table(state_name, weighted)
    rows = weighted.selectExpr("*", "1 AS _is_new").union(
        batch.state(state_table).selectExpr("*", "0")
    )

    latest_rows = get_top_n_per_key(rows, keys, f"{order_col} DESC", max_length, "_age")
    counted = null_safe_join(
        latest_rows, sum_by_key(rows, keys, _count="n"), keys, "inner"
    )
    batch.store(state_table, counted.withColumn("n", expr("IF(_age = 1, _count, 0)")))

    numbered = with_recent_values(
        split_into_blocks(rows, keys, [order_col, "_is_new"]),
        value,
        max_length,
        n=Sum("n"),
    )
    return numbered.where("_is_new = 1").result().drop("_is_new")


def emit_and_purge_histories(
    batch: MicroBatch,
    state_name: str,
    records: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: str,
    trigger_condition: str,
) -> DataFrame:
    """Emit and purge a key's values at each record that matches ``trigger_condition``.

    Returns the keys, ``firing_no``, the triggering record's ``order_col``, ``n`` and ``history``.
    Records after the last firing are buffered in state as individual rows, so a key that never
    fires is never collected into a single partition.
    """
    state_table = define_state_table(state_name, records)
    rows = batch.cached(
        with_is_due(
            records.unionByName(batch.state(state_table)),
            keys,
            order_col,
            trigger_condition,
        )
    )
    ready_rows, pending_rows = split_by(rows, "is_due")
    batch.store(state_table, pending_rows)

    counted = update_running_sums(
        batch,
        f"{state_name}_counts",
        ready_rows,
        keys,
        order_col,
        n_fired=f"IF({trigger_condition}, 1, 0)",
    )
    histories = segment_by_firings(
        counted, value, trigger_condition, n=Sum("1"), **{order_col: Max(order_col)}
    )
    return histories.withColumnRenamed("text", "history")


def sessionize(
    batch: MicroBatch,
    state_name: str,
    records: DataFrame,
    keys: Sequence[str],
    order_cols: tuple[str, str],
    value: str,
    gap_us: int,
) -> DataFrame:
    """Group each key's values into sessions that close after more than ``gap_us`` of inactivity.

    ``order_cols`` names the time and id columns. The latest time in the stream is the clock for all
    keys, so an inactive key is evicted from state even if it sends no further records.

    Returns the sessions that this batch closed or left open: the keys, ``first_us``,
    ``last_us``, ``n``, ``history`` and ``is_open``.
    """
    time_col, id_col = order_cols
    partial_sessions = records.selectExpr(
        *keys,
        id_col,
        f"{time_col} AS first_us",
        f"{time_col} AS last_us",
        f"string({value}) AS text",
        "1L AS n",
    )
    state_table = define_state_table(state_name, partial_sessions.drop(id_col))
    blocks = partition_with_state(
        batch.state(state_table), partial_sessions, keys, ["first_us", id_col]
    )

    max_time_us = partial_sessions.agg(F.max("last_us")).first()[0]
    is_open = expr(
        "true" if max_time_us is None else f"last_us >= {max_time_us - gap_us}"
    )
    sessions = batch.cached(merge_sessions(blocks, gap_us)).withColumn(
        "is_open", is_open
    )
    batch.store(state_table, sessions.where("is_open"))
    return sessions.withColumnRenamed("text", "history")
