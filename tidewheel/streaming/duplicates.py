"""Deduplicate streams that have at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, expr, lit

from tidewheel.operators.rows import split_by
from tidewheel.streaming.keyed import define_state_table, union_with_state
from tidewheel.streaming.runner import MicroBatch


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the smallest ``order_col``.

    ``dropDuplicates`` would keep an arbitrary row among duplicates in the same micro-batch. This
    uses a streaming aggregation instead, which must be run with ``for_each_change``. A record is
    new as long as all its deliveries have the same micro-batch timestamp.
    """
    value_cols = [column for column in stream.columns if column not in keys]
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    first_records = timestamped.groupBy(*keys).agg(
        expr("min(_batch_time) = max(_batch_time) AS _is_new"),
        *(expr(f"min_by({column}, {order_col}) AS {column}") for column in value_cols),
    )
    return first_records.where("_is_new").select(*stream.columns)


def deduplicate_by_increasing_id(
    batch: MicroBatch, state_name: str, messages: DataFrame, id_col: str
) -> DataFrame:
    """Deduplicate messages, assuming that micro-batches arrive in id order.

    The only state is the maximum id seen so far. A message at or below it is either a duplicate or
    out of order. The two cases are indistinguishable, so both go to ``out_of_turn/messages``.
    """
    ids = messages.select(id_col)
    state_table = define_state_table(state_name, ids)
    previous_max_id, batch_min_id, max_id = (
        union_with_state(ids, batch.state(state_table))
        .selectExpr(
            f"max({id_col}) FILTER (WHERE NOT is_new)",
            f"min({id_col}) FILTER (WHERE is_new)",
            f"max({id_col})",
        )
        .first()
    )
    batch.store(
        state_table, batch.spark.sql("SELECT 1").select(lit(max_id).alias(id_col))
    )
    if None not in (previous_max_id, batch_min_id) and batch_min_id <= previous_max_id:
        messages, late_messages = split_by(messages, f"{id_col} > {previous_max_id}L")
        batch.report_out_of_turn("messages", late_messages)
    return batch.cached(messages.distinct())
