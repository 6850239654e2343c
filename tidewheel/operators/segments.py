"""Split each key's history into consecutive segments, by trigger or by session gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidewheel.operators.blocks import Blocks
from tidewheel.operators.folds import concat_values
from tidewheel.operators.joins import join_lookup_table
from tidewheel.operators.running import (
    Max,
    Sum,
    RunningAggregate,
    with_running_aggregates,
)


def with_is_due(
    df: DataFrame, keys: Sequence[str], order_col: str, fires: str
) -> DataFrame:
    """Add ``is_due``: whether this record or a later one with the same key matches ``fires``."""
    last_firings_df = (
        df.where(fires).groupBy(*keys).agg(expr(f"max({order_col}) AS _last"))
    )
    is_due = f"({order_col} <= _last) IS TRUE AS is_due"
    return join_lookup_table(df, last_firings_df, keys).selectExpr(
        "* EXCEPT (_last)", is_due
    )


def segment_by_firings(
    blocks: Blocks, value: str, fires: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Split records into segments, closing a segment at each record that matches ``fires``.

    The input must include ``n_fired``, the running count of matching records. Returns the keys,
    ``firing_no``, the segment's concatenated values as ``text`` and its ``aggregates``.
    """
    numbered = blocks.with_columns(firing_no=f"n_fired + IF({fires}, 0, 1)")
    return concat_values(numbered, value, by=["firing_no"], **aggregates)


def merge_sessions(partial_sessions: Blocks, idle_us: int) -> DataFrame:
    """Merge each key's partial sessions, starting a new session after a gap longer than ``idle_us``.

    A partial session has its concatenated values in ``text``, their count in ``n``, and its first
    and last timestamps in ``first_us`` and ``last_us``. It can be a single record or streaming state
    carried over from earlier micro-batches. Partial sessions must be ordered by time.
    """
    gaps = with_running_aggregates(
        partial_sessions, _previous=Max("last_us", before=True)
    )
    starts = with_running_aggregates(
        gaps, _start=Max(f"IF(first_us - _previous <= {idle_us:d}, NULL, first_us)")
    )
    sessions_df = concat_values(
        starts, "text", by=["_start"], last_us=Max("last_us"), n=Sum("n")
    )
    return sessions_df.withColumnRenamed("_start", "first_us")
