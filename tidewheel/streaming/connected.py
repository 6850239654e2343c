"""Apply settings updates from a control stream to a data stream."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tidewheel.operators.asof import asof_join
from tidewheel.operators.rows import union_with_label
from tidewheel.operators.running import Last
from tidewheel.streaming.keyed import define_state_table
from tidewheel.streaming.runner import MicroBatch

_SIDES = "data", "control"


def connect(data: DataFrame, control: DataFrame) -> DataFrame:
    """Union two streams with different schemas so that they share micro-batches."""
    prefixed = {
        side: stream.toDF(*(f"{side}_{column}" for column in stream.columns))
        for side, stream in zip(_SIDES, (data, control))
    }
    return union_with_label("side", prefixed)


def split_connected_batch(batch: MicroBatch) -> list[DataFrame]:
    """Cache a micro-batch of connected streams and split it into data rows and control rows."""
    rows = batch.cached(batch.rows)

    def get_unprefixed_columns(prefix: str) -> list[str]:
        return [
            f"{c} AS {c.removeprefix(prefix)}"
            for c in rows.columns
            if c.startswith(prefix)
        ]

    return [
        rows.where(f"side = '{side}'").selectExpr(get_unprefixed_columns(f"{side}_"))
        for side in _SIDES
    ]


def with_current_settings(
    batch: MicroBatch,
    state_name: str,
    data: DataFrame,
    updates: DataFrame,
    defaults: Mapping[str, int | None],
    *,
    data_order: tuple[str, str],
    update_order: tuple[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`~tidewheel.operators.asof.asof_join` incrementally across micro-batches.

    Data must arrive in time order, and an update must arrive no later than the data it applies to.
    Updates may arrive arbitrarily early: those ahead of the data are buffered in state, and the
    rest are compacted to one row per key.

    Out-of-order rows are processed in the batch they arrive in. Because this can change the
    results, they are also written to ``out_of_turn/data`` or ``out_of_turn/updates``.
    """
    time_col, update_id_col = update_order
    updates = updates.select(*keys, time_col, update_id_col, *defaults)
    state_table = define_state_table(
        state_name, updates.selectExpr("*", f"{time_col} AS reached")
    )
    state = batch.state(state_table)
    all_updates = updates.unionByName(state.where("reached IS NULL").drop("reached"))
    max_data_time = _check_order(batch, data, data_order[0], updates, time_col, state)

    pending_id = when(col(time_col) <= lit(max_data_time), None).otherwise(
        col(update_id_col)
    )
    latest_exprs = [
        Last(c).aggregate(update_order).alias(c)
        for c in (time_col, update_id_col, *defaults)
    ]
    compacted = (
        all_updates.withColumn("_waiting", pending_id)
        .groupBy(*keys, "_waiting")
        .agg(*latest_exprs)
    )
    # A sentinel row passes the data's high-water mark to the next batch.
    progress = (
        batch.spark.sql("SELECT 1").select(lit(max_data_time).alias("reached")).dropna()
    )
    batch.store(state_table, compacted.unionByName(progress, allowMissingColumns=True))
    return asof_join(
        data,
        all_updates,
        defaults,
        data_order=data_order,
        update_order=update_order,
        keys=keys,
    )


def _check_order(
    batch: MicroBatch,
    data: DataFrame,
    data_time_col: str,
    updates: DataFrame,
    update_time_col: str,
    state: DataFrame,
) -> int | None:
    """Report late data and late updates, and return the latest data time seen so far.

    The first query materializes the batch's cache, so it reads only one side. Otherwise Spark would
    materialize it for both sides concurrently, and different executors would read and cache the
    same input.
    """
    times = {
        "data": data.selectExpr(f"{data_time_col} AS data_time"),
        "state": state.select("reached"),
    }
    time_stats = union_with_label("origin", times).selectExpr(
        "max(reached) AS before",
        "greatest(max(reached), max(data_time)) AS after",
        "min(data_time) < max(reached) AS has_late_data",
    )
    previous_max_time, max_time, has_late_data = time_stats.first()
    if has_late_data:
        batch.report_out_of_turn(
            "data", data.where(col(data_time_col) < previous_max_time)
        )
    if previous_max_time is not None:
        late_updates = updates.where(col(update_time_col) <= previous_max_time)
        if late_updates.count():
            batch.report_out_of_turn("updates", late_updates)
    return max_time
