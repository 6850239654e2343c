"""Backward as-of join: enrich each row with the settings in effect at its timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit

from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.running import Last, with_running_aggregates
from tidewheel.session import MAX_BROADCAST_UPDATES

# Each row is compared with every broadcast interval that overlaps its time bucket.
MAX_INTERVALS_PER_BUCKET = 512


def asof_join(
    data: DataFrame,
    updates: DataFrame,
    defaults: Mapping[str, int | None],
    *,
    data_order: tuple[str, str],
    update_order: tuple[str, str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add the value of each setting as of each data row's timestamp.

    Without join keys, the updates are counted first. If there are few enough, they are broadcast
    and the data is not shuffled. In all other cases both inputs may be of any size.

    Args:
        data: the rows to enrich. Rows with a null timestamp get the defaults.
        updates: has one column per setting, where null means "unchanged". Updates with a null
            timestamp are ignored.
        defaults: maps each setting name to its value before any update.
        data_order: the integer timestamp and id columns of ``data``.
        update_order: the integer timestamp and id columns of ``updates``. An update is effective
            from its timestamp, inclusive, and ties are broken by the highest id.
        keys: the join keys. If empty, updates apply to all rows.
    """

    def alias_order(order: tuple[str, str]) -> list[str]:
        return [f"{order[0]} AS _time", f"{order[1]} AS _id"]

    names = list(defaults)
    df = data.selectExpr("*", *alias_order(data_order))
    changes = updates.selectExpr(*keys, *names, *alias_order(update_order)).where(
        "_time IS NOT NULL"
    )
    intervals = None if keys else _collect_broadcast_intervals(changes, names)
    if intervals is None:
        joined = _join_by_forward_fill(df, changes, names, keys)
    else:
        joined = _join_by_broadcast(df, intervals)
    settings = [
        coalesce(name, lit(value)).alias(name) for name, value in defaults.items()
    ]
    return joined.select(*data.columns, *settings)


def _collect_broadcast_intervals(
    changes: DataFrame, names: Sequence[str]
) -> pa.Table | None:
    """Collect the changes as validity intervals ending at ``_until``, for a broadcast join.

    Returns None if there are no changes or too many, if they are too densely clustered in time, or
    if any change leaves a setting null.
    """
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in names)
    n_total, n_complete = changes.selectExpr(
        "count(*)", f"count_if({is_complete})"
    ).first()
    if not 0 < n_total == n_complete <= MAX_BROADCAST_UPDATES.get(changes.sparkSession):
        return None

    sorted_changes = changes.toArrow().sort_by(
        [("_time", "ascending"), ("_id", "descending")]
    )
    times, latest_indices = np.unique(
        sorted_changes["_time"].to_numpy(), return_index=True
    )
    _, bucket_counts = np.unique(times // _bucket_width(times), return_counts=True)
    if bucket_counts.max() > MAX_INTERVALS_PER_BUCKET:
        return None
    end_times = pa.array([*times[1:].tolist(), None], pa.int64())
    return (
        sorted_changes.take(latest_indices)
        .drop_columns("_id")
        .append_column("_until", end_times)
    )


def _bucket_width(times: np.ndarray) -> int:
    """Return a width that gives about two buckets per timestamp. ``times`` must be ascending."""
    return (int(times[-1]) - int(times[0])) // (2 * len(times)) + 1


def _join_by_broadcast(df: DataFrame, intervals: pa.Table) -> DataFrame:
    """Broadcast hash join on fixed-width time buckets, then apply the exact range condition."""
    times = intervals["_time"].to_numpy()
    width = _bucket_width(times)
    buckets = f"sequence(_from DIV {width}, coalesce(_until, _from) DIV {width})"
    bucketed_intervals = (
        df.sparkSession.createDataFrame(intervals)
        .withColumnRenamed("_time", "_from")
        .selectExpr("*", f"explode({buckets}) AS _bucket")
    )
    join_condition = f"""least(_time, {times[-1]}L) DIV {width} = _bucket
                  AND _from <= _time AND (_time < _until OR _until IS NULL)"""
    return df.join(broadcast(bucketed_intervals), expr(join_condition), "left")


def _join_by_forward_fill(
    df: DataFrame, changes: DataFrame, names: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Union both inputs into one timeline per key and forward-fill each setting."""
    timeline = df.selectExpr("*", "1 AS _side").unionByName(
        changes.selectExpr("*", "0 AS _side"), allowMissingColumns=True
    )
    blocks = split_into_blocks(timeline, keys, ["_time", "_side", "_id"])
    return with_running_aggregates(
        blocks, **{name: Last(name) for name in names}
    ).rows.where("_side = 1")
