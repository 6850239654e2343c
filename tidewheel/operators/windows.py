"""Batch tumbling windows: half-open, epoch-aligned and identified by their start, ``window_us``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidewheel.functions.time import window_start
from tidewheel.operators.sums import sum_by_key


def with_window(df: DataFrame, time_us: str, size_us: int) -> DataFrame:
    """Add the window start, ``window_us``, to a batch or streaming DataFrame."""
    if size_us < 1:
        raise ValueError(f"a window's size must be positive, not {size_us}")
    return df.withColumn("window_us", window_start(time_us, size_us))


def window_sums(
    df: DataFrame, time_us: str, size_us: int, keys: Sequence[str], **sums: str
) -> DataFrame:
    """Sum each named expression per window and key. Empty windows are omitted."""
    return sum_by_key(with_window(df, time_us, size_us), ["window_us", *keys], **sums)


def rollup_window_sums(
    df: DataFrame,
    time_us: str,
    sizes_us: Sequence[int],
    keys: Sequence[str],
    **sums: str,
) -> DataFrame:
    """Return :func:`window_sums` for several window sizes, identified by ``size_us``.

    The input is read and summed once at the smallest size, then rolled up. Every other size must
    be a multiple of the smallest.
    """
    min_size_us = min(sizes_us)
    if any(size % min_size_us for size in sizes_us):
        raise ValueError(f"the smallest window size must divide the others: {sizes_us}")
    size_literals = ", ".join(f"{size:d}L" for size in sizes_us)
    exploded_df = (
        window_sums(df, time_us, min_size_us, keys, **sums)
        .selectExpr("*", f"explode(array({size_literals})) AS size_us")
        .withColumn("window_us", window_start("window_us", "size_us"))
    )
    return sum_by_key(
        exploded_df, ["size_us", "window_us", *keys], **{name: name for name in sums}
    )
