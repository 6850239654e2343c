"""Total sums per key. Spark partially aggregates before the shuffle, so skew needs no handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: Sequence[str], **sums: str) -> DataFrame:
    """Return one row per key with the sum of each named expression. ``n="1"`` counts the rows."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items())
    )
