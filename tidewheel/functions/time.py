"""Time helpers that use epoch microseconds to stay independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# 0001-01-01, the earliest timestamp that Spark supports.
YEAR_ONE_US = -719_162 * DAY


def window_start(time_us: str, size_us: int | str) -> Column:
    """Return the start of the half-open, epoch-aligned tumbling window containing ``time_us``."""
    return expr(f"({time_us}) - pmod({time_us}, {size_us})")
