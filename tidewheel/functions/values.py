"""Column expressions for integer feed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
INT64_MAX = 2**63 - 1
PARITIES = (-1, 0, 1)


def parity(value: str) -> Column:
    """Return ``value % 2`` with the sign of ``value``: -1, 0 or 1."""
    return expr(f"bigint(({value}) % 2)")


def add_seed(total: str, seed: int) -> Column:
    """Add the initial value ``seed`` to a final sum.

    Adding it after aggregation applies it exactly once, however many partial sums Spark merged.
    """
    return expr(f"({total}) + {seed:d}")


def wrap_to_int32(value: str) -> Column:
    """Wrap ``value`` to the signed 32-bit range, emulating integer overflow."""
    return expr(f"pmod(({value}) + {2**31}, {2**32}) - {2**31}")
