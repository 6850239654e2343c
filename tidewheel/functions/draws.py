"""Random choices that depend only on a seed and a row's id, so a retried task repeats them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

HASH_RANGE = 2**32


def _seeded_hash_sql(row_id: str, seed: int) -> str:
    return f"bigint(conv(left(md5(concat('{seed:d}:', string({row_id}))), 8), 16, 10))"


def draw(row_id: str, seed: int, bound: int = HASH_RANGE) -> Column:
    """Return a uniform integer from 0 to ``bound - 1``.

    It comes from the first 32 bits of the MD5 of ``<seed>:<id>``, which any other system can
    reproduce.
    """
    if not 0 < bound <= HASH_RANGE:
        raise ValueError(f"bound must be between 1 and {HASH_RANGE}, not {bound}")
    return expr(f"{_seeded_hash_sql(row_id, seed)} % {bound:d}")


def random_flag(row_id: str, seed: int) -> Column:
    """Return true for the ids whose draw falls in the upper half of the range."""
    return expr(f"{_seeded_hash_sql(row_id, seed)} >= {HASH_RANGE // 2}")


def sample_flag(row_id: str, fraction: float, seed: int) -> Column:
    """Return true for about ``fraction`` of all ids, by a hash that is cheap on large tables."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    threshold = round(fraction * HASH_RANGE)
    return expr(f"shiftrightunsigned(xxhash64({seed:d}L, {row_id}), 32) < {threshold}")
