"""Regex-based word tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract_all

# Token patterns: each matches one whole word of lowercased text.
ASCII_WORD = "[a-z0-9_]+"
UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}_]+"


def words(text: str, pattern: str = ASCII_WORD) -> Column:
    """Return the lowercased words of ``text`` in order, or null for null text.

    Lowercasing uses the root collation, so the result is independent of the system locale.
    """
    lowercased = expr(f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')")
    return regexp_extract_all(lowercased, lit(pattern), 0)
