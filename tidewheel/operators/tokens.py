"""Tokenization and word counts for batch or streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode, sort_array

from tidewheel.functions.text import ASCII_WORD, words


def tokenize(
    df: DataFrame,
    text_col: str,
    keep_cols: Sequence[str] = (),
    pattern: str = ASCII_WORD,
) -> DataFrame:
    """Return one row per word in ``text_col``, with ``keep_cols``, a 0-based ``pos`` and ``word``."""
    tokens_df = df.select(
        *keep_cols, posexplode(words(text_col, pattern)).alias("pos", "word")
    )
    return tokens_df.selectExpr(*keep_cols, "bigint(pos) AS pos", "word")


def count_words(df: DataFrame, text_col: str, pattern: str = ASCII_WORD) -> DataFrame:
    """Return each ``word`` with its occurrence count ``n``."""
    return (
        tokenize(df, text_col, pattern=pattern)
        .groupBy("word")
        .agg(expr("count(*) AS n"))
    )


def count_words_and_documents(
    df: DataFrame,
    text_col: str,
    group_cols: Sequence[str] = (),
    pattern: str = ASCII_WORD,
) -> DataFrame:
    """Return the occurrence count ``n`` and document frequency ``n_docs`` per group and ``word``.

    Each input row is a document. Sorting its words makes duplicates adjacent, so documents can be
    counted with a plain sum. A distinct count would shuffle every (word, document) pair.
    """
    return (
        df.select(*group_cols, sort_array(words(text_col, pattern)).alias("_words"))
        .selectExpr("*", "array_prepend(_words, '') AS _earlier")
        .selectExpr(
            *group_cols, "inline(arrays_zip(_words, _earlier)) AS (word, _previous)"
        )
        .where("word IS NOT NULL")
        .groupBy(*group_cols, "word")
        .agg(expr("count(*) AS n"), expr("count_if(word != _previous) AS n_docs"))
    )
