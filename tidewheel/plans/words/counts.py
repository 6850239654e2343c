"""Word counts over stored text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewheel.functions.text import ASCII_WORD, UNICODE_WORD, words
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.rows import spread
from tidewheel.operators.running import Sum, with_running_aggregates
from tidewheel.operators.tokens import count_words, count_words_and_documents, tokenize
from tidewheel.plans.catalog import job, query
from tidewheel.session import checkpointed, new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sources.tables import DOCUMENTS, TEXT_LINES

WORD_COUNTS = Output("word_counts", "word string, n bigint")


@job
def write_word_counts(
    spark: SparkSession, text_lines: str, output: str, *, pattern: str = ASCII_WORD
) -> DataFrame:
    """Count word occurrences in a table of lines and overwrite the previous output."""
    lines = spread(TEXT_LINES.read(spark, text_lines))
    return WORD_COUNTS.replace(count_words(lines, "line_text", pattern), output)


@query
def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of occurrences of each word across all lines."""
    return write_word_counts(spark, TEXT_LINES.path(data_dir), new_scratch_dir(spark))


@query
def tokenize_lines(
    spark: SparkSession, data_dir: str, *, pattern: str = ASCII_WORD
) -> DataFrame:
    """Return one row per token, with its position in the line."""
    return tokenize(
        spread(TEXT_LINES.load(spark, data_dir)), "line_text", ["line_id"], pattern
    )


@query
def unicode_word_count(
    spark: SparkSession, data_dir: str, *, pattern: str = UNICODE_WORD
) -> DataFrame:
    """Return the occurrence count and document frequency per language and word."""
    documents = spread(DOCUMENTS.load(spark, data_dir))
    return count_words_and_documents(documents, "text", ["lang"], pattern)


def words_by_line(lines: DataFrame) -> DataFrame:
    """Return ``line_id`` and ``words`` per distinct line, checkpointed to tokenize only once."""
    distinct_lines = lines.select("line_id", "line_text").distinct()
    return checkpointed(
        distinct_lines.select("line_id", words("line_text").alias("words"))
    )


@query
def running_word_count_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token of the deduplicated lines with the running count for that word."""
    tokens = (
        words_by_line(TEXT_LINES.load(spark, data_dir))
        .selectExpr("line_id", "posexplode(words) AS (pos, word)")
        .selectExpr("line_id", "bigint(pos) AS pos", "word")
    )
    return with_running_aggregates(
        split_into_blocks(tokens, ["word"], ["line_id", "pos"]), n=Sum("1")
    ).result()
