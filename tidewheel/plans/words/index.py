"""Group text lines by word (inverted index) and by connection (transcripts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.folds import concat_values
from tidewheel.operators.running import Min, Sum, with_running_aggregates
from tidewheel.plans.catalog import job, query
from tidewheel.plans.words.counts import words_by_line
from tidewheel.session import new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sources.tables import TEXT_LINES

POSTINGS = Output(
    "postings",
    "word string, block_no bigint, n bigint, first_line_id bigint, line_ids string",
)


def postings(lines: DataFrame, block_size: int) -> DataFrame:
    """Build each word's posting list of ascending line ids, up to ``block_size`` ids per row."""
    line_words = words_by_line(lines).selectExpr(
        "line_id", "explode(array_distinct(words)) AS word"
    )
    numbered = with_running_aggregates(
        split_into_blocks(line_words, ["word"], ["line_id"]), place=Sum("1")
    ).with_columns(block_no=f"(place - 1) DIV {block_size:d}")
    aggregates = {"n": Sum("1"), "first_line_id": Min("line_id")}
    posting_lists = concat_values(
        numbered, "line_id", by=["block_no"], longest=block_size, **aggregates
    )
    return posting_lists.withColumnRenamed("text", "line_ids")


@job
def write_postings(
    spark: SparkSession, text_lines: str, output: str, *, block_size: int = 1_000
) -> DataFrame:
    """Write an inverted index of words to lines, with bounded row size even for frequent words."""
    return POSTINGS.replace(
        postings(TEXT_LINES.read(spark, text_lines), block_size), output
    )


@query
def word_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted line ids for each word, in blocks of 1,000."""
    return write_postings(spark, TEXT_LINES.path(data_dir), new_scratch_dir(spark))


@query
def connection_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each connection's deduplicated lines in order; null if all its lines are null."""
    lines = TEXT_LINES.load(spark, data_dir).drop("arrival_ts")
    blocks = split_into_blocks(lines, ["conn_id"], ["line_id"], distinct=True)
    transcripts = concat_values(
        blocks, "line_text", separator="\n", n_lines=Sum("int(line_text IS NOT NULL)")
    )
    return transcripts.selectExpr("conn_id", "n_lines", "text AS transcript")
