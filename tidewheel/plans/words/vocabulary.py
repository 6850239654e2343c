"""Vocabulary size (distinct word count), which determines the state size of a word count job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr

from tidewheel.functions.text import words
from tidewheel.functions.time import HOUR, MINUTE, window_start
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.rows import spread
from tidewheel.operators.running import SketchUnion, Sum, with_running_aggregates
from tidewheel.operators.sums import sum_by_key
from tidewheel.operators.tokens import tokenize
from tidewheel.plans.catalog import job, query
from tidewheel.session import checkpointed, new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sources.tables import ARRIVAL_US, TEXT_LINES

# 2^15 HyperLogLog registers: at most 33 KB per sketch, for a standard error of 0.6 percent.
SKETCH_PRECISION = 15

HOURLY_SKETCHES = Output(
    "hourly_sketches", "hour_us bigint, n_words bigint, sketch binary"
)


def compute_growth_by_minute(text_lines: DataFrame) -> DataFrame:
    """Count total and first-seen words per minute, and add running totals of both."""
    lines = text_lines.select(
        window_start(ARRIVAL_US, MINUTE).alias("minute_us"), "line_text"
    )
    line_word_counts = lines.select(
        "minute_us", array_size(words("line_text")).alias("n_words")
    )
    first_occurrences = (
        tokenize(lines, "line_text", ["minute_us"])
        .groupBy("word")
        .agg(expr("min(minute_us) AS minute_us"))
        .selectExpr("minute_us", "1 AS n_new")
    )
    minute_totals = sum_by_key(
        line_word_counts.unionByName(first_occurrences, allowMissingColumns=True),
        ["minute_us"],
        n_words="coalesce(n_words, 0)",
        n_new="coalesce(n_new, 0)",
    )
    blocks = split_into_blocks(checkpointed(minute_totals), [], ["minute_us"])
    return with_running_aggregates(
        blocks, words_so_far=Sum("n_words"), vocabulary=Sum("n_new")
    ).result()


@query
def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and new word counts per minute, with running totals."""
    return compute_growth_by_minute(spread(TEXT_LINES.load(spark, data_dir)))


@job
def sketch_vocabulary(spark: SparkSession, text_lines: str, output: str) -> DataFrame:
    """Write hourly HyperLogLog sketches for estimating distinct words over any range of hours."""
    lines = spread(TEXT_LINES.read(spark, text_lines))
    lines_with_hour = lines.withColumn("hour_us", window_start(ARRIVAL_US, HOUR))
    sketches = (
        tokenize(lines_with_hour, "line_text", ["hour_us"])
        .groupBy("hour_us")
        .agg(
            expr("count(*) AS n_words"),
            expr(f"hll_sketch_agg(word, {SKETCH_PRECISION}) AS sketch"),
        )
    )
    return HOURLY_SKETCHES.replace(sketches, output)


def estimate_vocabulary(sketches: DataFrame, from_us: int, to_us: int) -> int:
    """Estimate the distinct word count over the hours that start in ``[from_us, to_us)``."""
    sketches_in_range = sketches.where(
        f"hour_us >= {from_us:d} AND hour_us < {to_us:d}"
    )
    return sketches_in_range.selectExpr(
        "hll_sketch_estimate(hll_union_agg(sketch, true))"
    ).first()[0]


@query
def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct word count per hour, along with the cumulative estimate."""
    sketches = sketch_vocabulary(
        spark, TEXT_LINES.path(data_dir), new_scratch_dir(spark)
    )
    return with_running_aggregates(
        split_into_blocks(sketches, [], ["hour_us"]), so_far=SketchUnion("sketch")
    ).rows.selectExpr(
        "hour_us",
        "n_words",
        "hll_sketch_estimate(sketch) AS hour_estimate",
        "hll_sketch_estimate(so_far) AS so_far_estimate",
    )
