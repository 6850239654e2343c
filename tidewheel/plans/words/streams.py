"""Word counts over a stream of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, expr
from pyspark.sql.streaming import StreamingQuery

from tidewheel.functions.arrays import join_array
from tidewheel.functions.time import MINUTE
from tidewheel.operators.rows import get_top_n_per_key, spread
from tidewheel.operators.tokens import tokenize
from tidewheel.operators.windows import with_window
from tidewheel.plans.catalog import job, query
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.versioned import VersionedTable
from tidewheel.sources.deliveries import by_arrival, make_range_schedule
from tidewheel.sources.tables import ARRIVAL_US, TEXT_LINES, read_line_stream
from tidewheel.streaming.counts import (
    collect_first_occurrences,
    find_heavy_hitters,
    running_counts,
)
from tidewheel.streaming.replay import run_until_caught_up, replay
from tidewheel.streaming.runner import MicroBatch, for_each_batch, for_each_change
from tidewheel.streaming.windows import update_window_totals

RUNNING_COUNTS = Output("running_counts", "word string, n bigint")
LATEST_COUNTS = VersionedTable(
    "word_counts",
    "word string, n bigint, first_line_id bigint, last_line_id bigint",
    ["word"],
)
TOP_WORDS = Output("top_words", "window_us bigint, place bigint, word string, n bigint")
WORD_ALERTS = Output(
    "alerts", "word string, line_id bigint, arrival_us bigint, history string"
)
HEAVY_HITTERS = VersionedTable("heavy_words", "word string, estimate bigint")


@job
def count_words_as_they_come(
    spark: SparkSession, text_files: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Stream a directory of text files and emit a word's running count at each occurrence."""

    def process_batch(batch: MicroBatch) -> None:
        tokens = tokenize(spread(batch.rows), "line_text")
        batch.append(RUNNING_COUNTS, running_counts(batch, "counts", tokens, "word"))

    return for_each_batch(
        read_line_stream(spark, text_files), output, process_batch, every
    )


@job
def keep_word_counts(
    spark: SparkSession, text_lines: str, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Upsert each word's latest count into a table. Lines may arrive in any order."""

    def process_batch(batch: MicroBatch) -> None:
        batch.upsert(LATEST_COUNTS, batch.rows)

    lines = TEXT_LINES.read_stream(spark, text_lines, any_order=True)
    tokens = tokenize(lines, "line_text", ["line_id"])
    counts = tokens.groupBy("word").agg(
        expr("count(*) AS n"),
        expr("min(line_id) AS first_line_id"),
        expr("max(line_id) AS last_line_id"),
    )
    return for_each_change(counts, output, process_batch, every)


@query
def word_counts_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final word counts, with each word's first and last line id."""
    output = run_until_caught_up(spark, keep_word_counts, data_dir, TEXT_LINES)
    return LATEST_COUNTS.read(spark, output)


@job
def rank_words(
    spark: SparkSession,
    text_lines: str,
    output: str,
    *,
    window_us: int = 10 * MINUTE,
    places: int = 20,
    every: str | None = None,
) -> StreamingQuery:
    """Emit the most frequent words per window. Input must be ordered by arrival time."""

    def process_batch(batch: MicroBatch) -> None:
        tokens = tokenize(spread(batch.rows), "line_text", ["window_us"])
        counts = update_window_totals(batch, "counts", tokens, ["word"], n="1")
        top_words = get_top_n_per_key(
            counts, ["window_us", "is_open"], "n DESC, word", places
        )
        batch.append_closed(TOP_WORDS, top_words)

    lines = with_window(
        TEXT_LINES.read_stream(spark, text_lines), ARRIVAL_US, window_us
    )
    return for_each_batch(
        lines.select("window_us", "line_text"), output, process_batch, every
    )


@query
def top_words_per_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in each 10-minute window."""
    return TOP_WORDS.read(
        spark, replay(spark, rank_words, data_dir, [TEXT_LINES], by_arrival)
    )


@job
def alert_on_words(
    spark: SparkSession,
    text_lines: str,
    output: str,
    *,
    threshold: int = 50,
    every: str | None = None,
) -> StreamingQuery:
    """Alert once when a word's count exceeds a threshold. Input must be ordered by line id."""

    def process_batch(batch: MicroBatch) -> None:
        tokens = tokenize(
            spread(batch.rows), "line_text", ["line_id", "arrival_us"]
        ).drop("pos")
        over_threshold = collect_first_occurrences(
            batch, "occurrences", tokens, "word", threshold + 1
        )
        alerts = over_threshold.withColumns(
            {
                "firing": element_at("firsts", -1),
                "history": join_array("firsts.line_id"),
            }
        )
        batch.append(WORD_ALERTS, alerts.select("word", "firing.*", "history"))

    lines = TEXT_LINES.read_stream(spark, text_lines).selectExpr(
        "line_id", f"{ARRIVAL_US} AS arrival_us", "line_text"
    )
    return for_each_batch(lines, output, process_batch, every)


@query
def word_threshold_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that occur over 50 times, with the line ids of their first 51 occurrences."""
    output = replay(
        spark, alert_on_words, data_dir, [TEXT_LINES], make_range_schedule("line_id")
    )
    return WORD_ALERTS.read(spark, output)


@job
def track_heavy_words(
    spark: SparkSession,
    text_lines: str,
    output: str,
    *,
    share: float = 0.001,
    counters: int = 4_000,
    every: str | None = None,
) -> StreamingQuery:
    """Track heavy hitters (words with at least ``share`` of the stream) using fixed-size state."""

    def process_batch(batch: MicroBatch) -> None:
        tokens = tokenize(spread(batch.rows), "line_text")
        batch.store(
            HEAVY_HITTERS,
            find_heavy_hitters(batch, "counters", tokens, "word", share, counters),
        )

    lines = TEXT_LINES.read_stream(spark, text_lines, any_order=True).select(
        "line_text"
    )
    return for_each_batch(lines, output, process_batch, every)


@query
def approx_heavy_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that account for about 0.1% or more of all tokens, with estimated counts."""
    output = run_until_caught_up(spark, track_heavy_words, data_dir, TEXT_LINES)
    return HEAVY_HITTERS.read(spark, output)
