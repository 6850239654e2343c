"""Test streaming state retention and eviction across micro-batches."""

import random
import time
from collections import Counter
from dataclasses import replace
from operator import add
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.support.results import rows
from tests.support.streams import run_in_batches
from tests.support.tables import write_stream_input, make_reading, write_table
from tidewheel.functions.aggregators import checksum, moments, seeded_sum
from tidewheel.functions.time import SECOND
from tidewheel.plans.histories.streams import (
    FIRINGS,
    SESSIONS,
    emit_histories,
    flush_idle_histories,
)
from tidewheel.plans.ingest.cleaning import DEDUPLICATED_READINGS, drop_redelivered
from tidewheel.plans.learning.online import ONLINE_PREDICTIONS, learn_online
from tidewheel.plans.totals.saved_state import RESUMED_TOTALS, resume_sums
from tidewheel.plans.watermarks.streams import monitor_window_lag
from tidewheel.plans.windows.arrival_time import VALUE_LISTS, list_window_values
from tidewheel.plans.windows.event_time import CLOSED_WINDOWS, sum_until_watermark
from tidewheel.plans.windows.wall_clock import (
    FINAL_SUMS,
    WALL_CLOCK_SUMS,
    close_windows_on_time,
    sum_by_wall_clock,
)
from tidewheel.plans.words.streams import HEAVY_HITTERS, track_heavy_words
from tidewheel.sinks import growing
from tidewheel.sources.tables import READINGS
from tidewheel.streaming.monitor import LAG_METRICS
from tidewheel.streaming.retention import obsolete_folders
from tidewheel.streaming.runner import for_each_batch, stop_after_batch
from tidewheel.streaming.windows import update_window_aggregates


def test_idle_key_is_evicted_from_state(spark, tmp_path):
    batches = {"readings": [make_reading(1, 2, run=1)]}, {
        "readings": [make_reading(2, 4, at=31, run=2)]
    }
    output = run_in_batches(spark, flush_idle_histories, tmp_path, *batches)
    state_df = spark.read.parquet(f"{output}/_state/open_stretches/snapshot-1")
    assert rows(state_df, "run_id") == [(2,)]
    assert rows(SESSIONS.read(spark, output, where="batch != 'open'"), "run_id") == [
        (1,)
    ]


def test_query_cleans_up_old_state_and_preserves_session_config(
    spark, tmp_path, output
):
    original_settings = spark.conf.getAll
    readings = write_stream_input(tmp_path / "readings", "readings", [])
    query = list_window_values(spark, readings, output, every="0 seconds")
    for seq in range(4):
        write_stream_input(readings, "readings", [make_reading(seq, 2 * seq)])
        query.processAllAvailable()
    query.stop()

    assert rows(VALUE_LISTS.read(spark, output), "vs") == [("0, 2, 4, 6",)]
    assert len(list(Path(output, "_state/open_window").iterdir())) == 2
    assert not Path(output, "_replaced").exists()
    assert spark.conf.getAll == original_settings


def test_obsolete_folders_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    batches = [{"readings": [make_reading(seq, 2)]} for seq in range(4)]
    output = run_in_batches(spark, list_window_values, tmp_path, *batches)
    obsolete = [Path(folder) for folder in obsolete_folders(spark, output)]
    assert [folder.name for folder in obsolete] == [
        "_replaced",
        "snapshot-0",
        "snapshot-1",
    ]
    assert all(folder.exists() for folder in obsolete)


@pytest.mark.parametrize(
    ("aggregator", "expected"),
    [
        pytest.param(checksum, (3, "00048fbb"), id="order-sensitive"),
        pytest.param(moments, (3, 3, 14 / 3), id="all at once"),
        pytest.param(
            lambda: replace(moments(), add_all=None), (3, 3, 14 / 3), id="one by one"
        ),
        pytest.param(seeded_sum, (19,), id="without merge"),
        pytest.param(
            lambda: replace(seeded_sum(), merge=add), (19,), id="without neutral"
        ),
        pytest.param(
            lambda: replace(seeded_sum(), merge=lambda a, b: a + b, neutral=expr("0L")),
            (19,),
            id="merged from a start of 10",
        ),
    ],
)
def test_open_window_retains_custom_accumulator_across_batches(
    spark, tmp_path, aggregator, expected
):
    results = []

    def process_batch(batch):
        windows_df = update_window_aggregates(
            batch, "open", batch.rows, [], ["seq"], "v", aggregator()
        )
        results.append(rows(windows_df.drop("window_us", "is_open")))

    def start_query(spark, readings, output):
        records_df = READINGS.read_stream(spark, readings).selectExpr(
            "0L AS window_us", "seq", "v"
        )
        return for_each_batch(records_df, output, process_batch)

    batches = {"readings": [make_reading(2, 2), make_reading(1, 1)]}, {
        "readings": [make_reading(3, 6)]
    }
    run_in_batches(spark, start_query, tmp_path, *batches)
    assert results[-1] == [pytest.approx(expected)]


def test_state_is_initialized_from_saved_totals_only_once(spark, tmp_path, output):
    state_rows = [
        (2, 1, 0, 0, 100, None),
        (1, 1, 0, 0, 5, None),
        (3, 9, 0, 0, 70, None),
    ]
    for record in (make_reading(1, 2), make_reading(2, 4), make_reading(3, 6, feed=9)):
        saved_state = write_table(tmp_path / "saved.parquet", "saved_state", state_rows)
        readings = write_stream_input(tmp_path / "readings", "readings", [record])
        resume_sums(spark, readings, saved_state, output).awaitTermination()
        state_rows = [(4, 1, 0, 0, -1_000, None)]
    assert rows(RESUMED_TOTALS.read(spark, output), "seq", "total") == [
        (1, 102),
        (2, 106),
        (3, 76),
    ]


def test_deduplicates_across_restarts(spark, tmp_path):
    first_batch = [
        make_reading(2, 5),
        make_reading(1, 5),
        make_reading(3, None),
        make_reading(4, 5, at=None),
    ]
    second_batch = [
        *first_batch,
        make_reading(5, 5, arrived=9_999),
        make_reading(6, None),
        make_reading(7, 5, at=None),
    ]
    batches = {"readings": first_batch}, {"readings": second_batch}
    output = run_in_batches(spark, drop_redelivered, tmp_path, *batches)
    assert rows(DEDUPLICATED_READINGS.read(spark, output), "seq") == [
        (1,),
        (3,),
        (4,),
        (7,),
    ]


def test_online_learning_ignores_duplicates_in_later_batches(spark, tmp_path):
    first = (1, None, 0, 10, 60.0)
    second = (2, None, 0, 1, 0.0)
    batches = {"outcomes": [first, first]}, {"outcomes": [first, second]}
    output = run_in_batches(spark, learn_online, tmp_path, *batches)
    predictions = rows(ONLINE_PREDICTIONS.read(spark, output))
    assert predictions == [(1, None, 2.0, 20.0), (2, None, 4.0, 4.0)]


def test_heavy_hitters_stay_within_error_bounds_with_few_counters(spark, tmp_path):
    rng = random.Random(0)
    words_by_batch = [
        [f"w{int(rng.paretovariate(0.6)) + shift}" for _ in range(3_000)]
        for shift in (0, 3, 50)
    ]
    batches = [{"text_lines": [(0, 0, 0, " ".join(words))]} for words in words_by_batch]
    output = run_in_batches(
        spark, track_heavy_words, tmp_path, *batches, share=0.03, counters=59
    )

    counts = Counter(word for words in words_by_batch for word in words)
    max_error = counts.total() / 60
    estimates = dict(rows(HEAVY_HITTERS.read(spark, output)))
    assert {
        word for word, n in counts.items() if n >= 0.03 * counts.total()
    } <= estimates.keys()
    assert all(
        0 < counts[word] - estimate <= max_error for word, estimate in estimates.items()
    )
    assert min(counts[word] for word in estimates) >= 0.03 * counts.total() - max_error
    state_df = spark.read.parquet(f"{output}/_state/counters/snapshot-2")
    assert state_df.where("word IS NOT NULL").count() <= 59
    assert rows(state_df.groupBy().sum("estimate")) == [(counts.total(),)]


def test_wall_clock_windows_count_each_record_once(spark, tmp_path):
    batches = [
        {
            "readings": [
                make_reading(1, 2, at=None),
                make_reading(2, -3),
                make_reading(3, None),
            ]
        }
    ] * 3
    started_us = time.time() * SECOND
    output = run_in_batches(spark, sum_by_wall_clock, tmp_path, *batches)

    windows_df = WALL_CLOCK_SUMS.read(spark, output)
    assert rows(windows_df.groupBy("parity").sum("n", "total")) == [
        (-1, 3, -9),
        (0, 3, 6),
    ]
    keys = rows(windows_df, "window_us", "parity")
    assert len(set(keys)) == len(keys)
    for window_us, _ in keys:
        assert window_us % (4 * SECOND) == 0
        assert started_us - 4 * SECOND < window_us < time.time() * SECOND


def test_monitor_records_lag_for_every_batch(spark, tmp_path):
    now = int(time.time())
    batches = [
        {"readings": [make_reading(1, 2, at=now - lag_s)]} for lag_s in (1_000, 100)
    ]
    output = run_in_batches(spark, monitor_window_lag, tmp_path, *batches)

    metrics = LAG_METRICS.read(spark, output).orderBy("batch_id").collect()
    assert [row.batch_id for row in metrics] == list(range(len(metrics)))
    assert sum(row.n_rows for row in metrics) == 2
    assert metrics[0].lag_us is None
    assert metrics[-1].watermark_us == (now - 100) * SECOND
    assert 100 < metrics[-1].lag_us / SECOND < 101 + time.time() - now


def test_monitor_backfills_metrics_for_missed_batches(spark, tmp_path):
    batches = [{"readings": [make_reading(1, 2, at=time_s)]} for time_s in (-100, 50)]
    run_in_batches(spark, sum_until_watermark, tmp_path, batches[0])
    output = run_in_batches(spark, monitor_window_lag, tmp_path, batches[1])
    assert rows(
        LAG_METRICS.read(spark, output), "batch_id", "watermark_us", "n_rows"
    ) == [
        (0, None, None),
        (1, -100 * SECOND, None),
        (2, -100 * SECOND, 1),
        (3, 50 * SECOND, 0),
    ]
    assert rows(CLOSED_WINDOWS.read(spark, output)) == [(-100 * SECOND, 0, 1, 2)]


def wait_for(condition):
    deadline = time.time() + 120
    while not condition():
        assert time.time() < deadline
        time.sleep(0.1)


def test_window_closes_without_new_input_even_after_restart(spark, tmp_path, output):
    def start_query(**options):
        return close_windows_on_time(
            spark, readings, output, window_us=2 * SECOND, **options
        )

    readings = write_stream_input(
        tmp_path / "in", "readings", [make_reading(1, 2), make_reading(2, None)]
    )
    query = start_query(every="0 seconds")
    wait_for(lambda: FINAL_SUMS.read(spark, output).count())
    ((window_us, *first_result),) = rows(FINAL_SUMS.read(spark, output))
    assert (
        query.isActive
        and first_result == [0, 1, 2]
        and window_us / SECOND + 2 <= time.time()
    )
    stop_after_batch(query)

    write_stream_input(readings, "readings", [make_reading(3, 5)])
    query = start_query(every="1 day")
    wait_for(lambda: query.lastProgress)
    query.stop()
    assert FINAL_SUMS.read(spark, output).count() == 1
    start_query()
    assert rows(FINAL_SUMS.read(spark, output), "parity", "n", "total") == [
        (0, 1, 2),
        (1, 1, 5),
    ]


def test_histories_resume_from_compacted_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(growing, "FOLDERS_PER_MERGE", 2)
    values = [2, 4, 60, 6, 80]
    batches = [
        {"readings": [make_reading(i, v), make_reading(i, 1, run=2)]}
        for i, v in enumerate(values)
    ]
    output = run_in_batches(spark, emit_histories, tmp_path, *batches)
    assert rows(FIRINGS.read(spark, output), "history") == [
        ("2, 4, 60",),
        ("2, 4, 60, 6, 80",),
    ]
