"""Test that input violating a stream's expected order or schema is never silently dropped."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.results import rows
from tests.support.sessions import create_session_with_settings
from tests.support.streams import run_in_batches
from tests.support.tables import write_stream_input, make_reading, write_table
from tidewheel.functions.time import SECOND
from tidewheel.plans.ingest.transport import relay_readings
from tidewheel.plans.learning.online import ONLINE_PREDICTIONS, learn_online
from tidewheel.plans.scoring.feed_settings import FEED_SCORES, score_by_feed
from tidewheel.plans.scoring.streams import RESULTS, score_live
from tidewheel.plans.totals.streams import PARITY_TOTALS, sum_by_parity
from tidewheel.plans.watermarks import reorder
from tidewheel.plans.watermarks.streams import (
    LAGGED_FIRINGS,
    RECORD_LAGS,
    emit_histories_with_lag,
)
from tidewheel.plans.windows import arrival_time
from tidewheel.session import ORDERED_BATCH_BYTES

# An update ID that passes the pseudo-random acceptance check.
ACCEPTED = 4


def out_of_turn(spark, output, name):
    return spark.read.parquet(f"{output}/out_of_turn/{name}")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (arrival_time.aggregate_parity_windows, arrival_time.SEEDED_SUMS),
        (arrival_time.accumulate_window_sums, arrival_time.RUNNING_TOTALS),
        (arrival_time.fold_windows, arrival_time.FOLDS),
    ],
)
def test_late_record_for_closed_window_is_quarantined(spark, tmp_path, job, table):
    first_batch = [make_reading(1, 2, at=1), make_reading(2, 4, at=5)]
    second_batch = [make_reading(3, 6, at=2), make_reading(4, 8, at=6)]
    output = run_in_batches(
        spark, job, tmp_path, {"readings": first_batch}, {"readings": second_batch}
    )
    assert rows(table.read(spark, output), "window_us") == [(0,), (4 * SECOND,)]
    assert rows(out_of_turn(spark, output, "records"), "window_us", "v") == [(0, 6)]


def test_live_scoring_reports_out_of_order_updates_and_readings(spark, tmp_path):
    first_batch = {"readings": [make_reading(1, 2, at=2)], "param_updates": []}
    second_batch = {
        "readings": [make_reading(2, 2, at=3), make_reading(3, 2, at=0)],
        "param_updates": [(ACCEPTED, None, 1 * SECOND, 7)],
    }
    output = run_in_batches(spark, score_live, tmp_path, first_batch, second_batch)
    scores_df = RESULTS.read(spark, output, "kind = 'data'")
    assert rows(scores_df, "id", "result") == [(1, 4), (2, 14), (3, 4)]
    assert rows(out_of_turn(spark, output, "updates"), "update_id") == [(ACCEPTED,)]
    assert rows(out_of_turn(spark, output, "data"), "seq") == [(3,)]


def test_feed_scoring_reports_only_changes_ordered_before_scored_readings(
    session, tmp_path
):
    def make_change(change_id, time_s, multiplier, threshold):
        return change_id, 1, None, time_s * SECOND, multiplier, threshold

    batch_inputs = [
        ([], [make_change(1, 1, 3, None)] * 2),
        (
            [make_reading(1, 20, at=2), make_reading(2, 20, at=2, feed=None)] * 2,
            [make_change(2, 0, 9, None)],
        ),
        ([], []),
        ([], [make_change(3, 2, None, 70), make_change(4, 3, None, None)]),
        ([make_reading(3, 20, at=3), make_reading(4, None, at=3)], []),
    ]
    batches = [
        {"readings": records, "feed_params": changes}
        for records, changes in batch_inputs
    ]
    output = run_in_batches(session, score_by_feed, tmp_path, *batches)
    assert rows(FEED_SCORES.read(session, output)) == [
        *[(1, 1, 3, 50, 60, True)] * 2,
        *[(2, None, 2, 50, 40, False)] * 2,
        (3, 1, 3, 70, 60, False),
        (4, 1, 3, 70, None, False),
    ]
    assert rows(out_of_turn(session, output, "updates"), "change_id") == [(3,)]
    assert os.listdir(f"{output}/out_of_turn") == ["updates"]
    assert os.listdir(f"{output}/out_of_turn/updates") == ["batch=3"]


def test_outcome_with_out_of_order_id_is_quarantined(spark, tmp_path):
    batches = [{"outcomes": [(outcome_id, 1, 0, 10, 60.0)]} for outcome_id in (5, 3, 6)]
    output = run_in_batches(spark, learn_online, tmp_path, *batches)
    assert rows(ONLINE_PREDICTIONS.read(spark, output), "outcome_id") == [(5,), (6,)]
    assert rows(out_of_turn(spark, output, "messages"), "outcome_id") == [(3,)]


@pytest.mark.parametrize("job", [sum_by_parity, relay_readings])
def test_file_with_missing_column_fails_batch_before_commit(
    spark, tmp_path, output, job
):
    readings = write_stream_input(tmp_path / "in", "readings", [make_reading(1, None)])
    job(spark, readings, output).awaitTermination()

    valid_table = pq.read_table(
        write_table(tmp_path / "whole.parquet", "readings", [make_reading(2, 5)])
    )
    pq.write_table(
        valid_table.rename_columns({"v": "value"}), f"{readings}/renamed.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match="a file of readings lacks column v"
    ):
        job(spark, readings, output).awaitTermination()
    assert [
        commit.name
        for commit in (tmp_path / "output/_checkpoint/commits").glob("[0-9]*")
    ] == ["0"]


def test_lagged_histories_handle_nulls_duplicates_and_empty_batches(session, tmp_path):
    first_batch = [
        make_reading(1, 2, at=None, run=None),
        make_reading(2, None, at=1, run=None),
        *[make_reading(3, -3, at=10, run=None)] * 2,
    ]
    last_batch = [
        make_reading(4, 4, at=12, run=None),
        *[make_reading(5, 52, at=13, run=None)] * 2,
    ]
    batches = [{"readings": records} for records in (first_batch, [], last_batch)]
    output = run_in_batches(session, emit_histories_with_lag, tmp_path, *batches)
    assert rows(RECORD_LAGS.read(session, output), "seq", "parity", "n", "lag_us") == [
        (1, 0, 1, None),
        (3, -1, 1, None),
        (3, -1, 2, 0),
        (4, 0, 2, 2 * SECOND),
        (5, 0, 3, 3 * SECOND),
        (5, 0, 4, 0),
    ]
    assert rows(LAGGED_FIRINGS.read(session, output), "watermark_us", "history") == [
        (10 * SECOND, "2, 4, 52"),
        (13 * SECOND, "2, 4, 52, 52"),
    ]


def test_records_are_buffered_until_watermark_reaches_event_time(spark, tmp_path):
    times_by_batch = [10, 12, 11, 9, None], [10, 13, 14]
    batches = [
        {
            "readings": [
                make_reading(5 * batch_id + seq, 0, at=time_s)
                for seq, time_s in enumerate(event_times)
            ]
            * 2
        }
        for batch_id, event_times in enumerate(times_by_batch)
    ]
    output = run_in_batches(spark, reorder.reorder_readings, tmp_path, *batches)
    released = rows(
        reorder.RELEASED.read(spark, output), "release_no", "seq", "released_by"
    )
    assert released == [(1, 0, 0), (2, 5, 5), (3, 2, 6), (4, 1, 6), (5, 6, 6)]
    rejected_df = reorder.REJECTED.read(spark, output)
    assert rows(rejected_df, "seq", "status") == [(3, "late"), (4, "unstamped")]
    assert rows(reorder.REORDER_BUFFER.read(spark, output), "seq") == [(7,)]


def test_reordering_handles_null_run_ids_duplicate_seqs_and_empty_batches(
    session, tmp_path
):
    first_batch = [
        make_reading(1, None, at=10, run=None),
        make_reading(2, 5, at=12, run=None),
        make_reading(2, 6, at=11, run=None),
        make_reading(3, 7, at=None),
    ]
    last_batch = [
        make_reading(seq, 8, at=time_s, run=None)
        for seq, time_s in enumerate([10, 13, 13, 14, 20, 21], 4)
    ]
    batches = [{"readings": records * 2} for records in (first_batch, [], last_batch)]
    output = run_in_batches(session, reorder.reorder_readings, tmp_path, *batches)
    released_df = reorder.RELEASED.read(session, output)
    assert rows(released_df, "release_no", "seq", "v", "released_by") == [
        (1, 1, None, 1),
        (2, 4, 8, 4),
        (3, 2, 6, 5),
        (4, 2, 5, 5),
        (5, 5, 8, 5),
        (6, 6, 8, 6),
        (7, 7, 8, 8),
        (8, 8, 8, 8),
    ]
    assert rows(reorder.REJECTED.read(session, output), "seq", "status") == [
        (3, "unstamped")
    ]
    assert rows(reorder.REORDER_BUFFER.read(session, output), "seq") == [(9,)]


def test_backlog_written_in_order_can_be_split_into_batches(spark, tmp_path, output):
    (readings := tmp_path / "in").mkdir()
    for seq in range(3):
        file = write_table(
            readings / f"{-seq}.parquet", "readings", [make_reading(seq, 2)]
        )
        os.utime(file, (seq + 1, seq + 1))
    session = create_session_with_settings(spark, {ORDERED_BATCH_BYTES.key: 1})
    sum_by_parity(session, str(readings), output).awaitTermination()
    totals_df = spark.read.parquet(f"{output}/{PARITY_TOTALS.name}")
    assert rows(totals_df, "batch", "seq", "total") == [(0, 0, 2), (1, 1, 4), (2, 2, 6)]
