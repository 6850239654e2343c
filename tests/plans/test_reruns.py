"""Test job idempotency, failure recovery and output layout."""

from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.results import rows
from tests.support.tables import write_stream_input, make_reading, write_table
from tidewheel.folders import FileSystem
from tidewheel.functions.time import HOUR, SECOND
from tidewheel.plans.ingest import archive, cleaning, transport
from tidewheel.plans.learning import serving
from tidewheel.plans.learning.fits import fit_multipliers, predict
from tidewheel.plans.learning.serving import MODEL_SCORES, score_with_model
from tidewheel.plans.loops import stored as stored_loops
from tidewheel.plans.loops import streams as streamed_loops
from tidewheel.plans.scoring import stored as scores
from tidewheel.plans.scoring.updates import load_multiplier_versions
from tidewheel.plans.totals.saved_state import KEY_STATE, merge_period
from tidewheel.plans.words.counts import write_word_counts
from tidewheel.sinks.claims import InputChangedError

# Update IDs that pass the pseudo-random acceptance check.
ACCEPTED = [4, 10, 11]


@pytest.fixture
def table(tmp_path):
    file_ids = count()
    return lambda name, *records: write_table(
        tmp_path / f"{next(file_ids)}.parquet", name, records
    )


@contextmanager
def killed_after(n_folders):
    """Inject a job failure after ``n_folders`` successful directory moves."""
    original_move = FileSystem.move
    move_counter = count()

    def failing_move(*args):
        if next(move_counter) >= n_folders:
            raise InterruptedError("killed by the test")
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FileSystem, "move", failing_move)
        with pytest.raises(
            (InterruptedError, StreamingQueryException), match="killed by the test"
        ):
            yield


def get_parquet_mtimes(*path_parts):
    return {
        file: file.stat().st_mtime_ns for file in Path(*path_parts).rglob("*.parquet")
    }


def test_export_overwrites_previous_output(spark, table, output):
    transport.export_readings(spark, table("readings", make_reading(1, 1)), output)
    exported_df = transport.export_readings(
        spark, table("readings", *[make_reading(2, None)] * 2), output
    )
    assert rows(exported_df, "seq", "v") == [(2, None), (2, None)]


def test_writing_word_counts_is_idempotent(spark, table, output):
    lines = table("text_lines", (1, 1, 0, "a b A"))
    write_word_counts(spark, lines, output)
    assert rows(write_word_counts(spark, lines, output)) == [("a", 2), ("b", 1)]


def test_failure_between_branch_writes_causes_no_data_loss_or_duplicates(
    spark, tmp_path, output
):
    records = [make_reading(1, 51), make_reading(2, 50), make_reading(3, None)]
    readings = write_stream_input(tmp_path / "in", "readings", records)
    with killed_after(1):
        transport.split_readings(spark, readings, output).awaitTermination()
    transport.split_readings(spark, readings, output).awaitTermination()
    assert rows(transport.ABOVE_THRESHOLD.read(spark, output), "seq") == [(1,)]
    assert rows(transport.REMAINING_RECORDS.read(spark, output), "seq") == [(2,), (3,)]


def test_stream_rejects_existing_output_without_checkpoint(spark, table, output):
    Path(output, "above/batch=0").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="no checkpoint"):
        transport.split_readings(spark, table("readings", make_reading(1, 51)), output)


def test_running_scoring_stream_picks_up_refitted_model(spark, table, tmp_path, output):
    model_path = str(tmp_path / "model")
    readings = write_stream_input(tmp_path / "in", "readings", [make_reading(1, 10)])
    fit_multipliers(spark, table("outcomes", (1, 1, 0, 1, 3.0)), model_path)
    query = score_with_model(spark, readings, model_path, output, every="0 seconds")
    query.processAllAvailable()

    fit_multipliers(spark, table("outcomes", (1, 1, 0, 1, 5.0)), model_path)
    write_stream_input(
        readings, "readings", [make_reading(2, 10), make_reading(3, 10, feed=404)]
    )
    query.processAllAvailable()
    query.stop()
    assert rows(MODEL_SCORES.read(spark, output), "seq", "score") == [
        (1, 30),
        (2, 50),
        (3, 20),
    ]


def test_refit_does_not_affect_in_flight_batch(spark, table, tmp_path, monkeypatch):
    model_path = str(tmp_path / "model")
    output = str(tmp_path / "output")

    def refit_and_predict(*args):
        fit_multipliers(spark, table("outcomes", (1, 1, 0, 1, 5.0)), model_path)
        return predict(*args)

    fit_multipliers(spark, table("outcomes", (1, 1, 0, 1, 3.0)), model_path)
    monkeypatch.setattr(serving, "predict", refit_and_predict)
    score_with_model(
        spark, table("readings", make_reading(1, 10)), model_path, output
    ).awaitTermination()
    assert rows(MODEL_SCORES.read(spark, output), "score", "model_version") == [(30, 0)]


def test_invalid_input_is_quarantined_with_reason(spark, table, output):
    frames = table("raw_frames", (1, 1, 0, "5,6"), (2, 1, 0, " 5;6"))
    cleaning.parse_frames(spark, frames, output).awaitTermination()
    quarantine_df = cleaning.QUARANTINED_FRAMES.read(spark, output)
    assert rows(quarantine_df, "payload", "status") == [(" 5;6", "malformed")]

    readings = table("readings", make_reading(1, 9), make_reading(2, 10))
    cleaning.check_readings(
        spark, readings, table("feeds", (1, "h", 1, None, None, 10)), output
    )
    for partition, expected in {
        "clean": (1, "ok"),
        "quarantine": (2, "out_of_range"),
    }.items():
        partition_df = spark.read.parquet(f"{output}/checked/section={partition}")
        assert rows(partition_df, "seq", "verdict") == [expected]


def test_finished_pairs_are_partitioned_by_parity(spark, table, output):
    readings = table(
        "readings", make_reading(1, -3), make_reading(2, 4), make_reading(3, 150)
    )
    streamed_loops.count_down_by_parity(spark, readings, output).awaitTermination()
    assert {file.parent.name for file in get_parquet_mtimes(output, "finished")} == {
        "parity=-1",
        "parity=0",
    }
    assert rows(spark.read.parquet(f"{output}/unfinished"), "x", "y") == [(150, 50)]


def test_late_rows_only_modify_their_own_partition(spark, table, output):
    initial_rows = [
        make_reading(1, 1, at=10),
        make_reading(2, 2, at=3_700),
        make_reading(3, 3, at=None),
    ]
    archive.archive_readings(spark, table("readings", *initial_rows), output)
    mtimes_before = get_parquet_mtimes(output, "archive")

    late_row = make_reading(4, 4, at=20, arrived=7_300)
    merged_df = archive.archive_readings(
        spark, table("readings", late_row, late_row, *initial_rows), output
    )
    assert rows(merged_df, "seq", "hour_us") == [(1, 0), (2, HOUR), (3, None), (4, 0)]
    mtimes_after = get_parquet_mtimes(output, "archive")
    assert mtimes_before.items() <= mtimes_after.items()
    assert {
        file.parent.parent.name for file in mtimes_after.keys() - mtimes_before.keys()
    } == {"hour_us=0"}


def test_interrupted_load_can_be_retried(spark, table, output):
    readings = table(
        "readings",
        *(make_reading(seq, 1, at=seq * 3_600, arrived=0) for seq in range(3)),
    )
    with killed_after(2):
        archive.archive_readings(spark, readings, output)
    assert rows(archive.archive_readings(spark, readings, output), "seq") == [
        (0,),
        (1,),
        (2,),
    ]


def test_period_merge_is_idempotent_and_preserves_state_on_failure(
    spark, table, output
):
    saved_state = table("saved_state", (1, 1, 0, 0, 100, [8, None]))
    first_input = table("readings", make_reading(1, 2))
    second_input = table("readings", make_reading(2, 4))
    merge_period(spark, first_input, saved_state, output)
    merge_period(spark, first_input, saved_state, output)
    with killed_after(0):
        merge_period(spark, second_input, saved_state, output, period=3)
    assert rows(KEY_STATE.read(spark, output), "total", "n", "recent") == [
        (102, 2, [8, 2])
    ]

    merged_df = merge_period(spark, second_input, saved_state, output, period=3)
    assert rows(merged_df, "total", "n", "recent") == [(106, 3, [8, 2, 4])]
    with pytest.raises(ValueError, match="in order"):
        merge_period(spark, second_input, saved_state, output, period=2)


def test_late_update_splits_validity_interval_and_replay_is_noop(spark, table, output):
    initial_updates = (ACCEPTED[0], 10, 0, 3), (ACCEPTED[1], 30, 0, 5)
    late_update = (ACCEPTED[2], 20, HOUR, 4)
    for updates in (initial_updates, [late_update], [*initial_updates, late_update]):
        versions_df = load_multiplier_versions(
            spark, table("param_updates", *updates), output
        )

    intervals = rows(versions_df, "multiplier", "from_us", "to_us")
    assert intervals == [(2, None, 10), (3, 10, 20), (4, 20, 30), (5, 30, None)]
    version_counts_df = (
        spark.read.parquet(f"{output}/multiplier_versions/*")
        .groupBy("_version")
        .count()
    )
    assert rows(version_counts_df) == [(0, 1), (1, 3), (2, 2)]


def test_score_corrections_are_idempotent(spark, table, output):
    readings = table(
        "readings",
        make_reading(1, 10, at=1),
        make_reading(2, 10, at=6),
        make_reading(3, 10, at=9),
    )
    updates = table("param_updates", (ACCEPTED[0], 5 * SECOND, 8 * SECOND, 7))
    scores.store_live_scores(spark, readings, updates, output)
    for _ in range(2):
        assert rows(scores.correct_live_scores(spark, updates, output)) == [
            (2, 20, 70, 50)
        ]
        scores_df = scores.LIVE_SCORES.read(spark, output)
        assert rows(scores_df, "seq", "score") == [(1, 20), (2, 70), (3, 70)]
    assert spark.read.parquet(f"{output}/live_scores/changes-2").isEmpty()


def test_countdown_resumes_from_last_saved_progress(spark, table, output):
    pairs = table("int_pairs", (1, 0, 5), (2, 0, 11), (3, 0, 99), (4, 0, None))
    with killed_after(2):
        stored_loops.work_off_pairs(spark, pairs, output, max_passes=5, max_rounds=4)
    mtimes_before = get_parquet_mtimes(output, "progress")

    result_df = stored_loops.work_off_pairs(
        spark, pairs, output, max_passes=5, max_rounds=4
    )
    assert rows(result_df, "pair_id", "y", "passes", "finished") == [
        (1, 0, 5, True),
        (2, 0, 11, True),
        (3, 79, 20, False),
        (4, None, 0, False),
    ]
    assert (
        mtimes_before
        and mtimes_before.items() <= get_parquet_mtimes(output, "progress").items()
    )
    assert rows(stored_loops.UNFINISHED_PAIRS.read(spark, output), "pair_id") == [
        (3,),
        (4,),
    ]


def test_rejects_changed_input_or_options_for_existing_output(spark, table, output):
    pair = (1, 0, 5)
    for _ in range(2):
        result_df = stored_loops.work_off_pairs(spark, table("int_pairs", pair), output)
        assert rows(result_df, "pair_id", "passes") == [(1, 5)]
    with pytest.raises(InputChangedError):
        stored_loops.work_off_pairs(spark, table("int_pairs", (1, 0, 6)), output)
    with pytest.raises(InputChangedError):
        stored_loops.work_off_pairs(
            spark, table("int_pairs", pair), output, max_passes=2
        )


def test_period_input_can_only_change_before_merge_commits(spark, table, output):
    saved_state = table("saved_state")
    first_input = table("readings", make_reading(1, 2))
    with killed_after(1):
        merge_period(spark, first_input, saved_state, output)
    merged_df = merge_period(
        spark, table("readings", make_reading(2, 40)), saved_state, output
    )
    assert rows(merged_df, "total") == [(40,)]
    with pytest.raises(InputChangedError):
        merge_period(spark, first_input, saved_state, output)


def test_unfinished_pairs_are_completed_exactly_once(spark, tmp_path, output):
    upstream_output = str(tmp_path / "first")
    for records in (
        [make_reading(1, 150), make_reading(2, 100)],
        [make_reading(3, 2**31 - 1)],
        [],
    ):
        readings = write_stream_input(tmp_path / "in", "readings", records)
        streamed_loops.count_down(spark, readings, upstream_output).awaitTermination()
        unfinished_path = f"{upstream_output}/unfinished"
        streamed_loops.finish_countdowns(
            spark, unfinished_path, output
        ).awaitTermination()
    finished = rows(streamed_loops.FINISHED.read(spark, output), "seq", "y", "passes")
    assert finished == [(1, 0, 150), (3, 0, 2**31 - 1)]
