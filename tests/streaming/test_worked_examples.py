"""Test the streaming jobs on small inputs against hand-calculated results."""

from tests.support.results import rows
from tests.support.streams import run_in_batches
from tests.support.tables import make_reading
from tidewheel.functions.time import SECOND
from tidewheel.plans.histories import streams as histories
from tidewheel.plans.scoring import feed_settings
from tidewheel.plans.scoring import streams as scoring
from tidewheel.plans.totals import streams as totals
from tidewheel.plans.watermarks import streams as watermarks
from tidewheel.plans.windows import arrival_time, event_time
from tidewheel.plans.words import streams as words

# Record 3 is exactly on both the threshold and a window boundary, and record 7 is late.
BATCHES = [
    {
        "readings": [
            make_reading(2, 52, at=3),
            make_reading(0, 10, at=0),
            make_reading(1, 7, at=1),
        ]
    },
    {
        "readings": [
            make_reading(3, 50, at=4),
            make_reading(4, 99, at=5),
            make_reading(5, 4, at=9),
        ]
    },
    {"readings": [make_reading(6, 60, at=10)]},
    {"readings": [make_reading(7, 8, at=2, arrived=11)]},
]
# Update ids, grouped by whether the seeded random draw accepts or rejects them.
ACCEPTED, REJECTED = [4, 10], [1]


def convert_windows_to_seconds(window_rows):
    return [(window_us // SECOND, *rest) for window_us, *rest in window_rows]


def test_running_sums_include_late_records(spark, tmp_path):
    output = run_in_batches(spark, totals.sum_by_parity, tmp_path, *BATCHES)
    sums = rows(totals.PARITY_TOTALS.read(spark, output), "seq", "total")
    assert sums == list(enumerate([10, 7, 62, 112, 106, 116, 176, 184]))


def test_history_is_retained_after_trigger_fires(spark, tmp_path):
    output = run_in_batches(spark, histories.emit_histories, tmp_path, *BATCHES)
    assert rows(histories.FIRINGS.read(spark, output), "seq", "history") == [
        (2, "10, 52"),
        (4, "7, 99"),
        (6, "10, 52, 50, 4, 60"),
    ]


def test_watermark_drops_late_record_and_emits_only_closed_windows(spark, tmp_path):
    output = run_in_batches(spark, event_time.sum_until_watermark, tmp_path, *BATCHES)
    windows = convert_windows_to_seconds(
        rows(event_time.CLOSED_WINDOWS.read(spark, output))
    )
    assert windows == [(0, 0, 2, 62), (0, 1, 1, 7), (4, 0, 1, 50), (4, 1, 1, 99)]


def test_late_record_within_watermark_delay_is_included(spark, tmp_path):
    closing_batch = {"readings": [make_reading(8, 1, at=11)]}
    job = event_time.sum_until_watermark
    output = run_in_batches(
        spark, job, tmp_path, *BATCHES, closing_batch, delay_us=7 * SECOND
    )
    windows = convert_windows_to_seconds(
        rows(event_time.CLOSED_WINDOWS.read(spark, output))
    )
    assert windows == [(0, 0, 3, 70), (0, 1, 1, 7)]


def test_late_record_revises_its_window(spark, tmp_path):
    output = run_in_batches(spark, event_time.revise_window_sums, tmp_path, *BATCHES)
    revised_df = event_time.REVISED_WINDOWS.read(spark, output).where("n_revisions > 0")
    assert convert_windows_to_seconds(rows(revised_df)) == [
        (0, 0, 3, 70, 62, 1),
        (8, 0, 2, 64, 4, 1),
    ]


def test_arrival_window_stays_open_across_batches_including_empty_ones(spark, tmp_path):
    batches = [*BATCHES[:3], {"readings": [make_reading(9, None, at=10)]}, BATCHES[3]]
    output = run_in_batches(
        spark, arrival_time.aggregate_parity_windows, tmp_path, *batches
    )
    assert convert_windows_to_seconds(
        rows(arrival_time.ALL_VALUES.read(spark, output))
    ) == [
        (0, 0, "10, 52"),
        (0, 1, "7"),
        (4, 0, "50"),
        (4, 1, "99"),
        (8, 0, "4, 60, 8"),
    ]
    open_windows_df = arrival_time.SEEDED_SUMS.read(
        spark, output, where="batch = 'open'"
    )
    assert convert_windows_to_seconds(rows(open_windows_df)) == [(8, 0, 82)]


def test_watermark_advances_every_third_record_at_one_record_per_second(
    spark, tmp_path
):
    records = [make_reading(second, 1, at=second) for second in range(7)]
    batches = {"readings": records[:3]}, {"readings": records[3:]}
    output = run_in_batches(
        spark, watermarks.emit_histories_with_lag, tmp_path, *batches
    )
    lags = rows(watermarks.RECORD_LAGS.read(spark, output), "seq", "lag_us")
    assert [lag_us and lag_us // SECOND for _, lag_us in lags] == [
        None,
        1,
        2,
        3,
        1,
        2,
        3,
    ]


def test_early_updates_apply_only_from_their_timestamp(spark, tmp_path):
    updates = [
        (ACCEPTED[0], None, 1 * SECOND, 7),
        (REJECTED[0], None, 3 * SECOND, 3),
        (ACCEPTED[1], None, 6 * SECOND, 0),
    ]
    records = [make_reading(second, 2, at=second) for second in (0, 2, 4, 6)]
    output = run_in_batches(
        spark,
        scoring.score_live,
        tmp_path,
        {"readings": [], "param_updates": updates},
        {"readings": records[:2], "param_updates": []},
        {"readings": records[2:], "param_updates": []},
    )
    results = rows(scoring.RESULTS.read(spark, output))
    assert [result for _, _, result in results] == [999, 999, 999, 4, 14, 14, 0]
    assert scoring.ECHOED_READINGS.read(spark, output).count() == len(records)
    assert scoring.ECHOED_UPDATES.read(spark, output).count() == len(updates)


def test_older_update_only_fills_fields_not_set_by_newer_updates(spark, tmp_path):
    newer = (1, 5, 20, 0, 9, None)
    older = (2, 5, 10, 0, 3, 70)
    batches = {"feed_params": [newer]}, {"feed_params": [older]}
    output = run_in_batches(spark, feed_settings.keep_feed_settings, tmp_path, *batches)
    assert rows(feed_settings.CURRENT_SETTINGS.read(spark, output)) == [(5, 9, 70, 20)]


def test_group_closes_and_sum_resets_when_limit_is_exceeded(spark, tmp_path):
    records = [make_reading(seq, v) for seq, v in enumerate([500, -1, 99, 500, 1, 7])]
    batches = [
        {"readings": chunk} for chunk in (records[:1], records[1:3], records[3:])
    ]
    output = run_in_batches(spark, histories.group_by_sum, tmp_path, *batches)
    groups = rows(histories.CLOSED_GROUPS.read(spark, output))
    assert groups == [(1, 1, 0, 2, 3, 598), (1, 2, 3, 4, 2, 501)]


def test_word_counts_accumulate_across_files(session, tmp_path, output):
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    for index, text in enumerate(["To be, or not to be\n\n", "TO\r\nbé"]):
        (input_dir / f"{index}.txt").write_text(text, encoding="utf-8")
        words.count_words_as_they_come(
            session, str(input_dir), output
        ).awaitTermination()

    first, second = (
        words.RUNNING_COUNTS.read(session, output, f"batch = {n}") for n in (0, 1)
    )
    assert rows(first) == [
        ("be", 1),
        ("be", 2),
        ("not", 1),
        ("or", 1),
        ("to", 1),
        ("to", 2),
    ]
    assert rows(second) == [("b", 1), ("to", 3)]
