from itertools import accumulate

import pytest

from tests.support.keyed import group_by_key, frame, text
from tests.support.results import sort_rows, rows
from tidewheel.operators import histories
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.histories import emit_when
from tidewheel.operators.marks import find_spaced_marks
from tidewheel.operators.running import Sum, with_running_aggregates
from tidewheel.operators.segments import segment_by_firings, merge_sessions, with_is_due


def test_emit_when_returns_full_history_at_each_trigger_firing(keyed, monkeypatch):
    monkeypatch.setattr(histories, "VALUES_PER_PAGE", 16)
    input_rows, blocks = keyed
    expected = [
        (key, n, seq, text(values[:n]))
        for key, ids, values in group_by_key(input_rows)
        for n, seq in enumerate(ids, 1)
        if values[n - 1] > 50
    ]
    assert rows(emit_when(blocks, "v", "v > 50", ["seq"])) == expected


def test_emit_when_without_keys(spark):
    blocks = split_into_blocks(
        frame(spark, [(0, 1, 50), (1, 2, 51), (2, 3, 4)]), [], ["seq"]
    )
    assert rows(emit_when(blocks, "v", "v > 50")) == [(2, "50, 51")]
    assert rows(emit_when(blocks, "v", "v > NULL")) == []


def test_segment_by_firings_emits_each_value_once(keyed):
    input_rows, blocks = keyed
    expected = []
    for key, _, values in group_by_key(input_rows):
        segment_ends = [n for n, v in enumerate(values, 1) if v > 95]
        for segment_id, (start, end) in enumerate(
            zip([0, *segment_ends], segment_ends), 1
        ):
            expected.append((key, segment_id, text(values[start:end]), end - start))

    due_blocks = blocks.with_rows(
        with_is_due(blocks.rows, ["key"], "seq", "v > 95")
    ).where("is_due")
    counted_blocks = with_running_aggregates(due_blocks, n_fired=Sum("int(v > 95)"))
    assert (
        rows(segment_by_firings(counted_blocks, "v", "v > 95", n=Sum("1"))) == expected
    )


def test_new_session_starts_only_when_gap_exceeds_timeout(session):
    timestamps = list(accumulate(31 if index % 70 == 0 else 30 for index in range(210)))
    partial_sessions_df = frame(session, enumerate(timestamps), ("v", "at")).selectExpr(
        "at AS first_us", "at AS last_us", "string(v) AS text", "1 AS n"
    )
    sessions_df = merge_sessions(
        split_into_blocks(partial_sessions_df, [], ["first_us"]), 30
    )
    assert rows(sessions_df, "first_us", "last_us", "n", "text") == [
        (timestamps[start], timestamps[start + 69], 70, text(range(start, start + 70)))
        for start in (0, 70, 140)
    ]


@pytest.mark.parametrize(("gap", "start"), [(1, None), (120, None), (1_500, 0)])
def test_spaced_marks_match_sequential_scan(keyed, gap, start):
    input_rows, blocks = keyed
    expected = []
    for key, ids, values in group_by_key(input_rows):
        mark, n_marks = start, 0
        for seq, v, level in zip(ids, values, accumulate(values)):
            is_mark = v % 7 != 0 and (mark is None or level >= mark + gap)
            expected.append((key, seq, mark, n_marks, is_mark))
            if is_mark:
                mark, n_marks = level, n_marks + 1

    running_sums = with_running_aggregates(blocks, level=Sum("v"))
    marked_df = find_spaced_marks(
        running_sums, "IF(v % 7 = 0, NULL, level)", gap, start=start
    ).rows
    assert rows(marked_df, "key", "seq", "mark", "n_marks", "is_mark") == sort_rows(
        expected
    )
