from itertools import accumulate

import pytest

from tests.support.keyed import group_by_key
from tests.support.results import sort_rows, rows
from tidewheel.operators.recurrence import compute_linear_recurrence
from tidewheel.operators.running import (
    Last,
    Max,
    Min,
    MinFollowing,
    Sum,
    with_recent_values,
    with_running_aggregates,
)

PYTHON_AGGREGATES = {Sum: sum, Max: max, Min: min, Last: lambda values: values[-1]}


@pytest.mark.parametrize("before", [False, True])
def test_running_aggregates_skip_nulls(keyed, before):
    input_rows, blocks = keyed
    expected = []
    for key, ids, values in group_by_key(input_rows):
        for n, seq in enumerate(ids, 1):
            window_values = [v for v in values[: n - before] if v % 10 == 0]
            agg_values = [
                agg_fn(window_values) if window_values else None
                for agg_fn in PYTHON_AGGREGATES.values()
            ]
            expected.append((key, seq, n, *agg_values))

    agg_values = {
        agg_cls.__name__: agg_cls("IF(v % 10 = 0, v, NULL)", before)
        for agg_cls in PYTHON_AGGREGATES
    }
    actual = (
        with_running_aggregates(blocks, n=Sum("1"), **agg_values).result().drop("v")
    )
    assert rows(actual) == sort_rows(expected)


@pytest.mark.parametrize("before", [False, True])
def test_min_following_spans_block_boundaries(keyed, before):
    input_rows, blocks = keyed
    expected = [
        (
            key,
            seq,
            n,
            min((i for i in ids[n - 1 + before :] if i % 25 == 0), default=None),
        )
        for key, ids, _ in group_by_key(input_rows)
        for n, seq in enumerate(ids, 1)
    ]
    actual = with_running_aggregates(
        blocks, n=Sum("1"), ahead=MinFollowing("IF(seq % 25 = 0, seq, NULL)", before)
    )
    assert rows(actual.result().drop("v")) == sort_rows(expected)


def test_running_aggregates_can_be_chained(keyed):
    input_rows, blocks = keyed
    expected = [
        (key, seq, max_total)
        for key, ids, values in group_by_key(input_rows)
        for seq, max_total in zip(ids, accumulate(accumulate(values), max))
    ]
    running_max = with_running_aggregates(
        with_running_aggregates(blocks, v=Sum("v")), v=Max("v")
    )
    assert rows(running_max.result()) == sort_rows(expected)


@pytest.mark.parametrize("length", [1, 35])
def test_recent_values_span_block_boundaries(keyed, length):
    input_rows, blocks = keyed
    expected = [
        (key, seq, list(values[:n][-length:]))
        for key, ids, values in group_by_key(input_rows)
        for n, seq in enumerate(ids, 1)
    ]
    assert rows(
        with_recent_values(blocks, "v", length).result().drop("v")
    ) == sort_rows(expected)


def test_linear_recurrence_matches_sequential_scan(keyed):
    input_rows, blocks = keyed
    expected = []
    for _, _, values in group_by_key(input_rows):
        level = 0.0
        for v in values:
            prev_level = level
            level = (0 if v == 13 else 0.97) * level + v
            expected += [prev_level, level]

    numbered_blocks = with_running_aggregates(blocks, n=Sum("1"))
    levels_df = compute_linear_recurrence(
        numbered_blocks, "IF(v = 13, 0, 0.97)", level="v"
    ).rows
    actual = [
        x
        for row in rows(levels_df, "key", "n", "level_before", "level")
        for x in row[2:]
    ]
    assert actual == pytest.approx(expected, rel=1e-10)
