from dataclasses import replace
from functools import reduce
from statistics import fmean, pvariance

import pytest
from pyspark.sql.functions import expr, lit, pmod

from tests.support.keyed import group_by_key, frame, make_keyed_rows, text
from tests.support.results import rows
from tests.support.sessions import LARGE_INPUT_SETTINGS, create_session_with_settings
from tidewheel.functions.aggregators import Aggregator, checksum, moments, seeded_sum
from tidewheel.functions.values import INT32_MAX
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.folds import (
    accumulate,
    fold,
    concat_values_in_chunks,
    concat_values,
)
from tidewheel.operators.running import Last, Sum
from tidewheel.session import MAX_COLLECTED_VALUES, MIN_SPLIT_ROWS


def test_concat_values_preserves_order_and_skips_nulls(keyed):
    input_rows, blocks = keyed
    expected = [
        (key, text(v for v in values if v > 80) or None, sum(values), values[-1])
        for key, _, values in group_by_key(input_rows)
    ]
    concatenated_df = concat_values(
        blocks, "IF(v > 80, v, NULL)", total=Sum("v"), newest=Last("v")
    )
    assert rows(concatenated_df) == expected


def test_checksum_of_merged_blocks_matches_sequential_fold(keyed):
    input_rows, blocks = keyed
    expected = [
        (
            key,
            len(values),
            f"{reduce(lambda h, v: (31 * h + v) % 1_000_000_007, values, 10):08x}",
        )
        for key, _, values in group_by_key(input_rows)
    ]
    assert rows(fold(blocks, "v", checksum())) == expected


def test_moments_are_numerically_stable_for_large_values(keyed):
    input_rows, blocks = keyed
    offset = INT32_MAX - 100
    actual = rows(fold(blocks, f"v + {offset}", moments()))
    for (key, _, values), row in zip(group_by_key(input_rows), actual, strict=True):
        assert row[:2] == (key, len(values))
        assert row[2] - offset == pytest.approx(fmean(values), abs=1e-4)
        assert row[3] == pytest.approx(pvariance(values), rel=1e-6)


@pytest.mark.parametrize(
    "collected", [7 * 128, 10**6], ids=["in pages", "in whole blocks"]
)
def test_concat_values_preserves_order_for_large_groups(spark, collected):
    session = create_session_with_settings(
        spark, {MIN_SPLIT_ROWS.key: 500, MAX_COLLECTED_VALUES.key: collected}
    )
    input_rows = make_keyed_rows("even_ids", 3_000)
    concatenated_df = concat_values(
        split_into_blocks(frame(session, input_rows), ["key"], ["seq"]), "v"
    )
    assert rows(concatenated_df) == [
        (key, text(values)) for key, _, values in group_by_key(input_rows)
    ]


def test_fold_without_merge_runs_sequentially(spark):
    input_rows = make_keyed_rows("even_ids", 200)
    session = create_session_with_settings(
        spark, {**LARGE_INPUT_SETTINGS, MAX_COLLECTED_VALUES.key: 2 * 128}
    )
    aggregator = Aggregator(
        start=expr("3L"),
        add=lambda acc, value: pmod(acc * acc + value, lit(1009)),
        finish=lambda acc: {"result": acc},
    )
    expected = [
        (key, reduce(lambda acc, v: (acc * acc + v) % 1009, values, 3))
        for key, _, values in group_by_key(input_rows)
    ]
    assert (
        rows(
            fold(
                split_into_blocks(frame(session, input_rows), ["key"], ["seq"]),
                "v",
                aggregator,
            )
        )
        == expected
    )


@pytest.mark.parametrize("can_merge", [True, False])
def test_fold_without_keys(spark, can_merge):
    aggregator = checksum() if can_merge else replace(checksum(), merge=None)
    df = frame(spark, [(0, 2, 2), (0, 1, 1)])
    assert rows(fold(split_into_blocks(df, [], ["seq"]), "v", aggregator)) == [
        (2, "000025ab")
    ]
    assert (
        rows(fold(split_into_blocks(df.limit(0), [], ["seq"]), "v", aggregator)) == []
    )


@pytest.mark.parametrize("collected", [2 * 128, 10**6], ids=["in steps", "at once"])
def test_accumulate_resumes_from_initial_state_per_key(spark, collected):
    session = create_session_with_settings(
        spark, {**LARGE_INPUT_SETTINGS, MAX_COLLECTED_VALUES.key: collected}
    )
    input_rows = [
        (key, seq, 1) for key, n in [(None, 70), (1, 32), (2, 3)] for seq in range(n)
    ]
    initial_df = frame(session, [(None, 1_000), (3, 2_000)], ("key", "acc"))
    final_df = accumulate(
        split_into_blocks(frame(session, input_rows), ["key"], ["seq"]),
        "v",
        seeded_sum(),
        initial_df,
    )
    assert rows(final_df) == [(None, 1_070), (1, 42), (2, 13), (3, 2_000)]


def test_chunks_are_bounded_and_cover_all_values(keyed):
    input_rows, blocks = keyed
    expected = [
        (
            key,
            start // 7,
            len(values[start : start + 7]),
            text(values[start : start + 7]),
        )
        for key, _, values in group_by_key(input_rows)
        for start in range(0, len(values), 7)
    ]
    assert rows(concat_values_in_chunks(blocks, "v", 7)) == expected
