import pytest

from tests.support.keyed import frame
from tests.support.results import get_physical_plan, rows
from tidewheel.operators.rows import (
    expand_range,
    get_top_n_per_key,
    union_with_label,
    split_by,
)
from tidewheel.operators.tokens import count_words, tokenize
from tidewheel.operators.windows import rollup_window_sums, window_sums


def test_split_by_treats_null_predicate_as_unmatched(spark):
    matched_df, unmatched_df = split_by(
        frame(spark, [(50,), (51,), (None,)], ["v"]), "v > 50"
    )
    assert (rows(matched_df), rows(unmatched_df)) == ([(51,)], [(None,), (50,)])


def test_union_with_label_fills_missing_columns_with_null(spark):
    dfs_by_label = {
        "left": frame(spark, [(1,)], ["a"]),
        "right": frame(spark, [(2,)], ["b"]),
    }
    assert rows(union_with_label("side", dfs_by_label)) == [
        ("left", 1, None),
        ("right", None, 2),
    ]


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    top_df = get_top_n_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], "id DESC", 2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert rows(top_df) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]


def test_expand_range_bounds_are_inclusive(session):
    ranges_df = frame(session, [(1, 5, 5), (2, -3, 200)], ("key", "first", "last"))
    expected = [(1, 5), *((2, n) for n in range(-3, 201))]
    assert rows(expand_range(ranges_df, "first", "last", "n")) == expected


def test_tokenize_returns_token_positions_per_line(spark):
    lines_df = spark.sql(
        "VALUES (1, '--To be, or not TO be:'), (2, NULL), (3, '?!') AS t(id, line)"
    )
    expected_tokens = ["to", "be", "or", "not", "to", "be"]
    assert rows(tokenize(lines_df, "line", ["id"])) == [
        (1, *token) for token in enumerate(expected_tokens)
    ]
    assert rows(count_words(lines_df, "line")) == [
        ("be", 2),
        ("not", 1),
        ("or", 1),
        ("to", 2),
    ]


def test_count_words_on_hamlet_excerpt(spark):
    lines = [
        "To be, or not to be,--that is the question:--",
        "Whether 'tis nobler in the mind to suffer",
        "The slings and arrows of outrageous fortune",
        "Or to take arms against a sea of troubles,",
    ]
    counts = dict(rows(count_words(spark.createDataFrame(lines, "string"), "value")))
    assert (len(counts), sum(counts.values())) == (26, 34)
    repeated_words = {word: n for word, n in counts.items() if n > 1}
    assert repeated_words == {"to": 4, "the": 3, "be": 2, "of": 2, "or": 2}


def test_windows_are_half_open_before_and_after_epoch(spark):
    df = frame(
        spark, [(-5, 1), (-4, 2), (-1, 4), (0, 8), (3, 16), (4, 32)], ("at", "v")
    )
    assert rows(window_sums(df, "at", 4, [], total="v")) == [
        (-8, 1),
        (-4, 6),
        (0, 24),
        (4, 32),
    ]
    assert rows(rollup_window_sums(df, "at", [8, 16], [], total="v")) == [
        (8, -8, 7),
        (8, 0, 56),
        (16, -16, 7),
        (16, 0, 56),
    ]


def test_rollup_rejects_non_divisible_window_sizes(spark):
    with pytest.raises(ValueError, match="divide"):
        rollup_window_sums(spark.range(1), "id", [4, 6], [], n="1")


def test_top_n_per_key_applies_large_limit_per_partition_first(spark):
    top_df = get_top_n_per_key(
        spark.range(0, 9_000, 1, 3).selectExpr("0 AS key", "id"), ["key"], "id", 1_001
    )
    assert rows(top_df) == [(0, i, i + 1) for i in range(1_001)]
    assert "SPARK_PARTITION_ID" in get_physical_plan(top_df)
