import hashlib

import pytest

from tests.support.keyed import frame
from tests.support.results import rows
from tidewheel.functions.draws import random_flag, draw, sample_flag
from tidewheel.functions.frames import parse_frame
from tidewheel.functions.text import ASCII_WORD, UNICODE_WORD, words
from tidewheel.functions.values import INT32_MAX, INT32_MIN, parity, wrap_to_int32


def evaluate(spark, column, text):
    return (
        spark.sql("SELECT string(:text) AS text", {"text": text})
        .select(column)
        .first()[0]
    )


@pytest.mark.parametrize(
    ("text", "pattern", "expected"),
    [
        ("Ko'va--KO_2", ASCII_WORD, ["ko", "va", "ko_2"]),
        (
            "Größe café a_b 42 don't",
            ASCII_WORD,
            ["gr", "e", "caf", "a_b", "42", "don", "t"],
        ),
        ("\u0130x \u212a9", ASCII_WORD, ["i", "x", "k9"]),
        (" ,--\t", ASCII_WORD, []),
        (None, ASCII_WORD, None),
        ("Größe\nМИР e\u0301-ΟΔΟΣ", UNICODE_WORD, ["größe", "мир", "e\u0301", "οδος"]),
    ],
)
def test_words(spark, text, pattern, expected):
    assert evaluate(spark, words("text", pattern), text) == expected


# The invalid frames are synthetic test data.
@pytest.mark.parametrize(
    ("payload", "expected"),
    [
        ("\t0012,-007 \r\n", ("ok", 12_000, -7)),
        (f"9999999999999,{INT32_MIN}", ("ok", 9_999_999_999_999_000, INT32_MIN)),
        (f"1,{INT32_MAX + 1}", ("overflow", None, None)),
        ("1,2\u2028", ("malformed", None, None)),
        ("1,+2", ("malformed", None, None)),
        (" \n", ("empty", None, None)),
        (None, ("empty", None, None)),
    ],
)
def test_parse_frame(spark, payload, expected):
    assert tuple(evaluate(spark, parse_frame("text"), payload)) == expected


def test_parity_preserves_sign_and_int32_overflow_wraps(spark):
    df = frame(spark, [(INT32_MIN - 1,), (-4,), (INT32_MAX,), (INT32_MAX + 1,)], ["v"])
    assert rows(df.select("v", parity("v"), wrap_to_int32("v"))) == [
        (INT32_MIN - 1, -1, INT32_MAX),
        (-4, 0, -4),
        (INT32_MAX, 1, INT32_MAX),
        (INT32_MAX + 1, 0, INT32_MIN),
    ]


def test_random_draws_are_reproducible_outside_spark(spark):
    ids = range(-20, 20)
    digests = [hashlib.md5(f"7:{row_id}".encode()).hexdigest() for row_id in ids]
    expected = [
        (n, int(digest[:8], 16) % 100, digest[0] >= "8")
        for n, digest in zip(ids, digests)
    ]
    actual_df = spark.range(-20, 20).select(
        "id", draw("id", 7, 100), random_flag("id", 7)
    )
    assert rows(actual_df) == expected


def test_samples_with_different_seeds_are_independent(spark):
    df = spark.range(40_000)
    overlap_df = df.where(sample_flag("id", 0.5, 1) & sample_flag("id", 0.5, 2))
    assert overlap_df.count() == pytest.approx(10_000, abs=400)
    assert [
        df.where(sample_flag("id", fraction, 1)).count() for fraction in (0, 1)
    ] == [0, 40_000]
