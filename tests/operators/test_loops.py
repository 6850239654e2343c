import pytest

from tests.support.keyed import frame
from tests.support.results import get_physical_plan, rows
from tidewheel.operators.loops import iterate, iterate_until_finished, trace_iterations
from tidewheel.plans.loops.bodies import COLLATZ, COUNTDOWN


def pairs(spark, *values):
    return frame(spark, [(value, value) for value in values], ("x", "y"))


@pytest.mark.parametrize("shared", [False, True])
def test_loop_body_runs_before_exit_condition_is_checked(session, shared):
    result_df = iterate(
        pairs(session, None, -3, 0, 1, 2, 2, 100, 150), COUNTDOWN, 100, shared=shared
    )
    assert rows(result_df, "x", "y", "passes", "finished") == [
        (None, None, 1, True),
        (-3, -4, 1, True),
        (0, -1, 1, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (2, 0, 2, True),
        (100, 0, 100, True),
        (150, 50, 100, False),
    ]


@pytest.mark.parametrize("limit", [1, 12, 13, 145])
def test_iterate_stops_exactly_at_iteration_limit(spark, limit):
    result_df = iterate(pairs(spark, limit, limit + 1), COUNTDOWN, limit)
    assert rows(result_df, "y", "passes", "finished") == [
        (0, limit, True),
        (1, limit, False),
    ]


def test_iterate_resumes_from_previous_result(spark):
    resumed_df = iterate(iterate(pairs(spark, 8), COUNTDOWN, 5), COUNTDOWN, 5)
    assert rows(resumed_df, "y", "passes", "finished") == [(0, 8, True)]


def test_iterate_avoids_shuffle_and_supports_streaming(spark):
    assert "Exchange" not in get_physical_plan(
        iterate(spark.range(9).toDF("y"), COUNTDOWN, 9)
    )
    stream_df = spark.readStream.format("rate").load().selectExpr("value AS y")
    assert iterate(stream_df, COUNTDOWN, 9).isStreaming


def test_trace_emits_one_row_per_iteration(spark):
    trace_df = trace_iterations(pairs(spark, 0, 2, 9), COUNTDOWN, 3)
    assert rows(trace_df, "x", "pass_no", "y", "finished") == [
        (0, 1, -1, True),
        (2, 1, 1, False),
        (2, 2, 0, True),
        (9, 1, 8, False),
        (9, 2, 7, False),
        (9, 3, 6, False),
    ]


def test_iterate_until_finished_resumes_unfinished_rows(session):
    initial_df = pairs(session, -3, 1, 6, 6, 27).selectExpr("*", "y AS peak")
    assert rows(iterate_until_finished(initial_df, COLLATZ, first_passes=10)) == [
        (-3, -8, -3, 1),
        (1, 1, 4, 3),
        (6, 1, 16, 8),
        (6, 1, 16, 8),
        (27, 1, 9232, 111),
    ]


def test_iterate_rejects_zero_iterations(spark):
    with pytest.raises(ValueError, match="at least one pass"):
        iterate(pairs(spark, 1), COUNTDOWN, 0)
