"""Property-based tests for the Arrow scan kernels across arbitrary batch boundaries."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewheel.operators import kernels

deterministic_settings = settings(
    database=None, deadline=None, derandomize=True, max_examples=200
)


def scan_prior_levels(steps, batch_size):
    is_first, decays, increments = zip(*steps)
    output_columns = dict.fromkeys(["_kept", "x_before"], [0.0] * len(steps))
    table = pa.table(
        {"_first": is_first, "_keep": decays, "x": increments, **output_columns}
    )
    scanned = pa.Table.from_batches(
        kernels.follow_levels(table.to_batches(batch_size), ["x"])
    )
    return scanned["x_before"].to_pylist(), scanned["_kept"].to_pylist()


@deterministic_settings
@given(
    steps=st.lists(
        st.tuples(st.booleans(), st.floats(0, 1), st.floats(-100, 100)), min_size=1
    ),
    batch_size=st.integers(1, 20),
)
def test_follow_levels_matches_sequential_scan(steps, batch_size):
    levels, products = [], []
    level, product = 0.0, 1.0
    for is_first, decay, increment in steps:
        if is_first:
            level, product = 0.0, 1.0
        levels.append(level)
        products.append(product)
        level = decay * level + increment
        product = decay * product
    expected = pytest.approx(levels, abs=1e-9), pytest.approx(products)
    assert scan_prior_levels(steps, batch_size) == expected


def test_infinite_level_does_not_propagate_to_next_key():
    steps = [
        (True, 0.5, math.inf),
        (False, 0.5, 1.0),
        (True, 0.5, 2.0),
        (False, 0.5, 1.0),
    ]
    assert scan_prior_levels(steps, 4)[0] == [0.0, math.inf, 0.0, 2.0]


@deterministic_settings
@given(
    levels=st.sets(st.integers(1, 200), min_size=1),
    gap=st.integers(1, 40),
    data=st.data(),
)
def test_mark_transitions_match_sequential_scan(levels, gap, data):
    initial_mark = data.draw(st.integers(-50, min(levels) - 1))
    mark, count = initial_mark, 0
    for level in sorted(levels):
        if level >= mark + gap:
            mark, count = level, count + 1

    transitions = kernels.compute_mark_transitions(
        pa.table({"key": [0] * len(levels), "_level": list(levels)}), gap
    )
    eligible = [
        transition
        for transition in transitions.to_pylist()
        if transition["_level"] >= initial_mark + gap
    ]
    assert (
        (eligible[0]["_exit"], eligible[0]["_steps"]) if eligible else (initial_mark, 0)
    ) == (mark, count)
    assert len(transitions) <= gap + 2


@deterministic_settings
@given(
    records=st.lists(
        st.tuples(st.integers(0, 9), st.just(kernels.NO_LEVEL) | st.integers(-30, 30)),
        min_size=1,
    ),
    initial_mark=st.sampled_from([kernels.NO_LEVEL, 0]),
    gap=st.integers(1, 10),
    batch_size=st.integers(1, 20),
)
def test_follow_marks_matches_sequential_scan(records, initial_mark, gap, batch_size):
    input_rows, expected = [], []
    for index, (reset_draw, level) in enumerate(records):
        if is_first := index == 0 or reset_draw == 9:
            mark, count = initial_mark, index
        expected.append({"mark": mark, "n_marks": count})
        if level >= mark + gap:
            mark, count = level, count + 1
        transition = {"_first": is_first, "_level": level, "_exit": level, "_steps": 1}
        input_rows.append({**transition, "mark": initial_mark, "n_marks": index})

    batches = kernels.follow_marks(
        pa.Table.from_pylist(input_rows).to_batches(batch_size), gap
    )
    assert (
        pa.Table.from_batches(batches).select(["mark", "n_marks"]).to_pylist()
        == expected
    )
