"""Arrow kernels for scans that built-in window functions cannot express.

This module imports nothing from the package and is pickled by value with the tasks that use it, so
executors need only NumPy and PyArrow.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel for a missing level or mark. It never sets a mark and is far below any real level.
NO_LEVEL = -(2**63)


def _replace_column(
    batch: pa.RecordBatch, name: str, values: Sequence
) -> pa.RecordBatch:
    field = batch.schema.field(name)
    return batch.set_column(
        batch.schema.get_field_index(name), field, pa.array(values, field.type)
    )


def _linear_scan(factors: np.ndarray, values: np.ndarray) -> None:
    """Compute ``y[i] = factors[i] * y[i - 1] + values[i]`` in place for each row of ``values``.

    Uses a prefix scan that doubles the stride at each step. A factor of 0 resets the recurrence,
    even if earlier values are infinite or NaN.
    """
    stride = 1
    with np.errstate(all="ignore"):
        while stride < len(factors) and factors.any():
            tail_factors = factors[stride:]
            values[:, stride:] += np.where(
                tail_factors == 0, 0, tail_factors * values[:, :-stride]
            )
            both_nonzero = (tail_factors != 0) & (factors[:-stride] != 0)
            factors[stride:] = np.where(
                both_nonzero, tail_factors * factors[:-stride], 0
            )
            stride *= 2


def follow_levels(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Populate ``<name>_before`` with the level before each row applies ``_keep * level + <name>``.

    Levels reset to 0 at each row flagged ``_first``. ``_kept``, the running product of ``_keep``,
    is computed as an extra level that starts at 1 and has no additive term.
    """
    output_cols = ["_kept", *(f"{name}_before" for name in names)]
    initial_levels = np.array([[1.0]] + [[0.0]] * len(names))
    carry = initial_levels
    for batch in batches:
        # Index i holds the level before row i. The extra last element carries to the next batch.
        is_first = np.append(batch["_first"].to_numpy(zero_copy_only=False), False)
        terms = [np.zeros(len(batch)), *(batch[name].to_numpy() for name in names)]
        factors = np.where(is_first, 0.0, np.append(0.0, batch["_keep"].to_numpy()))
        levels = np.where(is_first, initial_levels, np.hstack([carry, terms]))
        _linear_scan(factors, levels)
        carry = levels[:, -1:]
        for column, level in zip(output_cols, levels):
            batch = _replace_column(batch, column, level[:-1])
        yield batch


def follow_marks(
    batches: Iterator[pa.RecordBatch], gap: int
) -> Iterator[pa.RecordBatch]:
    """Populate ``mark`` and ``n_marks`` with the latest mark and the mark count before each row.

    A row flagged ``_first`` supplies the initial values of both. A row whose ``_level`` is at least
    ``gap`` above the current mark advances the mark to ``_exit`` and adds ``_steps`` to the count.
    All levels up to that row must be below ``_exit + gap``. If ``_exit`` and ``_steps`` are absent,
    the row sets a single mark at its own level.
    """
    input_cols = ("_first", "mark", "n_marks", "_level")
    carry = NO_LEVEL, 0
    for batch in filter(len, batches):
        is_first, marks, counts, levels = (
            batch[name].to_numpy(zero_copy_only=False, writable=True)
            for name in input_cols
        )
        exits, steps = levels, 1
        if "_exit" in batch.schema.names:
            exits = batch["_exit"].to_numpy()
            steps = batch["_steps"].to_numpy()
        if not is_first[0]:
            is_first[0], (marks[0], counts[0]) = True, carry
        starts = np.flatnonzero(is_first)
        group_ids = np.cumsum(is_first) - 1
        is_mark = _flag_mark_rows(
            levels, starts, group_ids, marks[starts] + gap, exits + gap
        )

        latest_idx = np.maximum.accumulate(
            np.where(is_first | is_mark, np.arange(len(batch)), 0)
        )
        marks_after = np.where(is_mark, exits, marks)[latest_idx]
        increments = steps * is_mark
        prefix_sums = np.cumsum(increments) - increments
        counts = prefix_sums + (counts - prefix_sums)[starts][group_ids]
        carry = marks_after[-1], counts[-1] + increments[-1]
        marks = np.where(is_first, marks, np.roll(marks_after, 1))
        yield _replace_column(_replace_column(batch, "mark", marks), "n_marks", counts)


def _flag_mark_rows(
    levels: np.ndarray,
    starts: np.ndarray,
    group_ids: np.ndarray,
    initial_thresholds: np.ndarray,
    next_thresholds: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask of the rows that set a mark.

    A group's first mark is the first row to reach its entry in ``initial_thresholds``. Each later
    mark is the first row to reach the previous mark's entry in ``next_thresholds``.

    Levels are converted to ranks offset by group, so one binary search over their running maximum
    covers all groups. The resulting chains are traversed by pointer jumping.
    """
    n_rows = len(levels)
    unique_levels, ranks = np.unique(levels, return_inverse=True)
    running_max = np.maximum.accumulate(group_ids * n_rows + ranks)
    ends = np.append(starts[1:], n_rows)

    def find_first_crossing(thresholds: np.ndarray, groups: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(
            running_max, groups * n_rows + np.searchsorted(unique_levels, thresholds)
        )
        return np.where(indices < ends[groups], indices, n_rows)

    next_idx = np.append(find_first_crossing(next_thresholds, group_ids), n_rows)
    is_mark = np.zeros(n_rows + 1, bool)
    is_mark[find_first_crossing(initial_thresholds, group_ids[starts])] = True
    for _ in range(int((ends - starts).max()).bit_length()):
        is_mark[next_idx[is_mark]] = True
        next_idx = next_idx[next_idx]
    return is_mark[:-1]


def compute_mark_transitions(block: pa.Table, gap: int) -> pa.Table:
    """Build a transition table for a block's possible first marks from its running maxima.

    Each row covers the first marks up to its ``_level``: ``_exit`` is the block's resulting last
    mark and ``_steps`` is its mark count. A sentinel row that sets no mark is always included to
    capture the block's incoming state.
    """
    levels = np.sort(block["_level"].drop_null().to_numpy())
    indices = np.arange(len(levels))
    next_idx = np.searchsorted(levels, levels + gap)

    # Use pointer jumping to find the end of every chain of marks at once.
    last_idx = np.where(next_idx < len(levels), next_idx, indices)
    n_hops = (last_idx != indices).astype(np.int64)
    while (last_idx[last_idx] != last_idx).any():
        n_hops = n_hops + n_hops[last_idx]
        last_idx = last_idx[last_idx]

    # The incoming mark is below the first maximum, so the next mark is at most one hop past it.
    candidates = indices[: next_idx[0] + 1] if len(levels) else indices
    changes = np.diff(last_idx[candidates], append=-1) | np.diff(
        n_hops[candidates], append=-1
    )
    candidates = candidates[changes != 0]
    transitions = block.drop_columns("_level").take(
        np.zeros(len(candidates) + 1, dtype=np.int64)
    )
    return (
        transitions.append_column(
            "_level", pa.array(np.append(NO_LEVEL, levels[candidates]))
        )
        .append_column(
            "_exit", pa.array(np.append(NO_LEVEL, levels[last_idx[candidates]]))
        )
        .append_column("_steps", pa.array(np.append(0, n_hops[candidates] + 1)))
    )
