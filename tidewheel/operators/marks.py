"""Set a mark whenever a value (the *level*) has increased by a given gap since the last mark.

With event time as the level, the marks are a source's watermarks. With a running sum as the level,
they close a group each time its sum reaches a threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidewheel.operators import kernels
from tidewheel.operators.blocks import BLOCK, SPLIT, Blocks
from tidewheel.operators.rows import sort_within_groups
from tidewheel.operators.running import Max, with_running_aggregates

_NO_LEVEL = f"{kernels.NO_LEVEL}L"


def find_spaced_marks(
    blocks: Blocks, level: str, gap: int, *, start: int | None = None
) -> Blocks:
    """Flag the rows whose ``level`` is at least ``gap`` above their key's latest mark.

    Adds ``is_mark``, ``mark`` (the latest mark before the row) and ``n_marks`` (the number of marks
    before the row). Rows with a null level never set a mark.

    Args:
        start: initial mark for each key. If omitted, the key's first level sets a mark.
    """
    if gap < 1:
        raise ValueError(f"gap must be positive, not {gap}")
    initial_mark = _NO_LEVEL if start is None else f"{start:d}L"
    with_level = blocks.with_columns(_level=f"coalesce(bigint({level}), {_NO_LEVEL})")
    if blocks.any_split:
        initialized = with_level.with_carries(
            _compute_block_start_states(with_level, gap, initial_mark)
        ).with_columns(
            mark=f"coalesce(mark, {initial_mark})", n_marks="coalesce(n_marks, 0L)"
        )
    else:
        initialized = with_level.with_columns(mark=initial_mark, n_marks="0L")

    marked = _apply_mark_transitions(
        initialized.rows, blocks.identity, blocks.order, gap
    ).withColumns(
        {
            "is_mark": expr(f"_level >= mark + {gap:d}"),
            "mark": expr(f"nullif(mark, {_NO_LEVEL})"),
        }
    )
    return blocks.with_rows(marked.drop("_level"))


def _compute_block_start_states(
    blocks: Blocks, gap: int, initial_mark: str
) -> DataFrame:
    """Return the initial ``mark`` and ``n_marks`` for each block of a split key.

    Each mark depends on the previous one, but only a new running maximum can set a mark, and the
    mark is always less than ``gap`` below that maximum. A block therefore has at most ``gap + 1``
    candidates for its first mark, and most lead to the same final state. These transitions are
    computed per block in parallel, and only the transitions are scanned sequentially.
    """

    def compute_transitions(block: pa.Table) -> pa.Table:
        return kernels.compute_mark_transitions(block, gap)

    running_maxima = (
        with_running_aggregates(blocks.where(SPLIT), _high=Max("_level", before=True))
        .with_columns(
            _level=f"IF(_level > greatest(_high, {initial_mark}), _level, NULL)",
            _first=f"row_number() OVER ({blocks.within}) = 1",
        )
        .rows.where("_first OR _level IS NOT NULL")
        .select(*blocks.identity, "_level")
    )
    schema = running_maxima.selectExpr(
        "*", "_level AS _exit", "_level AS _steps"
    ).schema
    transitions = (
        running_maxima.groupBy(*blocks.identity)
        .applyInArrow(compute_transitions, schema)
        .selectExpr("*", f"{initial_mark} AS mark", "0L AS n_marks")
    )
    scanned = _apply_mark_transitions(
        transitions, (*blocks.keys, SPLIT), (BLOCK, "_level"), gap
    )
    return scanned.where(f"_level = {_NO_LEVEL}").drop("_level")


def _apply_mark_transitions(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], gap: int
) -> DataFrame:
    sorted_df = sort_within_groups(df, group_cols, order)
    scanned = sorted_df.mapInArrow(
        partial(kernels.follow_marks, gap=gap), sorted_df.schema
    )
    return scanned.drop("_first", "_exit", "_steps")
