"""Linear recurrences for running aggregates such as exponential smoothing and decayed sums."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidewheel.operators import kernels
from tidewheel.operators.blocks import BLOCK, SPLIT, Blocks
from tidewheel.operators.rows import sort_within_groups


def compute_linear_recurrence(blocks: Blocks, keep: str, **terms: str) -> Blocks:
    """Compute ``level = keep * level + term`` over each key's rows, for each named term.

    Adds ``<name>`` (the level after the row) and ``<name>_before``. Levels start at 0 for each key.
    The decay factor ``keep`` and the terms are SQL expressions that may vary by row and must not
    be null.

    Each block is first scanned from 0. Its actual initial level is then added to each row, scaled
    by the product of the preceding ``keep`` values in the block.
    """
    names = list(terms)
    input_df = blocks.with_columns(
        _keep=f"double({keep})",
        **{name: f"double({sql})" for name, sql in terms.items()},
    ).rows
    scanned = blocks.with_rows(_scan(input_df, blocks.identity, blocks.order, names))
    if blocks.any_split:
        start_states = _compute_block_start_states(
            blocks.with_rows(input_df).where(SPLIT), names
        )
        scanned = scanned.with_carries(start_states).with_columns(
            **{
                f"{name}_before": f"{name}_before + coalesce(_kept * _opening.{name}, 0D)"
                for name in names
            }
        )
    levels = scanned.with_columns(
        **{name: _build_next_level_expr(name) for name in names}
    )
    return blocks.with_rows(levels.rows.drop("_keep", "_kept", "_opening"))


def _build_next_level_expr(name: str) -> str:
    return f"_keep * {name}_before + {name}"


def _compute_block_start_states(
    split_blocks: Blocks, names: Sequence[str]
) -> DataFrame:
    """Return each block's initial levels by reducing every block to a single recurrence step."""
    summary_fields = ", ".join(
        (
            "_kept * _keep AS _keep",
            *(f"{_build_next_level_expr(n)} AS {n}" for n in names),
        )
    )
    block_summaries = (
        _scan(split_blocks.rows, split_blocks.identity, split_blocks.order, names)
        .groupBy(*split_blocks.identity)
        .agg(
            expr(
                f"max_by(struct({summary_fields}), struct({', '.join(split_blocks.order)})) AS _effect"
            )
        )
        .select(*split_blocks.identity, "_effect.*")
    )
    state_fields = ", ".join(f"{name}_before AS {name}" for name in names)
    scanned = _scan(block_summaries, (*split_blocks.keys, SPLIT), [BLOCK], names)
    return scanned.selectExpr(
        *split_blocks.identity, f"struct({state_fields}) AS _opening"
    )


def _scan(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Add the levels before each row and ``_kept``, the product of preceding ``_keep`` values."""
    placeholders = [
        f"0D AS {column}" for column in ("_kept", *(f"{name}_before" for name in names))
    ]
    sorted_df = sort_within_groups(df, group_cols, order).selectExpr("*", *placeholders)
    return sorted_df.mapInArrow(
        partial(kernels.follow_levels, names=names), sorted_df.schema
    ).drop("_first")
