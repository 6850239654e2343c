"""Split the rows of skewed keys into consecutive blocks, so ordered operations run in parallel.

``Window.partitionBy(key).orderBy(order)`` sends all rows of a key to one task. The ordered
operators in this package partition by key *and block* instead: each block is processed
independently, and one summary row per block carries state into later blocks. Small keys form a
single block and add no overhead. Operators chained on the same blocks share one shuffle and sort.

A running sum over one key that is split into three blocks::

    block                  0   0   0 |  1   1 |  2   2
    value                  5   1   2 |  4   3 |  7   1
    sum within the block   5   6   8 |  4   7 |  7   8
    carried in             -   -   - |  8   8 | 15  15
    running sum            5   6   8 | 12  15 | 22  23
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id

from tidewheel.operators.boundaries import find_large_keys
from tidewheel.operators.joins import null_safe_join
from tidewheel.session import checkpointed

BLOCK = "_block"
SPLIT = "_split"
_IS_DUPLICATE = "_copy"


@dataclass(frozen=True)
class Blocks:
    """Rows labelled with their block, as returned by :func:`split_into_blocks`.

    Attributes:
        rows: the input plus ``_split``, true if the row's key has multiple blocks, and
            ``_block``, which is non-decreasing in each key's sort order.
        keys: the partition key columns; empty if all rows form one group.
        order: the columns to sort by within each key.
        size: the approximate maximum number of rows per block.
        any_split: whether any key has multiple blocks.
        longest: the approximate maximum number of rows per key.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    size: int
    any_split: bool
    longest: int

    @property
    def identity(self) -> tuple[str, ...]:
        """The columns that identify one block.

        Constant labels are omitted, as they would stop Spark from reusing a shuffle across steps.
        """
        return (
            self.keys
            if self.keys and not self.any_split
            else (*self.keys, BLOCK, SPLIT)
        )

    @property
    def within(self) -> str:
        """The ordered SQL window spec over the rows of one block."""
        return (
            f"PARTITION BY {', '.join(self.identity)} ORDER BY {', '.join(self.order)}"
        )

    @property
    def across(self) -> str:
        """The ordered SQL window spec over the block summaries of one key."""
        return f"PARTITION BY {', '.join((*self.keys, SPLIT))} ORDER BY {BLOCK}"

    def with_rows(self, rows: DataFrame) -> Blocks:
        """Return a copy with new ``rows``, which must be derived from the current rows."""
        return replace(self, rows=rows)

    def with_columns(self, **expressions: str) -> Blocks:
        """Add or replace columns other than the key and order columns."""
        if protected_cols := expressions.keys() & {*self.keys, *self.order}:
            raise ValueError(
                f"{sorted(protected_cols)} place the rows in blocks and cannot be replaced"
            )
        columns = {name: expr(sql) for name, sql in expressions.items()}
        return self.with_rows(self.rows.withColumns(columns))

    def where(self, condition: str) -> Blocks:
        """Filter rows by a SQL condition."""
        return self.with_rows(self.rows.where(condition))

    def with_carries(self, carries: DataFrame) -> Blocks:
        """Join ``carries``, one row per block of a split key, to the rows of that block.

        Block size scales with the input, so there are at most about ``MAX_BLOCKS`` such blocks and
        the broadcast size is bounded.
        """
        return self.with_rows(
            null_safe_join(self.rows, broadcast(carries), self.identity, "left")
        )

    def result(self) -> DataFrame:
        """Return the rows without the internal block columns."""
        return self.rows.drop(BLOCK, SPLIT, _IS_DUPLICATE)


def split_into_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    distinct: bool = False,
    like: DataFrame | None = None,
) -> Blocks:
    """Assign each row of ``df`` to a block. This eagerly counts and samples the input.

    Args:
        df: the input, which must be deterministic across recomputations.
        keys: key columns of any type. Null is treated as a regular key value.
        order: integer sort columns, ascending with nulls first. Rows that tie on all of them are
            processed sequentially in arbitrary order, which is correct for duplicate rows.
        distinct: keep only one row from each set of such duplicates.
        like: a DataFrame to sample instead of ``df``, with about the same key and order values but
            cheaper to compute.
    """
    keys, order = tuple(keys), tuple(order)
    dtypes = dict(df.dtypes)
    if not order or any(
        dtypes.get(column) not in ("int", "bigint") for column in order
    ):
        raise ValueError(
            f"order must name one or more int or bigint columns, not {order}"
        )

    large_keys = find_large_keys(df if like is None else like, keys, order)
    # If duplicates of one row exceed a block, either deduplicate them before any shuffle or add a
    # tie-breaker id, which is checkpointed to keep it stable.
    has_large_ties = large_keys.has_large_ties()
    if has_large_ties and distinct:
        df = df.distinct()
    elif has_large_ties:
        df = checkpointed(df.withColumn(_IS_DUPLICATE, monotonically_increasing_id()))
        order += (_IS_DUPLICATE,)
        large_keys = find_large_keys(df, keys, order)

    rows = large_keys.with_block(
        df.selectExpr("*", f"{large_keys.condition()} AS {SPLIT}"), BLOCK
    )
    blocks = Blocks(
        rows,
        keys,
        order,
        large_keys.limit,
        bool(large_keys.positions),
        large_keys.longest(),
    )
    return _deduplicate_blocks(blocks) if distinct and not has_large_ties else blocks


def _deduplicate_blocks(blocks: Blocks) -> Blocks:
    """Drop adjacent duplicates within each sorted block, avoiding an extra shuffle."""
    window = f"OVER ({blocks.within})"
    flagged = blocks.with_columns(_is_copy=f"row_number() {window} > rank() {window}")
    return blocks.with_rows(flagged.rows.where("NOT _is_copy").drop("_is_copy"))
