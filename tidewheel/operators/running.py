"""Running aggregates: one output per input row, over all preceding rows with the same key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from tidewheel.functions.arrays import last_elements, collect_ordered_list
from tidewheel.operators.blocks import SPLIT, Blocks
from tidewheel.operators.rows import get_top_n_per_key


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be reapplied to merge its own partial results. Nulls are ignored.

    Attributes:
        value: the SQL expression to aggregate.
        before: exclude the current row, so the first row of each key gets null.
        function: the SQL template that aggregates ``{value}``, defined by each subclass.
        combination: the SQL template that merges the partial results ``{earlier}`` and
            ``{later}``, either of which may be null.
    """

    value: str
    before: bool = False
    function: ClassVar[str]
    combination: ClassVar[str]

    def of(self, value: str, before: bool = False) -> RunningAggregate:
        """Return an aggregate of the same type over a different expression."""
        return replace(self, value=value, before=before)

    def over(self, window: str) -> str:
        """Return SQL that aggregates from the start of an ordered ``window`` up to each row."""
        frame_end = "1 PRECEDING" if self.before else "CURRENT ROW"
        frame = f"ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"{self.function.format(value=self.value)} OVER ({window} {frame})"

    def aggregate(self, order_cols: Sequence[str]) -> Column:
        """Aggregate a whole group as if sorted by ``order_cols``. The input may be unsorted."""
        return expr(self.function.format(value=self.value))


class Sum(RunningAggregate):
    """Running sum. ``Sum("1")`` gives the row number."""

    function = "sum({value})"
    combination = "coalesce({earlier} + {later}, {earlier}, {later})"


class Max(RunningAggregate):
    """Running maximum."""

    function = "max({value})"
    combination = "greatest({earlier}, {later})"


class Min(RunningAggregate):
    """Running minimum."""

    function = "min({value})"
    combination = "least({earlier}, {later})"


class MinFollowing(Min):
    """Minimum from the current row to the key's last row. Values must be non-decreasing.

    The minimum is then the next non-null value, so no descending sort is needed.
    """

    def over(self, window: str) -> str:
        next_non_null = f"lead({self.value}) IGNORE NULLS OVER ({window})"
        return (
            next_non_null if self.before else f"coalesce({self.value}, {next_non_null})"
        )


class Last(RunningAggregate):
    """Latest non-null value (forward fill)."""

    function = "last({value}, true)"
    combination = "coalesce({later}, {earlier})"

    def aggregate(self, order_cols: Sequence[str]) -> Column:
        sort_key = f"IF(({self.value}) IS NULL, NULL, struct({', '.join(order_cols)}))"
        return expr(f"max_by({self.value}, {sort_key})")


class SketchUnion(RunningAggregate):
    """Running union of HyperLogLog sketches."""

    function = "hll_union_agg({value}, true)"
    # A union of zero sketches yields an empty sketch of default precision, which must not be merged.
    combination = """
        CASE WHEN coalesce(hll_sketch_estimate({earlier}), 0) = 0 THEN {later}
             WHEN hll_sketch_estimate({later}) = 0 THEN {earlier}
             ELSE hll_union({earlier}, {later}, true) END"""


def with_running_aggregates(blocks: Blocks, **aggregates: RunningAggregate) -> Blocks:
    """Add a column for each running aggregate, replacing any existing column of the same name.

    Rows are shuffled once, by block. If any key spans multiple blocks, a second pass reduces those
    blocks to one row each before the shuffle. Each block's carry (the aggregate of all preceding
    blocks) is then joined back with a broadcast.

    Example::

        blocks = split_into_blocks(df, ["parity"], ["seq"])
        with_running_aggregates(blocks, total=Sum("v"), n=Sum("1")).result()
    """
    partials = blocks.with_columns(
        **{name: agg.over(blocks.within) for name, agg in aggregates.items()}
    )
    if not blocks.any_split:
        return partials

    summary_exprs = []
    carry_exprs = []
    merge_exprs = {}
    for name, agg in aggregates.items():
        summary_exprs.append(agg.aggregate(blocks.order).alias(name))
        carry_exprs.append(
            f"{agg.of(name, before=True).over(blocks.across)} AS _carry_{name}"
        )
        merge_exprs[name] = agg.combination.format(earlier=f"_carry_{name}", later=name)

    summaries_df = (
        blocks.rows.where(SPLIT).groupBy(*blocks.identity).agg(*summary_exprs)
    )
    joined = partials.with_carries(
        summaries_df.selectExpr(*blocks.identity, *carry_exprs)
    )
    merged_df = joined.with_columns(**merge_exprs).rows
    return blocks.with_rows(merged_df.drop(*(f"_carry_{name}" for name in aggregates)))


def with_recent_values(
    blocks: Blocks, value: str, length: int, **aggregates: RunningAggregate
) -> Blocks:
    """Add ``recent``: the values of the key's last ``length`` rows, oldest first.

    ``value`` must not be null. Incomplete windows at the start of a block are filled from the
    trailing values of the preceding blocks.

    Args:
        aggregates: running aggregates to add, as in :func:`with_running_aggregates`. Passing that
            function's result as ``blocks`` instead would compute its block summaries twice.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    partials = blocks.with_columns(
        recent=f"collect_list({value}) OVER ({blocks.within} ROWS {length - 1} PRECEDING)"
    )
    if aggregates:
        partials = with_running_aggregates(partials, **aggregates)
    if not blocks.any_split:
        return partials

    descending_order = ", ".join(f"{column} DESC" for column in blocks.order)
    preceding_window = (
        f"{blocks.across} ROWS BETWEEN {length} PRECEDING AND 1 PRECEDING"
    )
    carries_df = (
        get_top_n_per_key(
            blocks.rows.where(SPLIT), blocks.identity, descending_order, length, "_age"
        )
        .groupBy(*blocks.identity)
        .agg(collect_ordered_list(value, ["-_age"]).alias("_end"))
        .selectExpr(
            *blocks.identity,
            f"flatten(collect_list(_end) OVER ({preceding_window})) AS _earlier",
        )
        .withColumn("_earlier", last_elements("_earlier", length))
    )
    is_incomplete = expr(f"{SPLIT} AND size(recent) < {length}")
    recent = when(is_incomplete, last_elements("concat(_earlier, recent)", length))
    merged_df = partials.with_carries(carries_df).rows.withColumn(
        "recent", coalesce(recent, "recent")
    )
    return blocks.with_rows(merged_df.drop("_earlier"))
