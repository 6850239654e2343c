"""Order-sensitive aggregations by key: string concatenation and user-defined folds."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    flatten,
    isnull,
    when,
)

from tidewheel.functions.aggregators import Aggregator
from tidewheel.functions.arrays import (
    SEPARATOR,
    collect_ordered_list,
    concat_ordered_values,
)
from tidewheel.operators.blocks import BLOCK, SPLIT, Blocks
from tidewheel.operators.boundaries import KEYS_PER_TASK
from tidewheel.operators.joins import null_safe_join
from tidewheel.operators.running import Sum, RunningAggregate, with_running_aggregates
from tidewheel.session import MAX_COLLECTED_VALUES, checkpointed, temporary_folder
from tidewheel.sinks.outputs import create_empty_df, get_schema_ddl

# Number of groups Spark buffers in memory before falling back to sort-based aggregation.
_GROUPS_IN_MEMORY = 128
# Completed pages are arrays, so this many use no more memory than one page's aggregation buffer.
_PAGES_PER_STEP = 16


def concat_values(
    blocks: Blocks,
    value: str,
    *,
    by: Sequence[str] = (),
    separator: str = SEPARATOR,
    longest: float = math.inf,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Concatenate each key's non-null values, in order, into ``text``.

    Returns one row per key, including any extra ``aggregates``. Blocks are sorted and formatted in
    parallel, so the final task for a skewed key only concatenates one string per block.

    Args:
        by: additional grouping columns within a key, such as a session number.
        longest: maximum number of rows per group, if known. May save an aggregation stage.
    """

    def partial_aggs(order: Sequence[str]) -> list[Column]:
        extra_aggs = [
            agg.aggregate(order).alias(name) for name, agg in aggregates.items()
        ]
        return [
            concat_ordered_values(value, order, separator).alias("text"),
            *extra_aggs,
        ]

    def merge_aggs(order: Sequence[str]) -> list[Column]:
        extra_aggs = [
            agg.of(name).aggregate(order).alias(name)
            for name, agg in aggregates.items()
        ]
        return [
            concat_ordered_values("text", order, separator).alias("text"),
            *extra_aggs,
        ]

    return _reduce_in_order(blocks, by, partial_aggs, merge_aggs, longest)


def concat_values_in_chunks(blocks: Blocks, value: str, length: int) -> DataFrame:
    """Concatenate each key's non-null values, in order, in chunks of ``length`` values.

    Returns the keys, ``piece_no`` (zero-based), ``n`` and ``text``. The last chunk may be shorter.
    Unlike :func:`concat_values`, the output row size is bounded regardless of key size.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    numbered = with_running_aggregates(
        blocks.where(f"({value}) IS NOT NULL"), _n=Sum("1")
    ).rows
    chunks = numbered.groupBy(
        *blocks.keys, expr(f"(_n - 1) DIV {length:d} AS piece_no")
    )
    return chunks.agg(
        expr("count(*) AS n"), concat_ordered_values(value, ["_n"]).alias("text")
    )


def accumulate(
    blocks: Blocks,
    value: str,
    aggregator: Aggregator,
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Fold each key's values in order and return one row per key with the accumulator ``acc``.

    Args:
        initial_state: per-key ``acc`` to resume from instead of the aggregator's start value.
            Keys with no new values are returned unchanged.
    """
    if initial_state is None:
        template_df = blocks.rows.select(*blocks.keys, aggregator.start.alias("acc"))
        initial_state = create_empty_df(
            template_df.sparkSession, get_schema_ddl(template_df)
        )
    if not aggregator.can_merge:
        return _accumulate_in_sequence(blocks, value, aggregator, initial_state)

    def make_reducer(
        column: str, update_fn: Callable
    ) -> Callable[[Sequence[str]], list[Column]]:
        zero_value = aggregator.neutral
        return lambda order: [
            aggregate(collect_ordered_list(column, order), zero_value, update_fn).alias(
                "acc"
            )
        ]

    partial_aggs = make_reducer(value, aggregator.add)
    merge_aggs = make_reducer("acc", aggregator.merge)
    return merge_accumulators(
        initial_state,
        _reduce_in_order(blocks, (), partial_aggs, merge_aggs),
        blocks.keys,
        aggregator,
    )


def merge_accumulators(
    initial_state: DataFrame,
    partials: DataFrame,
    keys: Sequence[str],
    aggregator: Aggregator,
) -> DataFrame:
    """Merge each key's partial accumulator into its initial state.

    The accumulators in ``partials`` must have started from the aggregator's neutral value.
    """
    values_df = partials.selectExpr(*keys, "array(acc) AS _values")
    return _advance_accumulators(
        initial_state, values_df, keys, aggregator.start, aggregator.merge
    )


def finished(accumulators: DataFrame, aggregator: Aggregator) -> DataFrame:
    """Replace the ``acc`` column with the aggregator's result columns."""
    return accumulators.withColumns(aggregator.finish(col("acc"))).drop("acc")


def fold(blocks: Blocks, value: str, aggregator: Aggregator) -> DataFrame:
    """Return one row per key with the result of a user-defined aggregate over its values."""
    return finished(accumulate(blocks, value, aggregator), aggregator)


def _rows_per_page(blocks: Blocks) -> int:
    return max(
        MAX_COLLECTED_VALUES.get(blocks.rows.sparkSession) // _GROUPS_IN_MEMORY, 1
    )


def _reduce_in_order(
    blocks: Blocks,
    by: Sequence[str],
    partial_aggs: Callable[[Sequence[str]], list[Column]],
    merge_aggs: Callable[[Sequence[str]], list[Column]],
    longest: float = math.inf,
) -> DataFrame:
    """Aggregate rows into pages, pages into blocks and blocks into keys, skipping unneeded stages.

    Paging is needed when a task has more rows than it may collect at once. Only the input rows and
    the per-block results of split keys are shuffled.
    """
    group_cols = [*blocks.identity, *by]
    max_buffered_rows = min(blocks.size * KEYS_PER_TASK, longest * _GROUPS_IN_MEMORY)
    if max_buffered_rows > MAX_COLLECTED_VALUES.get(blocks.rows.sparkSession):
        page_expr = f"row_number() OVER ({blocks.within}) DIV {_rows_per_page(blocks)}"
        paged = blocks.with_columns(_page=page_expr)
        pages = paged.rows.groupBy(*group_cols, "_page").agg(
            *partial_aggs(blocks.order)
        )
        partials = pages.groupBy(*group_cols).agg(*merge_aggs(["_page"]))
    else:
        # Repartition first: collecting does not shrink the data, so map-side aggregation is wasted.
        rows = blocks.rows.repartition(*blocks.identity)
        partials = rows.groupBy(*group_cols).agg(*partial_aggs(blocks.order))

    if not blocks.any_split:
        return partials.drop(BLOCK, SPLIT)
    unsplit_df = partials.where(f"NOT {SPLIT}").drop(BLOCK, SPLIT)
    # Also group by the split flag so that an empty input with no keys does not produce a row.
    merged_df = (
        partials.where(SPLIT)
        .groupBy(*blocks.keys, *by, SPLIT)
        .agg(*merge_aggs([BLOCK]))
    )
    return unsplit_df.unionByName(merged_df.drop(SPLIT))


def _advance_accumulators(
    initial_state: DataFrame,
    values_df: DataFrame,
    keys: Sequence[str],
    start: Column,
    update_fn: Callable,
) -> DataFrame:
    """Fold each key's ``_values``, if any, into its ``acc``. New keys begin from ``start``."""
    join_key = f"struct({', '.join(keys) or 'true'}) AS _key"
    joined = initial_state.selectExpr(join_key, "struct(acc) AS _opening").join(
        values_df.selectExpr("*", join_key).drop(*keys), "_key", "full"
    )
    initial_acc = when(isnull("_opening"), start).otherwise(col("_opening.acc"))
    updated_acc = aggregate(coalesce("_values", array()), initial_acc, update_fn)
    return joined.select("_key.*", updated_acc.alias("acc")).select(*keys, "acc")


def _accumulate_in_sequence(
    blocks: Blocks, value: str, aggregator: Aggregator, initial_state: DataFrame
) -> DataFrame:
    """Fold sequentially without merging, processing a few pages of every key per Spark job.

    Each step is written separately, and a key leaves the active set after its last step. Every
    value and key is therefore read a constant number of times, regardless of the largest key size.
    """
    spark = blocks.rows.sparkSession
    keys = blocks.keys
    rows_per_step = _rows_per_page(blocks) * _PAGES_PER_STEP

    def collect_values(source: Blocks, *by: str) -> DataFrame:
        return _reduce_in_order(
            source,
            by,
            lambda order: [collect_ordered_list(value, order).alias("_values")],
            lambda order: [
                flatten(collect_ordered_list("_values", order)).alias("_values")
            ],
        )

    if blocks.longest <= rows_per_step:
        return _advance_accumulators(
            initial_state,
            collect_values(blocks),
            keys,
            aggregator.start,
            aggregator.add,
        )

    numbered = with_running_aggregates(blocks, _n=Sum("1")).with_columns(
        _step=f"(_n - 1) DIV {rows_per_step}"
    )
    steps = collect_values(numbered, "_step")
    with temporary_folder(spark) as temp_dir:
        steps.write.partitionBy("_step").parquet(f"{temp_dir}/values")
        steps = spark.read.schema(steps.schema).parquet(f"{temp_dir}/values")
        active, last_step = initial_state, steps.agg(F.max("_step")).first()[0] or 0
        for step in range(last_step + 1):
            current_df, next_df = (
                steps.where(f"_step = {step_no}") for step_no in (step, step + 1)
            )
            updated = _advance_accumulators(
                active, current_df, keys, aggregator.start, aggregator.add
            )
            flagged = null_safe_join(
                updated, next_df.selectExpr(*keys, "true AS _more"), keys, "left"
            )
            flagged.write.parquet(f"{temp_dir}/after/{step}")
            reader = spark.read.schema(flagged.schema)
            active = reader.parquet(f"{temp_dir}/after/{step}").where("_more")
        return checkpointed(
            reader.parquet(f"{temp_dir}/after/*").where("_more IS NULL").drop("_more")
        )
