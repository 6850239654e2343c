"""Feedback loops: repeatedly apply a step to each row until it meets an exit condition.

Rows are independent, so the loop runs inside a single expression and needs no shuffle. Rows with
the same initial state produce the same result. With ``shared=True`` (batch only), the loop runs
once per distinct state and the results are joined back, which is much cheaper when states repeat.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from tidewheel.operators.joins import join_lookup_table
from tidewheel.session import checkpointed, get_parallelism

_ITERATIONS_PER_LEVEL = 12


@dataclass(frozen=True)
class Loop:
    """A loop definition. Each iteration applies the step and then checks the exit condition.

    Attributes:
        state: columns that the loop reads or updates.
        step: takes the state struct and returns new values for the updated columns.
        until: exit condition on the state. A null result also ends the loop.
    """

    state: Sequence[str]
    step: Callable[[Column], Mapping[str, Column]]
    until: Callable[[Column], Column]

    def start(self) -> Column:
        """Return a row's initial state. The ``_passes`` field is the iteration counter."""
        return expr(f"struct({', '.join(self.state)}, 0L AS _passes)")

    def advance(self, state: Column, dtypes: Mapping[str, str]) -> Column:
        """Return the state after one more iteration."""
        updates = self.step(state)
        fields = [
            (
                updates[name].cast(dtypes[name]) if name in updates else state[name]
            ).alias(name)
            for name in self.state
        ]
        return struct(*fields, (state["_passes"] + 1).alias("_passes"))

    def goes_on(self, state: Column, max_iterations: int) -> Column:
        """Return whether a row in this state should run another iteration."""
        n_iterations = state["_passes"]
        return (n_iterations == 0) | (
            ~self.until(state) & (n_iterations < max_iterations)
        )

    def columns(self, state: Column) -> dict[str, Column]:
        """Return the state columns and ``finished``, which is true if the row exited the loop."""
        finished = coalesce(self.until(state), lit(True))
        return {**{name: state[name] for name in self.state}, "finished": finished}


def iterate(
    df: DataFrame, loop: Loop, max_iterations: int, *, shared: bool = False
) -> DataFrame:
    """Run the loop up to ``max_iterations`` times on each row of a batch or streaming DataFrame.

    Updates the state columns and sets ``finished`` (false for rows stopped by the limit) and
    ``passes`` (the iteration count, added to any existing ``passes`` column).
    """
    dtypes = dict(df.dtypes)
    final_state = _repeat_while(
        loop.start(),
        lambda state: loop.advance(state, dtypes),
        lambda state: loop.goes_on(state, max_iterations),
        max_iterations,
    )
    n_iterations = expr(
        "passes + _outcome._passes" if "passes" in dtypes else "_outcome._passes"
    )
    output_cols = {"passes": n_iterations, **loop.columns(col("_outcome"))}
    return (
        _with_outcome(df, loop, final_state, shared)
        .withColumns(output_cols)
        .drop("_outcome")
    )


def trace_iterations(
    df: DataFrame, loop: Loop, max_iterations: int, *, shared: bool = False
) -> DataFrame:
    """Like :func:`iterate`, but return one row per iteration, numbered by ``pass_no``."""
    dtypes = dict(df.dtypes)
    reversed_trace = _repeat_while(
        array(loop.advance(loop.start(), dtypes)),
        lambda states: array_prepend(states, loop.advance(states[0], dtypes)),
        lambda states: loop.goes_on(states[0], max_iterations),
        max_iterations,
    )
    traces_df = _with_outcome(df, loop, reversed_trace, shared)
    iterations_df = traces_df.withColumn("_pass", explode("_outcome"))
    output_cols = {"pass_no": col("_pass._passes"), **loop.columns(col("_pass"))}
    return iterations_df.withColumns(output_cols).drop("_outcome", "_pass")


def iterate_until_finished(
    df: DataFrame, loop: Loop, *, first_passes: int = _ITERATIONS_PER_LEVEL**3
) -> DataFrame:
    """Run the loop on each row of a batch DataFrame until it exits, with no iteration limit.

    Distinct states that are still active after ``first_passes`` iterations are checkpointed and
    resumed with double the limit, so losing an executor costs at most one stage. Does not
    terminate if a row never meets the exit condition.
    """
    fields = ", ".join(loop.state)
    keyed_df = df.selectExpr("*", f"struct({fields}) AS _origin")
    active = _get_distinct_states(keyed_df, ["_origin"]).select("_origin", "_origin.*")
    finished_dfs = []
    while not finished_dfs or not active.isEmpty():
        stage = checkpointed(
            iterate(active, loop, first_passes * 2 ** len(finished_dfs))
        )
        finished_dfs.append(stage.where("finished").drop("finished"))
        active = stage.where("NOT finished")
    final_states = reduce(DataFrame.unionByName, finished_dfs)
    return join_lookup_table(
        keyed_df.drop(*loop.state), final_states, ["_origin"]
    ).select(*df.columns, "passes")


def _repeat_while(
    initial_state: Column,
    advance: Callable[[Column], Column],
    condition: Callable[[Column], Column],
    n_iterations: int,
) -> Column:
    """Apply ``advance`` while ``condition`` holds, allowing at least ``n_iterations`` iterations.

    ``aggregate`` cannot exit early. Nesting it lets a finished row skip entire inner loops.
    """
    if n_iterations < 1:
        raise ValueError(f"a loop needs at least one pass, not {n_iterations}")
    n_outer = min(n_iterations, _ITERATIONS_PER_LEVEL)
    n_inner = math.ceil(n_iterations / n_outer)

    def run_iteration(state: Column, _: Column) -> Column:
        next_state = (
            advance(state)
            if n_inner == 1
            else _repeat_while(state, advance, condition, n_inner)
        )
        return when(condition(state), next_state).otherwise(state)

    return aggregate(expr(f"sequence(1, {n_outer})"), initial_state, run_iteration)


def _with_outcome(
    df: DataFrame, loop: Loop, outcome: Column, shared: bool
) -> DataFrame:
    """Add ``_outcome``, an expression over the state columns."""
    if not shared:
        return df.withColumn("_outcome", outcome)
    outcomes = checkpointed(
        _get_distinct_states(df, loop.state).withColumn("_outcome", outcome)
    )
    return join_lookup_table(df, outcomes, loop.state)


def _get_distinct_states(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate states and repartition across all tasks, as they are small but compute-heavy."""
    return (
        df.select(*columns)
        .distinct()
        .repartition(get_parallelism(df.sparkSession), *columns)
    )
