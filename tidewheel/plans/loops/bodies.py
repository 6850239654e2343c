"""Loop definitions that iterate on a pair's counter ``y``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, shiftright, when

from tidewheel.operators.loops import Loop

# Enough iterations to count down any value in the normal range.
MAX_PASSES = 100

# Decrement ``y`` until it is no longer positive.
COUNTDOWN = Loop(
    state=["y"],
    step=lambda pair: {"y": pair["y"] - 1},
    until=lambda pair: pair["y"] <= 0,
)


def _collatz_step(pair: Column) -> dict[str, Column]:
    y = pair["y"]
    next_y = when(y % 2 == 0, shiftright(y, 1)).otherwise(3 * y + 1)
    return {"y": next_y, "peak": greatest(pair["peak"], next_y)}


# Iterate the Collatz sequence of ``y`` until it reaches 1, tracking the maximum value.
COLLATZ = Loop(
    state=["y", "peak"], step=_collatz_step, until=lambda pair: pair["y"] <= 1
)
