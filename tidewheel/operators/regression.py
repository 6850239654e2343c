"""Fit ``y = slope * x`` for all keys in parallel.

Both fits use sums that Spark partially aggregates before the shuffle, so keys can be of any size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidewheel.operators.joins import join_lookup_table
from tidewheel.session import checkpointed

# Offsets at which the robust fit probes a key's search interval: -1 is the lower bound, 0 the
# centre and 1 the upper bound. The first iteration concentrates on the least-squares slope.
_PROBES_PER_SIDE = 8
_INITIAL_PROBE_OFFSETS = sorted(
    [0.0, *(sign * 4.0**-i for sign in (-1, 1) for i in range(_PROBES_PER_SIDE))]
)
_REFINEMENT_PROBE_OFFSETS = [
    i / _PROBES_PER_SIDE for i in range(-_PROBES_PER_SIDE, _PROBES_PER_SIDE + 1)
]


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], x: str, y: str, default_slope: float
) -> DataFrame:
    """Return each key's ``slope`` and ``n``, the number of rows with non-null ``x`` and ``y``.

    Falls back to ``default_slope`` if none of those rows has a nonzero ``x``.
    """
    xy_expr = f"double({x}) * ({y})"
    xx_expr = f"IF(({y}) IS NOT NULL, double({x}) * ({x}), NULL)"
    return df.groupBy(*keys).agg(
        expr(f"count({xy_expr}) AS n"),
        expr(
            f"coalesce(try_divide(sum({xy_expr}), sum({xx_expr})), {default_slope}D) AS slope"
        ),
    )


def fit_pseudo_huber(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    default_slope: float,
    *,
    softness: float,
    tolerance: float,
) -> DataFrame:
    """Return each key's ``n``, ``slope`` and ``loss`` using the outlier-robust pseudo-Huber loss.

    The loss is the sum of ``sqrt(softness^2 + residual^2)``: quadratic for small residuals and
    linear for large ones. It is convex, with its minimum between the key's smallest and largest
    ``y / x``. Each pass over the data narrows that interval until convexity guarantees that the
    loss is at most ``1 + tolerance`` times the minimum.

    ``x`` and ``y`` must be finite. Falls back to ``default_slope`` for keys where every ``x`` is 0.
    """
    if softness <= 0 or tolerance <= 0:
        raise ValueError("softness and tolerance must be positive")
    points = checkpointed(
        df.selectExpr(*keys, f"double({x}) AS x", f"double({y}) AS y")
    )
    active_intervals = checkpointed(_init_search_intervals(points, keys, default_slope))

    converged_dfs = []
    while not converged_dfs or not active_intervals.isEmpty():
        offsets = _REFINEMENT_PROBE_OFFSETS if converged_dfs else _INITIAL_PROBE_OFFSETS
        probes = _evaluate_probes(
            join_lookup_table(points, active_intervals, keys, "inner"),
            keys,
            offsets,
            softness,
        )
        narrowed = checkpointed(_narrow_search_intervals(probes, tolerance))
        converged_dfs.append(
            narrowed.where("converged").select(*keys, "n", "best.slope", "best.loss")
        )
        active_intervals = narrowed.where("NOT converged").select(
            *keys, "low", "centre", "high"
        )
    return reduce(DataFrame.unionByName, converged_dfs)


def _init_search_intervals(
    points: DataFrame, keys: Sequence[str], default_slope: float
) -> DataFrame:
    """Return each key's range of ``y / x``, with the least-squares slope as its centre."""
    intervals = points.groupBy(*keys).agg(
        expr("min(try_divide(y, x)) AS low"),
        expr("try_divide(sum(x * y), sum(x * x)) AS centre"),
        expr("max(try_divide(y, x)) AS high"),
    )
    clamped = intervals.withColumn("centre", expr("least(greatest(centre, low), high)"))
    return clamped.fillna(default_slope, ["low", "centre", "high"])


def _evaluate_probes(
    points: DataFrame, keys: Sequence[str], offsets: Sequence[float], softness: float
) -> DataFrame:
    """Compute the total loss and its derivative at each of the ``offsets`` in a key's interval."""
    loss_exprs, probe_exprs = [], []
    for i, offset in enumerate(offsets):
        bound_col = "low" if offset < 0 else "high"
        slope = f"({1 - abs(offset)}D * centre + {abs(offset)}D * {bound_col})"
        loss_exprs.append(f"hypot({softness}D, {slope} * x - y) AS distance_{i}")
        probe_exprs.append(
            f"struct(sum(distance_{i}) AS loss, {slope} AS slope, "
            f"sum(({slope} * x - y) / distance_{i} * x) AS derivative)"
        )
    return (
        points.selectExpr("*", *loss_exprs)
        .groupBy(*keys, "low", "centre", "high")
        .agg(expr("count(*) AS n"), expr(f"array({', '.join(probe_exprs)}) AS probes"))
        .select(*keys, "n", "probes")
    )


def _narrow_search_intervals(probes: DataFrame, tolerance: float) -> DataFrame:
    """Narrow each interval to the two adjacent probes between which the derivative changes sign.

    A convex loss lies above its tangents, so the flatter of the two bounds the optimality gap.
    """
    n_decreasing = "size(filter(probes, probe -> probe.derivative < 0))"
    optimality_gap = (
        "least(abs(below.derivative), abs(above.derivative)) * (high - low)"
    )
    converged = f"{optimality_gap} <= {tolerance}D * (best.loss - {optimality_gap}) OR centre IN (low, high)"
    return (
        probes.selectExpr(
            "*", f"least(greatest({n_decreasing}, 1), size(probes) - 1) AS turn"
        )
        .selectExpr(
            "* EXCEPT (probes, turn)",
            "probes[turn - 1] AS below",
            "probes[turn] AS above",
        )
        .selectExpr(
            "*",
            "below.slope AS low",
            "above.slope AS high",
            "least(below, above) AS best",
        )
        .selectExpr("*", "low / 2 + high / 2 AS centre")
        .selectExpr("* EXCEPT (below, above)", f"{converged} AS converged")
    )
