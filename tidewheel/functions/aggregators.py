"""User-defined aggregates, written as Column expressions so that they run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    avg,
    count,
    expr,
    format_string,
    greatest,
    lit,
    pmod,
    struct,
    var_pop,
)


@dataclass(frozen=True)
class Aggregator:
    """A custom aggregation that folds values into an accumulator of any Spark type.

    Attributes:
        start: the initial accumulator, applied once per key.
        add: takes an accumulator and a value, and returns the updated accumulator.
        finish: converts the final accumulator into named result columns.
        merge: merges the accumulators of two adjacent segments, earlier one first. It must be
            associative, but need not be commutative.
        neutral: the identity element for ``merge``. If both are set, the segments of a large key
            are aggregated in parallel; otherwise, sequentially.
        add_all: for mergeable, order-independent aggregations, takes the values and returns
            built-in aggregates that give the same accumulator as adding them to ``neutral``.
            Streaming windows prefer it because it allows partial aggregation before the shuffle.
    """

    start: Column
    add: Callable[[Column, Column], Column]
    finish: Callable[[Column], dict[str, Column]]
    merge: Callable[[Column, Column], Column] | None = None
    neutral: Column | None = None
    add_all: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        if self.add_all and not self.can_merge:
            raise ValueError("add_all needs both merge and neutral")

    @property
    def can_merge(self) -> bool:
        """Whether segments can be aggregated independently and then merged."""
        return self.merge is not None and self.neutral is not None


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def combine_aggregators(*aggregators: Aggregator) -> Aggregator:
    """Combine several aggregators into one, so that the values are collected only once."""
    by_name = {
        f"part{index}": aggregator for index, aggregator in enumerate(aggregators)
    }
    return Aggregator(
        start=_struct(**{name: agg.start for name, agg in by_name.items()}),
        add=lambda acc, value: _struct(
            **{n: agg.add(acc[n], value) for n, agg in by_name.items()}
        ),
        finish=lambda acc: {
            column: result
            for name, agg in by_name.items()
            for column, result in agg.finish(acc[name]).items()
        },
    )


def seeded_sum(seed: int = 10) -> Aggregator:
    """Build a sum aggregator with ``seed`` as its initial value."""
    return Aggregator(
        start=lit(seed).cast("bigint"),
        add=lambda acc, value: acc + value,
        finish=lambda acc: {"seeded_total": acc},
    )


def squaring_checksum(seed: int = 10, modulus: int = 1_000_000_007) -> Aggregator:
    """Build a non-mergeable aggregator for the hash ``h = (h * h + value) mod modulus``."""
    return Aggregator(
        start=lit(seed % modulus).cast("bigint"),
        add=lambda acc, value: pmod(acc * acc + value, lit(modulus)),
        finish=lambda acc: {"digest": format_string("%08x", acc)},
    )


def checksum(
    seed: int = 10, base: int = 31, modulus: int = 1_000_000_007
) -> Aggregator:
    """The order-sensitive hash ``h = (base * h + value) mod modulus``, starting from ``seed``.

    A stretch of values maps any ``h`` to ``scale * h + shift``. The accumulator holds that map,
    so stretches can be merged, and the seed is applied once at the end.
    """
    divisor = lit(modulus)

    def compose(
        acc: Column, n: Column | int, scale: Column | int, shift: Column
    ) -> Column:
        return _struct(
            n=acc["n"] + n,
            scale=pmod(acc["scale"] * scale, divisor),
            shift=pmod(acc["shift"] * scale + shift, divisor),
        )

    def finish(acc: Column) -> dict[str, Column]:
        digest = pmod(acc["scale"] * seed + acc["shift"], divisor)
        return {"n": acc["n"], "digest": format_string("%08x", digest)}

    identity = expr("struct(0L AS n, 1L AS scale, 0L AS shift)")
    return Aggregator(
        start=identity,
        neutral=identity,
        add=lambda acc, value: compose(acc, 1, base, value),
        merge=lambda left, right: compose(
            left, right["n"], right["scale"], right["shift"]
        ),
        finish=finish,
    )


def moments() -> Aggregator:
    """Build an aggregator for count, mean and population variance.

    Uses Welford's algorithm: tracking squared deviations from the mean rather than a sum of
    squares avoids catastrophic cancellation when values are large and close together.
    """

    def add(acc: Column, value: Column) -> Column:
        n = acc["n"] + 1
        delta = value - acc["mean"]
        mean = acc["mean"] + delta / n
        return _struct(n=n, mean=mean, squares=acc["squares"] + delta * (value - mean))

    def merge(left: Column, right: Column) -> Column:
        n = left["n"] + right["n"]
        delta = right["mean"] - left["mean"]
        shift = delta * (right["n"] / greatest(n, lit(1)))
        squares = left["squares"] + right["squares"] + delta * shift * left["n"]
        return _struct(n=n, mean=left["mean"] + shift, squares=squares)

    def add_all(values: Column) -> Column:
        n = count(values)
        return _struct(n=n, mean=avg(values), squares=var_pop(values) * n)

    identity = expr("struct(0L AS n, 0D AS mean, 0D AS squares)")
    return Aggregator(
        start=identity,
        neutral=identity,
        add=add,
        merge=merge,
        add_all=add_all,
        finish=lambda acc: {
            "n": acc["n"],
            "mean": acc["mean"],
            "variance": acc["squares"] / acc["n"],
        },
    )
