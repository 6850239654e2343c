"""Column expressions for collecting, slicing and concatenating ordered arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_join, expr, when

SEPARATOR = ", "


def join_array(values: Column | str, separator: str = SEPARATOR) -> Column:
    """Join the non-null elements of an array of any type into a delimited string."""
    array = expr(values) if isinstance(values, str) else values
    return array_join(array.cast("array<string>"), separator)


def last_elements(values: str, count: int) -> Column:
    """Return the last ``count`` elements of an array, or all if it has fewer."""
    return expr(
        f"slice({values}, greatest(size({values}) - {count - 1}, 1), {count:d})"
    )


def collect_ordered_list(value: str, order_by: Sequence[str]) -> Column:
    """Collect the values of a bounded-size group into an array sorted by ``order_by``."""
    fields = ", ".join((*order_by, f"{value} AS _value"))
    return expr(f"sort_array(collect_list(struct({fields})))._value")


def concat_ordered_values(
    value: str, order_by: Sequence[str], separator: str = SEPARATOR
) -> Column:
    """Concatenate a bounded-size group's non-null values in order; return null if it has none."""
    return when(
        expr(f"count({value}) > 0"),
        join_array(collect_ordered_list(value, order_by), separator),
    )
