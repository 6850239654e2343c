"""Split a stored log into consecutive deliveries (input batches) to simulate live ingestion."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tidewheel.folders import FileSystem
from tidewheel.functions.time import HOUR, window_start
from tidewheel.session import temporary_folder
from tidewheel.sources.tables import ARRIVAL_US

# Takes a log and a target delivery count based on its size. Returns a column expression that
# assigns a delivery number to each row of that log or a related one.
Schedule = Callable[[DataFrame, int], Column]


def make_range_schedule(order_expr: str) -> Schedule:
    """Return a schedule that splits the integer ``order_expr`` into ranges of similar row count."""

    def schedule(log: DataFrame, count: int) -> Column:
        percentiles = ", ".join(f"{(index + 1) / count}D" for index in range(count))
        upper_bounds = log.selectExpr(
            f"percentile_approx({order_expr}, array({percentiles}), {20 * count})"
        )
        return expr(
            _build_bucket_search_sql(order_expr, (upper_bounds.first()[0] or [])[:-1])
        )

    return schedule


by_arrival = make_range_schedule(ARRIVAL_US)
by_seq = make_range_schedule("seq")


def hourly(log: DataFrame, count: int) -> Column:
    """Assign one delivery per UTC arrival hour, regardless of its size."""
    return window_start(ARRIVAL_US, HOUR)


def write_deliveries(
    log: DataFrame, root: str, file_format: str = "parquet"
) -> dict[int, str]:
    """Write ``log`` in one pass, partitioned by the integer ``delivery``; return paths by id."""
    log.write.save(root, file_format, partitionBy="delivery")
    partition_names = FileSystem(log.sparkSession, root).names(f"{root}/delivery=*")
    return dict(
        sorted(
            (int(name.partition("=")[2]), f"{root}/{name}") for name in partition_names
        )
    )


def iter_hourly_loads(
    log: DataFrame, time_us: str = ARRIVAL_US
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the start time and rows of each UTC hour of the log, oldest first.

    The DataFrames are backed by temporary files and are valid only until the iteration ends.
    """
    spark = log.sparkSession
    with temporary_folder(spark) as root:
        paths_by_hour = write_deliveries(
            log.withColumn("delivery", window_start(time_us, HOUR)), root
        )
        for hour_us, path in paths_by_hour.items():
            yield hour_us, spark.read.schema(log.schema).parquet(path)


def _build_bucket_search_sql(
    order_expr: str, upper_bounds: Sequence[int], offset: int = 0
) -> str:
    """Build binary search SQL that counts the ascending ``upper_bounds`` below ``order_expr``."""
    if not upper_bounds:
        return str(offset)
    mid = len(upper_bounds) // 2
    left_sql = _build_bucket_search_sql(order_expr, upper_bounds[:mid], offset)
    right_sql = _build_bucket_search_sql(
        order_expr, upper_bounds[mid + 1 :], offset + mid + 1
    )
    return f"IF({order_expr} > {upper_bounds[mid]}L, {right_sql}, {left_sql})"
