"""Archive logs in a replayable format."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel.folders import FileSystem
from tidewheel.functions.time import HOUR, window_start
from tidewheel.operators.blocks import split_into_blocks
from tidewheel.operators.rows import union_with_label
from tidewheel.operators.running import Sum, with_running_aggregates
from tidewheel.plans.catalog import job, query
from tidewheel.session import new_scratch_dir
from tidewheel.sinks.outputs import Output
from tidewheel.sinks.publisher import Publisher, PendingWrite
from tidewheel.sources.deliveries import iter_hourly_loads
from tidewheel.sources.tables import PARAM_UPDATES, READINGS

ARCHIVE = Output(
    "archive",
    f"{READINGS.schema}, load_us bigint, hour_us bigint",
    partition_by=["hour_us"],
)
JOURNAL = Output(
    "journal", "entry_no bigint, kind string, id bigint, arrival_us bigint, i bigint"
)


def merge_load(load_df: DataFrame, load_us: int, output: str) -> None:
    """Append the readings that arrived in the hour ``load_us`` to their event-hour partitions.

    New rows go to a new subdirectory of each partition, so existing files are never rewritten.
    Duplicates share an arrival time, so the only stored rows to deduplicate against are those
    written by earlier attempts at this load.
    """
    spark = load_df.sparkSession
    new_df = load_df.distinct()
    attempts_glob = f"{output}/{ARCHIVE.name}/hour_us=*/part={load_us}_*"
    if FileSystem(spark, output).names(attempts_glob):
        new_df = new_df.join(
            spark.read.schema("seq bigint").parquet(attempts_glob), "seq", "left_anti"
        )
    output_df = new_df.withColumns(
        {
            "load_us": expr(f"{load_us}L"),
            "hour_us": window_start("unix_micros(event_ts)", HOUR),
        }
    )
    Publisher(spark, output).add_to_partitions(
        PendingWrite(ARCHIVE.name, output_df, ARCHIVE.partition_by),
        f"part={load_us}_{uuid.uuid4().hex}",
    )


@job
def archive_readings(spark: SparkSession, readings: str, output: str) -> DataFrame:
    """Merge readings into an archive partitioned by event hour, one arrival hour at a time.

    Loads are idempotent: each ``seq`` is stored once, so an interrupted load can safely be rerun.
    """
    for load_us, load_df in iter_hourly_loads(READINGS.read(spark, readings)):
        merge_load(load_df, load_us, output)
    return ARCHIVE.read(spark, output)


@query
def event_hour_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, value sum, load count and highest ``seq`` of each archive partition."""
    archive_df = archive_readings(
        spark, READINGS.path(data_dir), new_scratch_dir(spark)
    )
    return archive_df.groupBy("hour_us").agg(
        expr("count(*) AS n"),
        expr("coalesce(sum(v), 0) AS total"),
        expr("count(DISTINCT load_us) AS n_loads"),
        expr("max(seq) AS last_seq"),
    )


def journal(readings: DataFrame, param_updates: DataFrame) -> DataFrame:
    """Merge and deduplicate both logs, numbering messages by arrival time, updates first on ties."""
    arrival_expr = "unix_micros(arrival_ts) AS arrival_us"
    logs = {
        "control": param_updates.selectExpr(
            "0 AS side", "update_id AS id", arrival_expr, "val AS i"
        ),
        "data": readings.selectExpr("1 AS side", "seq AS id", arrival_expr, "v AS i"),
    }
    blocks = split_into_blocks(
        union_with_label("kind", logs), [], ["arrival_us", "side", "id"], distinct=True
    )
    return with_running_aggregates(blocks, entry_no=Sum("1")).result().drop("side")


@job
def write_journal(
    spark: SparkSession, readings: str, param_updates: str, output: str
) -> DataFrame:
    """Merge the data and control logs into one journal that defines the replay order."""
    logs = READINGS.read(spark, readings), PARAM_UPDATES.read(spark, param_updates)
    return JOURNAL.replace(journal(*logs), output)


@query
def merged_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings and parameter updates as one consecutively numbered sequence."""
    input_paths = READINGS.path(data_dir), PARAM_UPDATES.path(data_dir)
    return write_journal(spark, *input_paths, new_scratch_dir(spark))
