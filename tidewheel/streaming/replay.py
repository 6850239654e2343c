"""Replay stored logs through a streaming job, for backfills or testing.

The logs are staged as consecutive deliveries. Each delivery is moved into the job's input
directories in turn, and the job starts, processes it and stops, as it would under a scheduler.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewheel.folders import FileSystem
from tidewheel.session import (
    BATCH_BYTES,
    MIN_DELIVERIES,
    new_scratch_dir,
    temporary_folder,
)
from tidewheel.sources.deliveries import Schedule, write_deliveries
from tidewheel.sources.tables import Table

# Takes the session, one directory per input and the output directory.
StreamJob = Callable[..., StreamingQuery]


def replay(
    spark: SparkSession,
    job: StreamJob,
    data_dir: str,
    tables: Sequence[Table],
    schedule: Schedule,
) -> str:
    """Replay ``tables`` through ``job`` one delivery at a time and return the output directory."""
    logs = [table.load(spark, data_dir) for table in tables]
    n_bytes = sum(
        FileSystem(spark, data_dir).size(table.path(data_dir)) for table in tables
    )
    n_deliveries = max(
        MIN_DELIVERIES.get(spark), math.ceil(n_bytes / BATCH_BYTES.get(spark))
    )
    delivery_expr = schedule(logs[0], n_deliveries)
    return replay_logs(job, [log.withColumn("delivery", delivery_expr) for log in logs])


def replay_logs(
    job: StreamJob, logs: Sequence[DataFrame], file_format: str = "parquet"
) -> str:
    """Replay ``logs``, batched by the integer column ``delivery``; return the output directory."""
    spark = logs[0].sparkSession
    output = new_scratch_dir(spark)
    with temporary_folder(spark) as root:
        fs = FileSystem(spark, root)
        staged_deliveries = {}
        for index, log in enumerate(logs):
            input_dir = f"{root}/input-{index}"
            fs.create(input_dir)
            staged_deliveries[input_dir] = write_deliveries(
                log, f"{root}/waiting-{index}", file_format
            )

        for delivery_id in sorted(set().union(*staged_deliveries.values())):
            for input_dir, deliveries in staged_deliveries.items():
                if delivery_id in deliveries:
                    fs.move(deliveries[delivery_id], f"{input_dir}/{delivery_id}")
            job(spark, *staged_deliveries, output).awaitTermination()
    return output


def run_until_caught_up(
    spark: SparkSession, job: StreamJob, data_dir: str, table: Table
) -> str:
    """Run ``job`` directly on a stored table until caught up and return the output directory."""
    output = new_scratch_dir(spark)
    job(spark, table.path(data_dir), output).awaitTermination()
    return output
