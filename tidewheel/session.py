"""Spark session setup, library settings and the cluster's shared working directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tidewheel.folders import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Setting:
    """A positive integer setting read from the session configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# A key with fewer rows than this is not worth splitting across tasks.
MIN_SPLIT_ROWS = Setting("spark.tidewheel.minSplitRows", 20_000)
# Approximate limit on the values a task holds in memory while collecting them into lists.
MAX_COLLECTED_VALUES = Setting("spark.tidewheel.collectedValues", 2_000_000)
# Maximum size of a broadcast lookup table.
MAX_BROADCAST_BYTES = Setting("spark.tidewheel.broadcastBytes", 64 * 1024**2)
# Maximum number of parameter updates to broadcast in an as-of join.
MAX_BROADCAST_UPDATES = Setting("spark.tidewheel.broadcastUpdates", 500_000)
# Total input file size at which a backlog or replay is split into more micro-batches.
BATCH_BYTES = Setting("spark.tidewheel.batchBytes", 256 * 1024**3)
# The same limit for an order-sensitive job's backlog. Set it only if files are written in order.
ORDERED_BATCH_BYTES = Setting("spark.tidewheel.orderedBatchBytes", 2**60)
# Minimum number of micro-batches used to replay a stored log.
MIN_DELIVERIES = Setting("spark.tidewheel.minDeliveries", 2)


def build_session(app_name: str = "tidewheel") -> SparkSession:
    """Return a session for the command line; master and sizing come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the expected number of tasks in a shuffle stage."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(spark: SparkSession, n_values: int) -> int:
    """Return a task count scaled to ``n_values``, to avoid writing many small files."""
    return min(get_parallelism(spark), n_values // MIN_SPLIT_ROWS.get(spark) + 1)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tidewheel-")
    if (
        not current_checkpoint_dir
        or urlparse(shared_dir).path not in current_checkpoint_dir
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tidewheel-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch path under the shared directory and delete it on exit."""
    scratch_dir = new_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()
