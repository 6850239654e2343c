"""Start streaming queries and write each micro-batch to its output and state tables."""

from __future__ import annotations

import logging
import math
import threading
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewheel.folders import FileSystem
from tidewheel.operators.rows import split_by
from tidewheel.session import MAX_BROADCAST_BYTES, SHUFFLE_PARTITIONS, is_local
from tidewheel.sinks.growing import AppendOnlyTable
from tidewheel.sinks.outputs import Output, conform_to_schema, get_schema_ddl
from tidewheel.sinks.publisher import Publisher, PendingWrite
from tidewheel.sinks.versioned import VersionedTable

log = logging.getLogger(__name__)

# Subdirectories of a job's output for Spark's checkpoint and for out-of-order input.
CHECKPOINT = "_checkpoint"
OUT_OF_ORDER = "out_of_turn"

# Applied unless set on the session: keep state on disk with changelog checkpointing, and allow a
# small micro-batch to be cached, and therefore written, in few partitions.
_DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
# In update mode, no-data batches produce no output, and tracking the row count of a large state
# store would double its reads.
_UPDATE_MODE_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# By default Spark drops late rows using a watermark that is one micro-batch older than the one that
# closes windows. With a single stateful operator it can use the newer one for both.
_APPEND_MODE_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}
_query_start_lock = threading.Lock()


class MicroBatch:
    """A micro-batch's input rows, prior state and pending writes.

    Writes are buffered and published together when the handler returns. Each is identified by the
    batch id, and state is always read as of the previous batch, so retries are idempotent: a batch
    that reruns after a restart computes the same rows and publishes only the missing writes.
    """

    def __init__(self, rows: DataFrame, batch_id: int, publisher: Publisher) -> None:
        self.rows = rows
        self.id = batch_id
        self.spark = rows.sparkSession
        self._publisher = publisher
        self._writes: list[PendingWrite] = []
        self._tables: list[VersionedTable | AppendOnlyTable] = []
        self._cached: list[DataFrame] = []

    def cached(self, df: DataFrame) -> DataFrame:
        """Persist ``df`` until the end of the batch so that several writes can reuse it."""
        self._cached.append(df.persist())
        return df

    def state(
        self, table: VersionedTable, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read ``table`` as of the end of the previous batch.

        If ``keys_df`` is given and the table is large, only the keys in ``keys_df`` are returned.
        """
        version = self.spark, self._publisher.root, self.id
        if keys_df is None or table.size(*version) <= MAX_BROADCAST_BYTES.get(
            self.spark
        ):
            return table.read(*version)
        return self.cached(table.read(*version, keys_of=keys_df))

    def append(self, table: Output, rows: DataFrame) -> None:
        """Append ``rows`` to ``table`` as partition ``batch=<id>``."""
        self._writes.append(table.batch(rows, self.id))

    def append_split(
        self,
        rows: DataFrame,
        condition: str,
        matched_table: Output,
        unmatched_table: Output,
    ) -> None:
        """Append the rows that match ``condition`` to one table and all other rows to another."""
        for table, branch in zip(
            (matched_table, unmatched_table), split_by(rows, condition)
        ):
            self.append(table, branch)

    def append_closed(self, table: Output, rows: DataFrame) -> None:
        """Append finalized rows, and write those flagged ``is_open`` to partition ``batch=open``.

        This keeps the table complete whenever the input ends. The next batch overwrites the open
        partition, so it must emit those rows again.
        """
        open_rows, closed_rows = split_by(rows, "is_open")
        self._writes.append(table.batch(open_rows, "open", replaces=True))
        self.append(table, closed_rows)

    def report_out_of_turn(self, name: str, rows: DataFrame) -> None:
        """Log a warning and append out-of-order input to ``out_of_turn/<name>``."""
        log.warning("batch %d has %s that came out of turn", self.id, name)
        self.append(Output(f"{OUT_OF_ORDER}/{name}", get_schema_ddl(rows)), rows)

    def store(self, table: VersionedTable, rows: DataFrame) -> None:
        """Overwrite ``table`` with a full snapshot of ``rows``."""
        self._writes.append(table.snapshot(rows, self.id))
        self._tables.append(table)

    def upsert(self, table: VersionedTable, changes: DataFrame) -> None:
        """Upsert this batch's changed rows into ``table``."""
        self._writes.append(table.upsert(changes, self._publisher.root, self.id))
        self._tables.append(table)

    def extend(
        self, table: AppendOnlyTable, rows: DataFrame, recall: DataFrame
    ) -> DataFrame:
        """Append ``rows`` to ``table`` and return its previous rows for the keys in ``recall``."""
        self._writes.append(table.add(rows, self._publisher.root, self.id))
        self._tables.append(table)
        return table.read(self._publisher.root, self.id, recall)

    def run(self, handler: Callable[[MicroBatch], None]) -> int:
        """Run ``handler`` and publish its writes; return how many were not already published."""
        try:
            handler(self)
            n_written = self._publisher.publish(*self._writes)
        finally:
            for df in reversed(self._cached):
                df.unpersist()
        for table in self._tables:
            for directory in table.superseded(
                self.spark, self._publisher.root, self.id
            ):
                self._publisher.discard(directory)
        return n_written


def for_each_batch(
    stream: DataFrame,
    output: str,
    handler: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of the stateless ``stream`` to ``handler``.

    Args:
        output: the directory for all outputs, the state and the checkpoint. Restarting with the
            same directory resumes the query.
        trigger_interval: the processing-time trigger interval, such as ``"10 seconds"``. If
            omitted, the query processes all available input and stops.
    """
    publisher = Publisher(stream.sparkSession, output)

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        MicroBatch(rows, batch_id, publisher).run(handler)

    return _start(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        output,
        trigger_interval,
        {},
    )


def for_each_change(
    aggregation: DataFrame,
    output: str,
    handler: Callable[[MicroBatch], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but for the updated rows of a streaming aggregation.

    Reading those rows is what updates Spark's state store, so ``handler`` must read them once.
    """
    spark = aggregation.sparkSession
    publisher = Publisher(spark, output)

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        if not MicroBatch(changes, batch_id, publisher).run(handler):
            # The output was written before a restart, but the state store still needs to commit.
            changes.write.format("noop").mode("append").save()

    writer = aggregation.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(
        spark,
        writer,
        output,
        trigger_interval,
        _UPDATE_MODE_CONF | _get_state_partition_conf(spark),
    )


def append_to_file_sink(
    stream: DataFrame,
    output: str,
    table: Output,
    trigger_interval: str | None = None,
    *,
    max_state_partitions: float = math.inf,
) -> StreamingQuery:
    """Start a query that appends ``stream`` to ``table`` through Spark's file sink.

    See :func:`for_each_batch` for ``output`` and ``trigger_interval``. The stream may have one
    stateful operator; set ``max_state_partitions`` if its state stays small at any input size.
    """
    spark = stream.sparkSession
    writer = conform_to_schema(stream, table.schema).writeStream.format("parquet")
    query_conf = _APPEND_MODE_CONF | _get_state_partition_conf(
        spark, max_state_partitions
    )
    return _start(
        spark,
        writer.option("path", f"{output}/{table.name}"),
        output,
        trigger_interval,
        query_conf,
    )


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop ``query`` once its current micro-batch has been committed."""
    initial_progress = query.lastProgress
    while query.isActive and query.status["isTriggerActive"]:
        latest_progress = query.lastProgress
        if latest_progress and (
            not initial_progress
            or latest_progress.timestamp != initial_progress.timestamp
        ):
            break
        time.sleep(0.05)
    query.stop()


def get_last_committed_batch(spark: SparkSession, output: str) -> int:
    """Return the id of the last micro-batch committed by the job in ``output``, or -1 if none."""
    commits = FileSystem(spark, output).names(f"{output}/{CHECKPOINT}/commits/[0-9]*")
    return max(map(int, commits), default=-1)


def _get_state_partition_conf(
    spark: SparkSession, max_partitions: float = math.inf
) -> dict[str, str]:
    """Cap state store partitions, since each commits in every batch and none are ever coalesced."""
    cores = spark.sparkContext.defaultParallelism if is_local(spark) else math.inf
    return {
        SHUFFLE_PARTITIONS: str(
            min(int(spark.conf.get(SHUFFLE_PARTITIONS)), cores, max_partitions)
        )
    }


def _resolve_checkpoint_path(spark: SparkSession, output: str) -> str:
    """Return the checkpoint path, raising if results exist without a checkpoint.

    If the checkpoint were lost, new batches would be mistaken for ones already written.
    """
    checkpoint = f"{output}/{CHECKPOINT}"
    fs = FileSystem(spark, output)
    if not fs.exists(checkpoint) and fs.names(
        f"{output}/*/{{batch=,snapshot-,changes-}}*"
    ):
        raise FileExistsError(
            f"{output} holds earlier results, but no checkpoint to resume from"
        )
    return checkpoint


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None,
    query_conf: Mapping[str, str],
) -> StreamingQuery:
    """Start the query. It copies the session config on start, so the config is restored right away."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = writer.option(
        "checkpointLocation", _resolve_checkpoint_path(spark, output)
    ).trigger(**trigger)
    with _query_start_lock:
        original_conf = {
            key: spark.conf.get(key, None) for key in (*_DEFAULT_CONF, *query_conf)
        }
        defaults = {
            key: value
            for key, value in _DEFAULT_CONF.items()
            if original_conf[key] is None
        }
        try:
            for key, value in {**defaults, **query_conf}.items():
                spark.conf.set(key, value)
            return writer.start()
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
