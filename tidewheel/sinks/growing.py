"""An append-only table written per micro-batch, with efficient lookups of small key sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tidewheel.folders import FileSystem
from tidewheel.sinks.outputs import conform_to_schema, create_empty_df
from tidewheel.sinks.publisher import PendingWrite

# Number of directories in the same tier that are compacted into one.
FOLDERS_PER_MERGE = 16
N_BUCKETS = 256


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table stored as immutable Parquet directories ``<root>/<name>/upto-<n>``.

    Compaction is tiered: every 16th batch merges the previous 15 into its own directory, every
    256th the previous 255, and so on. Rewrites per row and directories per read therefore grow
    logarithmically with the batch count. Compacted directories are hash-partitioned by ``keys``.
    """

    name: str
    schema: str
    keys: Sequence[str]

    def add(self, rows: DataFrame, root: str, batch_id: int) -> PendingWrite:
        """Return a pending write that appends a batch's rows. No batch may be skipped."""
        batch_dir = f"{self.name}/upto-{batch_id}"
        rows = conform_to_schema(rows, self.schema)
        if (first := _get_first_batch_in_dir(batch_id)) == batch_id:
            return PendingWrite(batch_dir, rows)
        paths_to_compact = [
            self._path(root, last)
            for last in _iter_dir_end_batches(batch_id)
            if last >= first
        ]
        compacted = rows.union(self._scan(rows.sparkSession, paths_to_compact)).select(
            "*", self._bucket()
        )
        return PendingWrite(
            batch_dir, compacted.hint("rebalance", "bucket"), partition_by=["bucket"]
        )

    def read(self, root: str, before: int, keys_of: DataFrame) -> DataFrame:
        """Read earlier batches' rows for the keys in ``keys_of``; may also return other keys."""
        spark = keys_of.sparkSession
        paths = []
        compacted_dirs = []
        for last in _iter_dir_end_batches(before):
            (paths if _get_first_batch_in_dir(last) == last else compacted_dirs).append(
                self._path(root, last)
            )
        if compacted_dirs:
            buckets = keys_of.select(self._bucket()).distinct().collect()
            partitions = {f"bucket={bucket}" for (bucket,) in buckets}
            fs = FileSystem(spark, root)
            paths += [
                f"{path}/{partition}"
                for path in compacted_dirs
                for partition in partitions & {*fs.names(f"{path}/*")}
            ]
        return self._scan(spark, paths)

    def superseded(self, spark: SparkSession, root: str, before: int) -> list[str]:
        """Return the directories that are no longer read from batch ``before`` onwards."""
        return list_superseded_dirs(spark, root, self.name, before)

    def _path(self, root: str, last: int) -> str:
        return f"{root}/{self.name}/upto-{last}"

    def _bucket(self) -> Column:
        return pmod(xxhash64(lit(0), *self.keys), lit(N_BUCKETS)).alias("bucket")

    def _scan(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else create_empty_df(spark, self.schema)


def list_superseded_dirs(
    spark: SparkSession, root: str, table: str, before: int
) -> list[str]:
    """Return the table's directories superseded by compaction prior to batch ``before``."""
    dir_names = FileSystem(spark, root).names(f"{root}/{table}/upto-*")
    unused_batch_ids = {int(name.partition("-")[2]) for name in dir_names} - {
        *_iter_dir_end_batches(before)
    }
    return [
        f"{table}/upto-{last}" for last in sorted(unused_batch_ids) if last < before
    ]


def _get_first_batch_in_dir(last: int) -> int:
    """Return the first batch id covered by the directory that batch ``last`` writes."""
    n_batches = 1
    while (last + 1) % (n_batches * FOLDERS_PER_MERGE) == 0:
        n_batches *= FOLDERS_PER_MERGE
    return last + 1 - n_batches


def _iter_dir_end_batches(batch_id: int) -> Iterator[int]:
    """Yield the last batch id of each directory needed to cover all batches before ``batch_id``."""
    while batch_id > 0:
        yield batch_id - 1
        batch_id = _get_first_batch_in_dir(batch_id - 1)
