"""Versioned tables that support upserts by key, stored as immutable Parquet directories.

Version ``n`` is either ``snapshot-n`` (the full table) or ``changes-n`` (only inserted or updated
rows). The caller assigns version numbers, such as micro-batch ids, and computes each version from
earlier ones, so retries are idempotent: nothing is rewritten or double-counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidewheel.folders import FileSystem
from tidewheel.operators.joins import semi_join
from tidewheel.sinks.outputs import conform_to_schema, create_empty_df
from tidewheel.sinks.publisher import Publisher, PendingWrite

# Maximum directories to merge on read. An upsert that would exceed it compacts into a snapshot.
MAX_FOLDERS = 16


def _version(folder: str) -> int:
    return int(folder.partition("-")[2])


def _split_dirs_at_snapshot(
    spark: SparkSession, table: str, before: int | None
) -> tuple[list[str], list[str]]:
    """Return the directories that precede the latest snapshot, and those from it onwards."""
    dir_names = FileSystem(spark, table).names(f"{table}/{{snapshot,changes}}-*")
    dir_names = sorted(
        (n for n in dir_names if before is None or _version(n) < before), key=_version
    )
    snapshot_index = max(
        (i for i, name in enumerate(dir_names) if name.startswith("snapshot")),
        default=0,
    )
    return dir_names[:snapshot_index], dir_names[snapshot_index:]


def superseded_folders(
    spark: SparkSession, root: str, table: str, before: int
) -> list[str]:
    """Return the table's directories superseded by its latest snapshot prior to ``before``."""
    return [
        f"{table}/{folder}"
        for folder in _split_dirs_at_snapshot(spark, f"{root}/{table}", before)[0]
    ]


@dataclass(frozen=True)
class VersionedTable:
    """The definition of a versioned table stored at ``<root>/<name>``.

    Attributes:
        schema: the schema as a DDL string. Rows are conformed to it on write.
        keys: the primary key columns. If omitted, upserts only append rows.
    """

    name: str
    schema: str
    keys: Sequence[str] | None = None

    def read(
        self,
        spark: SparkSession,
        root: str,
        before: int | None = None,
        keys_of: DataFrame | None = None,
    ) -> DataFrame:
        """Read the latest version of the table, or its state prior to version ``before``.

        Args:
            keys_of: a DataFrame with the key columns, used to filter the scan with a semi join.
        """
        paths = self._live_paths(spark, root, before)
        if not paths:
            return create_empty_df(spark, self.schema)
        versioned_df = spark.read.schema(f"{self.schema}, _version bigint").parquet(
            *paths
        )
        if keys_of is not None:
            versioned_df = semi_join(versioned_df, keys_of, self.keys)
        return (
            self._latest_rows(versioned_df)
            if len(paths) > 1
            else versioned_df.drop("_version")
        )

    def size(self, spark: SparkSession, root: str, before: int | None = None) -> int:
        """Return the number of bytes that :meth:`read` scans."""
        return sum(
            map(FileSystem(spark, root).size, self._live_paths(spark, root, before))
        )

    def snapshot(self, rows: DataFrame, version: int) -> PendingWrite:
        """Return a pending write that stores ``rows`` as a full snapshot of the table."""
        return PendingWrite(
            f"{self.name}/snapshot-{version}", self._stamped(rows, version)
        )

    def upsert(self, changes: DataFrame, root: str, version: int) -> PendingWrite:
        """Return a pending write that upserts ``changes``, which must have one row per key."""
        spark = changes.sparkSession
        versioned_changes = self._stamped(changes, version)
        _, live_dirs = _split_dirs_at_snapshot(spark, f"{root}/{self.name}", version)
        if len(live_dirs) < MAX_FOLDERS:
            return PendingWrite(f"{self.name}/changes-{version}", versioned_changes)
        previous_df = self._stamped(self.read(spark, root, version), version - 1)
        return self.snapshot(
            self._latest_rows(previous_df.unionByName(versioned_changes)), version
        )

    def apply(self, changes: DataFrame, root: str) -> None:
        """Upsert ``changes`` as the next version. The changes must be idempotent."""
        spark = changes.sparkSession
        Publisher(spark, root).publish(
            self.upsert(changes, root, self.newest(spark, root) + 1)
        )

    def replace(self, rows: DataFrame, root: str) -> DataFrame:
        """Publish ``rows`` as the next snapshot and read it back. Active readers are unaffected."""
        spark = rows.sparkSession
        Publisher(spark, root).publish(
            self.snapshot(rows, self.newest(spark, root) + 1)
        )
        return self.read(spark, root)

    def newest(self, spark: SparkSession, root: str) -> int:
        """Return the latest version number, or -1 if there is none."""
        return max(self.versions(spark, root), default=-1)

    def versions(self, spark: SparkSession, root: str) -> list[int]:
        """Return the stored version numbers in ascending order."""
        superseded_dirs, live_dirs = _split_dirs_at_snapshot(
            spark, f"{root}/{self.name}", None
        )
        return [_version(folder) for folder in superseded_dirs + live_dirs]

    def superseded(self, spark: SparkSession, root: str, before: int) -> list[str]:
        """Return the directories not needed to compute version ``before`` or any later version."""
        return superseded_folders(spark, root, self.name, before)

    def _live_paths(
        self, spark: SparkSession, root: str, before: int | None
    ) -> list[str]:
        _, live_dirs = _split_dirs_at_snapshot(spark, f"{root}/{self.name}", before)
        return [f"{root}/{self.name}/{folder}" for folder in live_dirs]

    def _stamped(self, rows: DataFrame, version: int) -> DataFrame:
        return conform_to_schema(rows, self.schema).selectExpr(
            "*", f"{version:d}L AS _version"
        )

    def _latest_rows(self, versioned_df: DataFrame) -> DataFrame:
        if self.keys is None:
            return versioned_df.drop("_version")
        columns = [column for column in versioned_df.columns if column != "_version"]
        latest_values = [
            expr(f"max_by({c}, _version) AS {c}") for c in columns if c not in self.keys
        ]
        return versioned_df.groupBy(*self.keys).agg(*latest_values).select(*columns)
