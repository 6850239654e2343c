"""Write Parquet output to staging directories and commit it by renaming them once complete."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidewheel.folders import FileSystem

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PendingWrite:
    """Rows to be written to the directory ``name`` under a publisher's root.

    If the directory exists, the write is skipped as already committed, unless ``replaces`` is set.
    """

    name: str
    rows: DataFrame
    partition_by: Sequence[str] = ()
    replaces: bool = False


class Publisher:
    """Publishes directories under a root path. Assumes a single writer per root at a time.

    A publisher deletes only directories that it created. Any other directory that it overwrites
    is backed up under ``<root>/_replaced``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._made: set[str] = set()

    def publish(self, *writes: PendingWrite) -> int:
        """Stage the writes concurrently and, if all succeed, commit them in the given order.

        Returns the number of writes committed, excluding skipped ones.
        """
        pending = [write for write in writes if self._is_due(write)]
        with ThreadPoolExecutor() as pool:
            # Each thread inherits a copy of the job group, so stopping a query cancels its write.
            futures = [
                pool.submit(
                    inheritable_thread_target(w.rows.sparkSession)(self._stage), w
                )
                for w in pending
            ]
        staging_dirs = [future.result() for future in futures]
        for write, staging_dir in zip(pending, staging_dirs):
            if write.replaces:
                self._make_room(write.name)
            self._files.move(staging_dir, self._location(write.name))
            self._made.add(write.name)
        log.info("published %s in %s", [write.name for write in pending], self.root)
        return len(pending)

    def add_to_partitions(self, write: PendingWrite, subdir: str) -> None:
        """Add ``subdir`` to each top-level partition that ``write`` has rows for."""
        staging_dir = self._stage(write)
        for partition in self._files.names(f"{staging_dir}/*=*"):
            target_dir = self._location(f"{write.name}/{partition}/{subdir}")
            self._files.move(f"{staging_dir}/{partition}", target_dir)
        self._files.remove(staging_dir)

    def discard(self, name: str) -> None:
        """Delete an obsolete directory, but only if this publisher created it."""
        if name in self._made:
            self._files.remove(self._location(name))
            self._made.remove(name)

    def _location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _is_due(self, write: PendingWrite) -> bool:
        if write.replaces or not self._files.exists(self._location(write.name)):
            return True
        log.warning(
            "skipping %s, which has been written before", self._location(write.name)
        )
        return False

    def _stage(self, write: PendingWrite) -> str:
        staging_dir = self._location(f"_staging/{uuid.uuid4().hex}")
        write.rows.write.parquet(
            staging_dir, partitionBy=list(write.partition_by) or None
        )
        return staging_dir

    def _make_room(self, name: str) -> None:
        self.discard(name)
        if self._files.exists(self._location(name)):
            backup_dir = self._location(f"_replaced/{name}/{uuid.uuid4().hex}")
            self._files.move(self._location(name), backup_dir)
            log.info("kept the earlier %s as %s", name, backup_dir)
