"""File and directory operations on any file system that Spark can read from."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of all paths that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(match.getPath().getName() for match in matches)

    def create(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)
