"""Folders of the shared storage, for the few things that Spark's readers and writers don't do."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


class Folder:
    """A folder under any path that Spark can read, on a local disk or in an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._folder = self._to_path(path)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, younger_than: float = float("inf")) -> list[str]:
        """Names of what it holds, sorted; none if it doesn't exist. Ages are in seconds."""
        if not self._files.exists(self._folder):
            return []
        oldest = (time.time() - younger_than) * 1000
        return sorted(f.getPath().getName() for f in self._files.listStatus(self._folder) if f.getModificationTime() >= oldest)

    def mark(self, name: str) -> None:
        """Creates an empty file, in one step; fails if it exists."""
        self._files.create(self._to_path(self._folder, name), False).close()

    def unmark(self, name: str) -> None:
        self._files.delete(self._to_path(self._folder, name), False)

    def remove(self) -> None:
        """Removes the folder. Only for folders that the caller made itself in this run."""
        self._files.delete(self._folder, True)
