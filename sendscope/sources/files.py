"""Utilities for small files and directories on any file system that Spark supports."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# IDs and addresses dominate table size, and zstd compresses them far better than Spark's default.
COMPRESSION = "zstd"


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._to_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def full_path(self) -> str:
        """The fully qualified path, as required by the catalog."""
        return self._system.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._location):
            return []
        return sorted(
            item.getPath().getName() for item in self._system.listStatus(self._location)
        )

    def holds(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._entry(f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.holds(name) or not self._system.rename(temp_path, self._entry(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} already exists")

    def _entry(self, name: str) -> JavaObject:
        return self._to_path(f"{self.path}/{name}")


class ManagedFolder(Folder):
    """A directory created and owned by this application, and therefore safe to delete."""

    def discard(self) -> None:
        self._system.delete(self._location, True)


class TemporaryFolder(ManagedFolder):
    """A temporary directory under `parent`, deleted on `discard()` or application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/sendscope-{uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        super().discard()
