"""Lightweight operations on shared folders, using Spark's configured Hadoop file systems."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self.location: str = self._path.toString()

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    def exists(self) -> bool:
        """Return whether a file or folder exists at this location."""
        return self._files.exists(self._path)

    def make(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._child(name))

    def read_file(self, name: str) -> bytes:
        """Read a small file fully into memory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. If concurrent writers use the same name, exactly one succeeds.

        This needs an operation that fails if the target exists: a hard link on a local or mounted disk, or a
        rename elsewhere. HDFS renames give this guarantee; object stores that emulate rename by copying do not.
        """
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            if self.location.startswith("file:"):
                os.link(temp_path.toUri().getPath(), target.toUri().getPath())
            elif self.holds(name) or not self._files.rename(temp_path, target):
                raise FileExistsError(f"{self.location}/{name}")
        finally:
            self._files.delete(temp_path, False)


class TempFolder(Folder):
    """A uniquely named temporary folder owned by this process and deleted when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
