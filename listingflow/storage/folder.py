"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, parent: str) -> Iterator[str]:
        """Yield a unique temporary folder path and delete the folder on exit."""
        path = f"{parent}/temporary-{uuid.uuid4().hex}"
        folder = cls(spark, path)
        try:
            yield path
        finally:
            folder._files.delete(folder._path, True)

    def address(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with the given name."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def move_to(self, path: str) -> None:
        """Move the folder. Raises ``OSError`` if ``path`` already exists or the rename fails."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Cannot move {self.address()} to {path}.")

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._path, f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target = self._hadoop_path(self._path, name)
        if self.holds(name) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())
