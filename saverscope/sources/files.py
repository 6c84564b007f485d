"""Small-file I/O through the Hadoop FileSystem API, using Spark's Hadoop configuration."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if len(matches) else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising `FileExistsError` if it already exists."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _matches(self, pattern: str):
        return self._files.globStatus(self._child(pattern))

    def _child(self, name: str):
        return self._path_type(self._path, name)
