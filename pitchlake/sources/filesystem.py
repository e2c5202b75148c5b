"""Lightweight file operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through Spark's Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def has(self, name: str = "") -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(name))

    def usage(self, names: Iterable[str]) -> tuple[int, int]:
        """Return the file count and total bytes under the given directories, skipping any that do not exist."""
        summaries = [
            self._fs.getContentSummary(self._path(name))
            for name in names
            if self.has(name)
        ]
        return sum(summary.getFileCount() for summary in summaries), sum(
            summary.getLength() for summary in summaries
        )

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path(name))
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matched_paths = (
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._path(pattern)) or ()
        )
        return ["/".join(path.split("/")[-depth:]) for path in matched_paths]

    def any_name(self, name: str = "") -> str | None:
        """Return one entry name, or ``None`` if the directory is missing or empty. Safe for large directories."""
        if not self.has(name):
            return None
        entries = self._fs.listStatusIterator(self._path(name))
        return entries.next().getPath().getName() if entries.hasNext() else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, so readers never see a partial write."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name}")


def get_task_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the PyArrow file system and path for a ``HadoopDirectory.uri``, for use in tasks, which have no JVM access."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + path.lstrip("/")
    return arrow_fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
