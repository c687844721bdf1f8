"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file path, directory path or glob pattern."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Return the sorted paths that match this glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint of the path, size and modification time, for change detection."""
        if not self.exists():
            return ""
        modified_at = self._files.getFileStatus(self._path).getModificationTime()
        return f"{self._path.toString()}:{self.size()}:{modified_at}"

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create a small file, raising `FileExistsError` rather than overwriting."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
