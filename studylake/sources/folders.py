"""Path utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """Hadoop path wrapper for file system operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the normalized, fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def url(self) -> str:
        """Return the percent-encoded `uri`, matching the format of Spark's file metadata."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toString()
            .replace(":///", ":/", 1)
        )

    def exists(self) -> bool:
        """Return True if a file or directory exists at this path."""
        return self._files.exists(self._path)

    def require(self) -> Folder:
        """Return `self`, or raise `FileNotFoundError` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"The input path does not exist: {self.path}")
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM, since one Py4J call per entry would take seconds for a large directory.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def files(self, skip: str | None = None) -> Iterator[str]:
        """Recursively yield file URIs, including empty and hidden files, except in the direct subdirectory `skip`."""
        for file_status in self._files.listStatus(self._path):
            path = file_status.getPath().toString()
            if not file_status.isDirectory():
                yield path
            elif path.rpartition("/")[2] != skip:
                yield from Folder(self.spark, path).files()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def create(self) -> Folder:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def touch(self) -> None:
        """Create an empty marker file at this path if it does not exist."""
        self._files.createNewFile(self._path)

    def rename(self, target: Folder) -> None:
        """Move the directory with a single rename. Raise `OSError` if `target` exists or the rename fails."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def session_child(self, prefix: str) -> Folder:
        """Create a uniquely named subdirectory that is deleted on application exit."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").create()
        try:
            yield child
        finally:
            self._files.delete(child._path, True)
