"""Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file, but a local file system overwrites it.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on a Hadoop-compatible file system (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._as_path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(self._as_path(path))

    @property
    def location(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._path.toString()

    def exists(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._fs.exists(self._as_path(self._path, name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def entries(self) -> list[str]:
        """List the names of the files and subdirectories, non-recursively."""
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern relative to this directory."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._as_path(self._path, pattern))
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file as text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file as bytes. ``name`` may also be an absolute path."""
        stream = self._fs.open(self._as_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if it already exists."""
        temp_path = self._as_path(self._path, f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists(name) and self._fs.rename(
                temp_path, self._as_path(self._path, name)
            ):
                return True
        self._fs.delete(temp_path, False)
        if not self.exists(name):
            raise OSError(f"cannot create {self.location}/{name}")
        return False

    def move(self, name: str, target: str) -> None:
        """Move an entry to ``target``, which must not exist and may be absolute or relative to this directory."""
        source = self._as_path(self._path, name)
        destination = self._as_path(self._path, target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(source, destination):
            raise OSError(
                f"cannot move {source.toString()} to {destination.toString()}"
            )

    def new_subfolder(self, name: str) -> str:
        """Create a subdirectory, which must not already exist, and return its full path."""
        path = self._as_path(self._path, name)
        if self._fs.exists(path):
            raise FileExistsError(path.toString())
        self._fs.mkdirs(path)
        return path.toString()

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        location = self.new_subfolder(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.deleteOnExit(self._as_path(location))
        return location

    @contextmanager
    def working_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the ``with`` block exits."""
        location = self.new_subfolder(f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield location
        finally:
            self._fs.delete(self._as_path(location), True)
