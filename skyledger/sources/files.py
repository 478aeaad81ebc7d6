"""Small-file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop ``FileSystem`` for ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern))
        return [status.getPath().toString() for status in statuses or ()]

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write bytes to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a unique temporary directory under the root and delete it when the context exits."""
        temp_dir = self._path(f"{self._root}/temporary-{uuid.uuid4().hex}")
        self._system.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._system.delete(temp_dir, True)
