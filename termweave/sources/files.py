"""Hadoop file system operations that DataFrame readers and writers do not provide."""

import uuid
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_FILE_SAMPLE_SIZE = 8

# Paths generated or written by this process. Only these are ever deleted.
_created_folders: set[str] = set()


class FileSystemClient:
    """Client for the Hadoop file system that contains ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path: Any = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` exists and is a folder."""
        return self._system.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path(path)).getLen()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the entries in a folder, or an empty list if it does not exist."""
        if not self.is_folder(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def read_text(self, path: str) -> str:
        """Read a small file as text."""
        return self.read_bytes(path).decode()

    def read_bytes(self, path: str) -> bytes:
        """Read a small file as bytes."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> str:
        """Write a small new file and return its fully qualified URI."""
        stream = self._system.create(self._path(path), False)
        _created_folders.add(path)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.address(path)

    def address(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, including the scheme and host."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path. Unlike ``address``, it is not percent-encoded."""
        return self._system.makeQualified(self._path(path)).toString()

    def publish_text(self, path: str, text: str) -> bool:
        """Write a small text file atomically via a rename. Return False if ``path`` already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.create(temp_path, text.encode())
        target = self._path(path)
        published = not self._system.exists(target) and self._system.rename(
            self._path(temp_path), target
        )
        if published:
            _created_folders.add(path)
        self.discard(temp_path)
        return published

    def discard(self, path: str) -> None:
        """Delete ``path`` if this process created it; otherwise do nothing."""
        if path in _created_folders:
            _created_folders.remove(path)
            self._system.delete(self._path(path), True)

    def discard_at_exit(self, folder: str) -> None:
        """Create a folder at a path from ``unique_folder_path`` and mark it for deletion on application exit."""
        if folder in _created_folders:
            self._system.mkdirs(self._path(folder))
            self._system.deleteOnExit(self._path(folder))


def estimate_input_size(df: DataFrame) -> tuple[int, int]:
    """Return a DataFrame's input file count and its total size in bytes, estimated from a sample of the files.

    The files are counted in the JVM because ``DataFrame.inputFiles`` makes one Py4J call per file.
    """
    uris = df._jdf.inputFiles()
    n_files = len(uris)
    sampled_uris = [
        uris[i] for i in range(0, n_files, n_files // _FILE_SAMPLE_SIZE + 1)
    ]
    sizes = [
        FileSystemClient(df.sparkSession, uri).size(unquote(uri))
        for uri in sampled_uris
    ]
    return n_files, sum(sizes) * n_files // max(len(sizes), 1)


def unique_folder_path(prefix: str) -> str:
    """Generate a unique folder path by appending a random suffix to ``prefix``."""
    path = prefix + uuid.uuid4().hex
    _created_folders.add(path)
    return path
