"""File operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support any location that Spark can read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def modified_at(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def children(self, directory: str, prefix: str) -> list[str]:
        """List the paths in ``directory`` whose names start with ``prefix``; empty if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(
            f"{directory}/{name}" for name in names if name.startswith(prefix)
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Atomically create a file in its own new directory. Return False on a write conflict.

        A file rename can overwrite a concurrent writer's file, but a directory rename cannot.
        """
        directory, _, name = path.rpartition("/")
        temp_dir = f"{directory.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._system.create(self._path(f"{temp_dir}/{name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._system.rename(self._path(temp_dir), self._path(directory))
        return self.read_text(path) == text

    def folder_until_exit(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted when the application exits."""
        directory = self._new_folder(parent)
        self._system.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a temporary directory under ``parent`` that is deleted when the context exits."""
        directory = self._new_folder(parent)
        try:
            yield directory
        finally:
            self._system.delete(self._path(directory), True)

    def _new_folder(self, parent: str) -> str:
        directory = f"{parent.rstrip('/')}/inkshelf-{uuid4().hex}"
        self._system.mkdirs(self._path(directory))
        return directory
