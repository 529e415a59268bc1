"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        spark_context = spark.sparkContext
        self._path = getattr(spark_context._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark_context._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def make_temporary_folder(self, parent_dir: str) -> tuple[str, Callable[[], None]]:
        """Create a uniquely named directory in ``parent_dir`` and return its path with a cleanup function.

        If the function is never called, the directory is deleted when the application exits.
        """
        temp_dir = f"{parent_dir.rstrip('/')}/siloscope-{uuid.uuid4().hex}"
        path = self._path(temp_dir)
        self._system.mkdirs(path)
        self._system.deleteOnExit(path)

        def cleanup() -> None:
            self._system.delete(path, True)
            self._system.cancelDeleteOnExit(path)

        return temp_dir, cleanup

    def remove_own_folder(self, directory: str) -> None:
        """Recursively delete a directory that the caller created during this run."""
        self._system.delete(self._path(directory), True)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, directory: str, filename: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing file."""
        temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}"
        target_path = f"{directory}/{filename}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(target_path) or not self._system.rename(
            self._path(temp_path), self._path(target_path)
        ):
            raise FileExistsError(target_path)
