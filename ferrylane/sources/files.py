"""Helpers for directories and small text files on any file system that Spark supports."""

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API to support HDFS and object stores."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        jvm_path = self._hadoop_path(path)
        self._files = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = str(
            jvm_path if jvm_path.isAbsolute() else self._files.makeQualified(jvm_path)
        )
        self._own_subfolders: set[str] = set()

    def portable_uri(self) -> str:
        """Return the fully qualified URI in a form that non-Hadoop libraries accept."""
        uri = self._files.makeQualified(self._hadoop_path(self.path)).toUri().toString()
        return uri.replace("s3a://", "s3://", 1)

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern."""
        statuses = self._files.globStatus(self._entry(pattern)) or ()
        return [status.getPath().getName() for status in statuses]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, if any."""
        sorted_statuses = self._files.globStatus(self._entry(pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        target_path = self._entry(name)
        if self._files.exists(target_path):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.unfinished")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def new_subfolder(self, parent: str) -> str:
        """Return a unique directory path under ``parent`` for the caller to write to."""
        path = f"{self.path}/{parent}/{uuid.uuid4().hex}"
        self._own_subfolders.add(path)
        return path

    def remove_own(self, unused_paths: Iterable[str]) -> None:
        """Delete the given paths, ignoring any not allocated by this instance's `new_subfolder`."""
        for path in self._own_subfolders.intersection(unused_paths):
            self._files.delete(self._hadoop_path(path), True)
            self._own_subfolders.remove(path)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
