"""Hadoop FileSystem helpers for the small metadata files stored alongside tables."""

from __future__ import annotations

import re
import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop file system, such as HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark readers treat paths as glob patterns."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self._files.exists(self._location(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._location(f"{self.path}/{name}"))

    def make(self) -> None:
        self._files.mkdirs(self._location(self.path))

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified URI, so that any session can resolve it."""
        return Folder(
            self.spark, self._files.makeQualified(self._location(self.path)).toString()
        )

    def names(self, glob: str = "*") -> list[str]:
        """Return the sorted names of the entries matching ``glob``."""
        return [entry.getPath().getName() for entry in self._matches(glob)]

    def find(self, glob: str) -> list[Folder]:
        """Return the files and folders matching ``glob``, which may span several directory levels."""
        return [
            Folder(self.spark, entry.getPath().toString())
            for entry in self._matches(glob)
        ]

    def last_name(self, glob: str) -> str | None:
        """Return the last entry of ``names(glob)``, if any, without fetching the others from the JVM."""
        entries = self._matches(glob)
        return entries[len(entries) - 1].getPath().getName() if len(entries) else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._location(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` instead of overwriting an existing file."""
        temp_path = self._location(f"{self.path}/_draft-{uuid.uuid4().hex}")
        target_path = self._location(f"{self.path}/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(
            self._location(f"{self.path}/{name}"),
            self._location(f"{self.path}/{new_name}"),
        ):
            raise OSError(f"Cannot rename {self.path}/{name} to {new_name}")

    def _matches(self, glob: str):
        return self._files.globStatus(self._location(f"{self.pattern}/{glob}")) or []

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._location(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


class NewFolder(Folder):
    """A folder with a newly generated unique name. Only these folders support deletion."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._location(self.path), True)

    def remove_at_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        self.make()
        self._files.deleteOnExit(self._location(self.path))
