"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._new_path(self.path)
        self._system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, for tools without the session's Hadoop configuration."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    @property
    def name(self) -> str:
        return self._system.makeQualified(self._location).getName()

    @property
    def parent(self) -> Folder:
        return Folder(
            self._spark,
            self._system.makeQualified(self._location).getParent().toString(),
        )

    def child(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the entry names in ascending order, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        target_path = self._entry(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def move_to(self, target: Folder) -> None:
        """Rename the folder. Raise ``OSError`` if ``target`` already exists or the rename fails."""
        self._system.mkdirs(target.parent._location)
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"{self.path} could not be moved to {target.path}")

    def make_temporary(self) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"shelfcast-{uuid.uuid4().hex}"
        temp_path = self._entry(name)
        self._system.mkdirs(temp_path)
        self._system.deleteOnExit(temp_path)
        return self.child(name)

    @contextmanager
    def temporary(self) -> Iterator[Folder]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        temp_folder = self.make_temporary()
        try:
            yield temp_folder
        finally:
            self._system.delete(temp_folder._location, True)

    def _entry(self, name: str):
        return self._new_path(self._location, name)
