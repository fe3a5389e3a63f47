"""Utilities for small files on any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark import RDD
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path, which may be a glob pattern, matches anything."""
        return bool(self._system.globStatus(self._handle))

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self._system.exists(self._handle):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def read(self) -> bytes:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/_{name}.{uuid4().hex}")
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._handle, self._handle):
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime."
            )

    def make_folder(self) -> "Location":
        """Create this directory if it is missing and return its fully qualified location."""
        self._system.mkdirs(self._handle)
        return self.qualified()

    def qualified(self) -> "Location":
        """Return this location with an explicit scheme and host, so any node can resolve it."""
        return Location(self.spark, self._system.makeQualified(self._handle).toString())

    def _new_subfolder(self, prefix: str) -> "Location":
        return (self / f"{prefix}-{uuid4().hex}").make_folder()

    def subfolder_until_exit(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        folder = self._new_subfolder(prefix)
        self._system.deleteOnExit(folder._handle)
        return folder

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator["Location"]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        folder = self._new_subfolder(prefix)
        try:
            yield folder
        finally:
            self._system.delete(folder._handle, True)


class Checkpoint:
    """A mapped RDD that is checkpointed to its own directory by the first job that computes it.

    Spark keeps the directory at least until the JVM garbage-collects the RDD, and by default
    never deletes it.
    """

    def __init__(self, spark: SparkSession, rdd: RDD, map_fn: Callable):
        self._spark, self.rows = spark, rdd.map(map_fn)
        self.rows.checkpoint()

    def discard(self) -> None:
        """Delete this checkpoint's directory. Nothing may be recomputed from it afterwards."""
        if path := self.rows.getCheckpointFile():
            folder = Location(self._spark, path)
            folder._system.delete(folder._handle, True)
