"""Directory operations through the Hadoop FileSystem API: local, HDFS or an object store."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a valid single path segment, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
        raise ValueError(
            f"{name!r} must be a letter or digit, then letters, digits or any of _.-"
        )
    return name


class Folder:
    """A directory that may not exist yet. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small new file to the directory and return its path."""
        target = self / name
        stream = self._files.create(target._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return target.path

    def read_file(self, name: str) -> bytes:
        """Return the contents of a small file in the directory."""
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def names(self) -> set[str]:
        """Return the entry names Spark would read, excluding markers and uncommitted output."""
        return set(self._each_name())

    def any_name(self) -> str | None:
        """Return one entry from ``names``, or ``None`` if empty. Fast even with many files."""
        return next(self._each_name(), None)

    def _each_name(self) -> Iterator[str]:
        statuses = self._files.listStatus(self._location) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return (name for name in names if not name.startswith(("_", ".")))

    @cached_property
    def _location(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
