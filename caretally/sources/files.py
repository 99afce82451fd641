"""File utilities for any Hadoop-compatible file system that Spark reads and writes."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, lit, sha2, when


def to_safe_name(value: Column) -> Column:
    """Encode a value as a name that is safe on any file system, keeping null, '', and case or spelling variants distinct."""
    text = value.cast("string")
    return coalesce(
        when(text.rlike(r"\A[a-z0-9-]{1,63}\z"), text), sha2(text, 256), lit("no_value")
    )


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self) -> bool:
        """Return whether this path, interpreted as a glob, matches anything."""
        return bool(self._system.globStatus(self._path))

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: Location) -> bool:
        return self._system.rename(self._path, target._path)

    def new_folder(self, prefix: str = "") -> ManagedFolder:
        """Return a uniquely named subdirectory. It is not created until something is written to it."""
        return ManagedFolder(self._spark, f"{self.path}/{prefix}{uuid.uuid4().hex}")


class ManagedFolder(Location):
    """A directory created and owned by this run. This is the only kind of location that can be deleted."""

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._system.deleteOnExit(self._path)
