"""Paths on any Hadoop-compatible file system, used for table and export metadata files."""

import re
import uuid
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from dropsift.errors import MissingInputError


class Location:
    """A file or folder. ``options`` are Hadoop configuration overrides, such as an endpoint, for this location only."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        if not str(path).strip():
            raise ValueError("A path must not be empty")
        self.spark = spark
        self.path = str(path)
        self.options = dict(options or {})

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return self._beside(f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark's readers treat it literally."""
        return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def require(self) -> "Location":
        """Return this location, or raise ``MissingInputError`` if it does not exist."""
        if not self.exists():
            raise MissingInputError(f"{self} does not exist")
        return self

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """The sorted names of a folder's entries; none if the folder does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def data_size(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def new_child(self, prefix: str) -> "Location":
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Create this file atomically by renaming a temporary file. Return False if it already exists.

        Some file systems overwrite the destination on rename, so this is not safe as an inter-process lock.
        """
        temp_file = self._beside(f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        published = not self.exists() and self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        )
        if not published:
            temp_file.remove()
        return published

    def remove(self) -> None:
        """Recursively delete this location. Use only for temporary files and scratch folders created by this run."""
        self._file_system.delete(self._hadoop_path, True)

    def _beside(self, path: str) -> "Location":
        """Return a location for ``path`` that reuses this file system and its options."""
        location = Location(self.spark, path, self.options)
        location._file_system = self._file_system
        return location

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        hadoop_conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        if self.options:
            hadoop_conf = getattr(
                self.spark._jvm, "org.apache.hadoop.conf.Configuration"
            )(hadoop_conf)
            for key, value in self.options.items():
                hadoop_conf.set(key, value)
        return self._hadoop_path.getFileSystem(hadoop_conf)
