"""Lightweight file operations on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

# Empty marker file that Spark creates when a write completes.
SUCCESS_MARKER = "_SUCCESS"


@lru_cache(maxsize=4)
def _get_hadoop_path_class_and_conf(spark: SparkSession) -> tuple:
    """Return Hadoop's ``Path`` class and the session's Hadoop configuration. PySpark has no file system API."""
    return (
        spark._jvm.org.apache.hadoop.fs.Path,
        spark._jsparkSession.sessionState().newHadoopConf(),
    )


class Folder:
    """A directory on local disk, HDFS or an object store. Used only for listings, metadata and marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path, hadoop_conf = _get_hadoop_path_class_and_conf(spark)
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _resolve(self, name: str):
        return self._hadoop_path(self / name)

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self.exists() and self._fs.getFileStatus(self._resolve("")).isFile()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(""))
        ]

    def matching(self, pattern: str = "") -> list[str]:
        """Return the names of entries that match a glob. The directory path may also be a glob."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._resolve(pattern)) or []
        ]

    def holding(self, marker: str, subdir_pattern: str) -> list[str]:
        """Return the names of subdirectories that match a glob and contain the file ``marker``."""
        marker_statuses = (
            self._fs.globStatus(self._resolve(f"{subdir_pattern}/{marker}")) or []
        )
        return [
            status.getPath().toString().split("/")[-2] for status in marker_statuses
        ]

    def contains(self, other: Folder) -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other.uri()}/".startswith(f"{self.uri()}/")

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._resolve("")).toString().rstrip("/")

    def mounted_at(self) -> str | None:
        """Return this existing directory's local path after resolving mount points, or None if it is not local."""
        resolved_uri = self._fs.resolvePath(self._resolve("")).toUri()
        return resolved_uri.getPath() if resolved_uri.getScheme() == "file" else None

    def size(self, name: str) -> int:
        return self._fs.getFileStatus(self._resolve(name)).getLen()

    def create(self) -> None:
        self._fs.mkdirs(self._resolve(""))

    def modified_at(self, name: str) -> int | None:
        """Return a file's modification time in epoch milliseconds, or None if it does not exist."""
        if not self.exists(name):
            return None
        return self._fs.getFileStatus(self._resolve(name)).getModificationTime()

    def touch(self, name: str) -> None:
        self._fs.createNewFile(self._resolve(name))

    def write_text(self, name: str, text: str) -> None:
        stream = self._fs.create(self._resolve(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TemporaryFolder(Folder):
    """A uniquely named directory, created on instantiation and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.create()
        self._fs.deleteOnExit(self._resolve(""))

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concatenation, which HDFS does without copying data."""
        return self._fs.hasPathCapability(
            self._resolve(""), "fs.capability.paths.concat"
        )

    def concatenate(self, name: str, parts: list[str]) -> None:
        """Natively concatenate ``parts`` into a new file. Each part must be a non-empty file in the same directory."""
        paths = self.spark.sparkContext._gateway.new_array(
            self._hadoop_path, len(parts)
        )
        for index, part in enumerate(parts):
            paths[index] = self._resolve(part)
        self.touch(name)
        self._fs.concat(self._resolve(name), paths)

    def remove(self) -> None:
        """Delete the directory now instead of at application exit."""
        self._fs.cancelDeleteOnExit(self._resolve(""))
        self._fs.delete(self._resolve(""), True)
