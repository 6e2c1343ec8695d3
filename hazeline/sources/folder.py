"""Read and write small files on any file system that Spark supports."""

from __future__ import annotations

import logging
import uuid
from functools import cached_property
from pathlib import Path

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


class Folder:
    """A directory accessed through the Hadoop FileSystem API, which PySpark doesn't wrap."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a file containing ``text``; return False if it already exists.

        If concurrent writers race to create the same file, exactly one succeeds.
        """
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            return self._give_name(temp_path, self._child(name))
        finally:
            self._files.delete(temp_path, False)

    def _give_name(self, temp_path: JavaObject, target_path: JavaObject) -> bool:
        uri = self._files.resolvePath(temp_path).toUri()
        if uri.getScheme() == "file":
            # Unlike HDFS, POSIX lets a rename overwrite. A hard link fails if the target exists.
            local_path = Path(uri.getPath())
            try:
                local_path.with_name(target_path.getName()).hardlink_to(local_path)
                return True
            except FileExistsError:
                return False
            except OSError as error:
                log.warning(
                    "can't link in %s, so a second writer may go unnoticed: %s",
                    self.path,
                    error,
                )
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    @cached_property
    def _hadoop_path(self) -> JavaClass:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self) -> JavaObject:
        return self._hadoop_path(self.path).getFileSystem(
            self._spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
