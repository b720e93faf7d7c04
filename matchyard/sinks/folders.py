"""Directory operations on any Hadoop file system, including publishing via a single rename."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matching(pattern)]

    def last_name(self, pattern: str) -> str | None:
        statuses = self._matching(pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def read_json(self, name: str) -> Any:
        stream = self._files.open((self / name)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        stream = self._files.create((self / name)._path, False)
        try:
            stream.write(bytearray(json.dumps(value).encode()))
        finally:
            stream.close()

    def move_to(self, target: Folder) -> None:
        """Rename this directory to `target`, which must not exist yet."""
        # Hadoop nests the source in an existing target instead of failing, so check before and after.
        if (
            target.exists()
            or not self._files.rename(self._path, target._path)
            or (target / self._path.getName()).exists()
        ):
            raise FileExistsError(
                f"cannot publish {target.path}: another writer may have done so"
            )

    def new_child(self, prefix: str) -> Folder:
        return self / f"{prefix}-{uuid.uuid4().hex}"

    @contextmanager
    def draft(self) -> Iterator[Folder]:
        """Yield a staging subdirectory that Spark readers ignore, deleted on exit unless moved."""
        staging_dir = self.new_child("_draft")
        try:
            yield staging_dir
        finally:
            staging_dir._files.delete(staging_dir._path, True)

    def temporary(self, prefix: str) -> Folder:
        """Create a temporary subdirectory that is deleted when the application exits."""
        folder = self.new_child(prefix)
        folder.make()
        folder._files.deleteOnExit(folder._path)
        return folder

    def _matching(self, pattern: str) -> Any:
        return self._files.globStatus((self / pattern)._path) or []
