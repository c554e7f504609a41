"""Utilities for small files and directories on any Hadoop file system configured on the cluster."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# The default Parquet codec (Snappy) only compresses repeated sequences, so random IDs don't shrink.
COMPRESSION = "zstd"

# Directories created by this process. Deletion is restricted to these and their contents.
_OWN_FOLDERS: set[str] = set()


@dataclass(frozen=True)
class Location:
    """A path or URI for file system and metadata operations. Table data goes through Spark."""

    spark: SparkSession
    path: str

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def own_child(self, prefix: str = "") -> Location:
        """Reserve a unique child path that this process may write to and later delete."""
        return (self / f"{prefix}{uuid4().hex}").claim()

    def claim(self) -> Location:
        """Register this path as owned by this process. The path must not exist yet."""
        if self.exists():
            raise FileExistsError(self.path)
        _OWN_FOLDERS.add(self.uri())
        return self

    def is_own(self) -> bool:
        """Return whether this process owns this path or its parent directory."""
        uri = self.uri()
        return not _OWN_FOLDERS.isdisjoint((uri, uri.rpartition("/")[0]))

    def remove(self) -> None:
        if not self.is_own():
            raise PermissionError(f"{self.path} was not made by this run")
        self._system.delete(self._handle, True)
        _OWN_FOLDERS.discard(self.uri())

    def hidden_twin(self, suffix: str) -> Location:
        """Return a unique sibling path, prefixed with ``_`` so that Spark readers ignore it."""
        parent, _, name = self.uri().rpartition("/")
        return Location(self.spark, f"{parent}/_{name}.{uuid4().hex}.{suffix}")

    @cached_property
    def _handle(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> Any:
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._handle).getLength()

    def find(self, pattern: str) -> list[Location]:
        """Return the paths under this directory that match a glob pattern."""
        return [
            Location(self.spark, entry.getPath().toString())
            for entry in self._matches(pattern)
        ]

    def count(self, pattern: str) -> int:
        """Count the entries matching a glob pattern, or return 0 if the directory is missing."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        return sorted(entry.getPath().getName() for entry in self._matches(pattern))

    def _matches(self, pattern: str) -> Any:
        return self._system.globStatus((self / pattern)._handle) or []

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._handle):
            raise OSError(f"cannot create {self.path}")

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def read_json(self) -> Any:
        stream = self._system.open(self._handle)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically write a JSON file to this directory. Fails if the file already exists."""
        temp_file = self / f"{uuid4().hex}.draft"
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)
