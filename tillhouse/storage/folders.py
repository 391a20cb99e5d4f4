"""Helpers for folders and small JSON metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# Spark keeps this subfolder in the output folder until the write is committed.
_TEMPORARY_FOLDER_NAME = "_temporary"


class Folder:
    """A folder identified by a path or URI. Handles listings and metadata only; data I/O goes through Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of an entry of {self.path}")
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so it resolves consistently across machines and libraries."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """List entry names in sorted order. A missing path has no entries, and a file lists its own name."""
        if not self.exists():
            return []
        return sorted(
            path.rpartition("/")[2]
            for path in self._paths(self._file_system.listStatus(self._hadoop_path))
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern."""
        statuses = self._file_system.globStatus(
            self._java("org.apache.hadoop.fs.Path")(f"{self.path}/{pattern}")
        )
        return [] if statuses is None else self._paths(statuses)

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def is_readable(self) -> bool:
        """Return whether the folder is non-empty and has no Spark write in progress."""
        names = self.names()
        return bool(names) and _TEMPORARY_FOLDER_NAME not in names

    def read_note(self, name: str) -> dict | None:
        """Read a JSON metadata file, or return None if it doesn't exist."""
        path = (self / name)._hadoop_path
        if not self._file_system.exists(path):
            return None
        stream = self._file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_note(self, name: str, content: dict) -> None:
        """Write a JSON metadata file atomically. An existing file is never overwritten."""
        target_path = (self / name)._hadoop_path
        temp_path = self.unused_child("_draft")._hadoop_path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another job has written {name} in {self.path}")

    def unused_child(self, prefix: str) -> Folder:
        """Return a unique child path without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def new_child(self, prefix: str) -> OwnedFolder:
        """Create a uniquely named subfolder. Only folders created this way can be deleted."""
        child = OwnedFolder(self.spark, self.unused_child(prefix).path)
        self._file_system.mkdirs(child._hadoop_path)
        return child

    def child_until_exit(self, prefix: str) -> OwnedFolder:
        """Create a subfolder that is deleted when the application exits."""
        child = self.new_child(prefix)
        self._file_system.deleteOnExit(child._hadoop_path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Folder]:
        """Yield a temporary subfolder that is deleted when the context exits."""
        child = self.new_child(prefix)
        try:
            yield child
        finally:
            child.remove()

    def _paths(self, statuses) -> list[str]:
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Fetch the paths as one string, since a Py4J call per entry is slow with years of daily partitions.
        return [
            path
            for path in self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
            if path
        ]

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A folder created by the current run through ``Folder.new_child``."""

    def remove(self, part: Folder | None = None) -> None:
        """Recursively delete this folder, or only the subpath ``part`` if given."""
        if part and (
            not part.path.startswith(f"{self.path}/")
            or ".." in part.path.removeprefix(self.path).split("/")
        ):
            raise ValueError(f"{part.path} doesn't lie in {self.path}")
        self._file_system.delete((part or self)._hadoop_path, True)


class Journal:
    """State stored as versioned JSON files. Each update atomically adds a version, and the latest is current."""

    _updating = threading.Lock()

    def __init__(self, folder: Folder):
        self._folder = folder

    def state(self) -> dict:
        return self._state_at(self._last_number())

    def update(self, changes: dict) -> None:
        """Merge ``changes`` into the current state. A lock serializes updates within one application."""
        with self._updating:
            version = self._last_number()
            self._folder.write_note(
                f"{version + 1:010d}.json", {**self._state_at(version), **changes}
            )

    def _last_number(self) -> int:
        version_files = [name for name in self._folder.names() if name[0].isdigit()]
        return int(version_files[-1].removesuffix(".json")) if version_files else 0

    def _state_at(self, version: int) -> dict:
        return self._folder.read_note(f"{version:010d}.json") if version else {}
