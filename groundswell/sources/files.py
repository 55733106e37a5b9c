"""Directory utilities and versioned JSON state on any file system that Spark is configured for."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from fnmatch import fnmatchcase
from typing import Any

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer concurrently modifies the same table or progress markers."""


class Folder:
    """A directory and its contents, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._created: set[str] = set()

    def _entry(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._files.exists(self._entry(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names in the directory or ``subdir``, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._entry(subdir)) if self.has(subdir) else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def is_file(self, name: str) -> bool:
        """Return whether an existing entry is a file."""
        return self._files.getFileStatus(self._entry(name)).isFile()

    def matching(self, patterns: Sequence[str]) -> list[str]:
        """Return the relative paths that match the glob patterns, given one pattern per directory level."""
        matches = [""]
        for pattern in patterns:
            if "*" in pattern:
                children = (
                    (path, name) for path in matches for name in self.names(path)
                )
                matches = [
                    f"{path}{name}/"
                    for path, name in children
                    if fnmatchcase(name, pattern)
                ]
            else:
                matches = [
                    f"{path}{pattern}/" for path in matches if self.has(path + pattern)
                ]
        return [path.removesuffix("/") for path in matches]

    def stamp(self, name: str) -> tuple[int, int]:
        """Return the total size in bytes and the modification time of a file or directory."""
        entry = self._entry(name)
        return (
            self._files.getContentSummary(entry).getLength(),
            self._files.getFileStatus(entry).getModificationTime(),
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise ConcurrentWriteError(
                f"{self.path}/{name} was written by another process."
            )

    def new_subfolder(self, prefix: str) -> str:
        """Reserve and return a unique subdirectory name. Only data under reserved names can be deleted."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._created.add(name)
        return name

    def claim(self, name: str) -> bool:
        """Reserve a subdirectory name before writing so it can be deleted later. Return ``False`` if it exists."""
        if self.has(name):
            return False
        self._created.add(name)
        return True

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory reserved by this instance, or a path inside one."""
        if name.partition("/")[0] not in self._created:
            raise PermissionError(f"{self.path}/{name} was not made in this run.")
        self._files.delete(self._entry(name), True)


class Journal:
    """A small, atomically updated JSON state. Each version is a new numbered file, and the highest is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known: tuple[int, dict[str, Any]] = (0, {})

    @staticmethod
    def _file(version: int) -> str:
        return f"{version:08}.json"

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest ``(version, state)``, or ``(0, {})`` if nothing has been committed.

        Versions are contiguous, so an exponential search finds the latest without listing the full history.
        """
        cached_version, _ = self._known

        def is_missing(offset: int) -> bool:
            return not self._folder.has(self._file(cached_version + offset))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            latest_version = cached_version + bisect_left(
                range(1, upper_bound), True, key=is_missing
            )
            self._known = (
                latest_version,
                json.loads(self._folder.read_text(self._file(latest_version))),
            )
        return self._known

    def record(self, version: int, state: dict[str, Any]) -> None:
        """Commit ``state`` as the next ``version``. Raise :class:`ConcurrentWriteError` if it already exists."""
        self._folder.create_text(self._file(version), json.dumps(state))
        self._known = (version, state)
