"""Lightweight file operations on any file system that Spark is configured to access.

A run is a single process. It deletes only the files it created, even if other files look stale.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

# Retain a superseded path for this many commits, so that in-flight reads can finish and retries can see it.
RETAINED_COMMITS = 10
STAGING_PREFIX = "_draft-"
# Read options for data that is about to be replaced. Skipping a file would cause permanent data loss.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

_published_in_this_run: set[str] = set()


class StoragePath:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._system.getContentSummary(self._path).getLength()

    def modified_at(self) -> float:
        """Return the last modification time in epoch seconds."""
        return self._system.getFileStatus(self._path).getModificationTime() / 1000

    def children(self) -> list[str]:
        """List the entry names, excluding those that Spark treats as hidden."""
        return [name for name in self._names() if name[0] not in "_."]

    def drafts(self) -> list[StoragePath]:
        """List the staging paths, whether still in progress or orphaned by a crashed writer."""
        return [
            self / name for name in self._names() if name.startswith(STAGING_PREFIX)
        ]

    def numbered(self, kind: str) -> list[list[int]]:
        """Parse the numbers from each entry named `<kind>-<number>-...`."""
        name_parts = (name.split("-") for name in self.children())
        return [
            list(map(int, numbers)) for prefix, *numbers in name_parts if prefix == kind
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Write a new file. Fails if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    @contextmanager
    def drafting(self) -> Iterator[StoragePath]:
        """Yield a new hidden staging path in this directory. Anything left unpublished is deleted on exit."""
        staging_path = self / f"{STAGING_PREFIX}{uuid4().hex}"
        try:
            yield staging_path
        finally:
            staging_path.delete()

    def publish_as(self, target: StoragePath) -> None:
        """Atomically rename a fully written staging path to `target`. Fails if the target already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(
                f"could not publish {target}; is a second job writing there?"
            )
        _published_in_this_run.add(str(target))

    def is_own(self) -> bool:
        """Return whether this run published the path."""
        return self._text in _published_in_this_run

    def discard(self) -> bool:
        """Delete the path if this run published it, and return whether it was deleted."""
        if is_owned := self.is_own():
            self.delete()
            self._system.cancelDeleteOnExit(self._path)
            _published_in_this_run.discard(self._text)
        return is_owned

    def discard_on_exit(self) -> None:
        """Like `discard`, but deferred until the application exits. Later runs would never clean up the path."""
        if self.is_own():
            self.delete_on_exit()

    def delete(self) -> None:
        """Delete the path recursively. Only for unique paths the caller just generated; otherwise use `discard`."""
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Delete an existing path when the application exits."""
        self._system.deleteOnExit(self._path)

    def _names(self) -> list[str]:
        return (
            [entry.getPath().getName() for entry in self._system.listStatus(self._path)]
            if self.exists()
            else []
        )


class CommitLog:
    """A directory of versioned JSON entries, each committed atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = StoragePath(spark, path)

    def last_number(self, before: int | None = None) -> int:
        """Return the latest version, optionally below `before`, or -1 if there is none."""
        return max(
            (
                version
                for version in self._numbers()
                if before is None or version < before
            ),
            default=-1,
        )

    def last_entry(self, before: int | None = None) -> dict[str, Any] | None:
        version = self.last_number(before)
        return json.loads(self._file(version).read_text()) if version >= 0 else None

    def add(self, version: int, entry: dict[str, Any]) -> None:
        with self._folder.drafting() as staging_path:
            staging_path.create(json.dumps(entry))
            staging_path.publish_as(self._file(version))
        for expired_version in self._numbers()[: -RETAINED_COMMITS - 1]:
            self._file(expired_version).discard()

    def _numbers(self) -> list[int]:
        return sorted(
            int(name.removesuffix(".json")) for name in self._folder.children()
        )

    def _file(self, version: int) -> StoragePath:
        return self._folder / f"{version:012d}.json"
