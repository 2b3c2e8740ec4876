"""Versioned output directories with atomic commits.

Each run writes Parquet tables to a new timestamped subdirectory, then adds a numbered commit marker to
``_commits``. Readers follow the latest marker, so a rerun replaces the result, an interrupted run leaves
the previous version in place, and nothing is overwritten. Concurrent writers are not supported.

Markers are looked up by number rather than listed, so commit cost does not grow with the history.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from basketlens.sources.files import StoragePath, ManagedFolder
from basketlens.sources.scratch import write_and_read

# Retain a superseded version for this many further commits so that in-flight readers can finish.
GRACE_COMMITS = 10


@dataclass(frozen=True)
class Version:
    """The tables written by one run. ``tag`` identifies the input it applied, such as a delivery or a batch."""

    spark: SparkSession
    folder: str
    number: int
    tag: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        return StoragePath(self.spark, self.path(name)).exists()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, table: DataFrame, *partition_by: str) -> DataFrame:
        """Write a table to this version and read it back."""
        return write_and_read(table, self.path(name), *partition_by)


class VersionedStore:
    """Manages the versions under one output directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._n_known = 0
        self._newest_own: tuple[int, ManagedFolder] | None = None
        # Versions this instance may expire: version number -> (directory, last commit that referenced it).
        self._own: dict[int, tuple[ManagedFolder, int]] = {}

    def is_empty(self) -> bool:
        return self._count() == 0

    def version(self, number: int) -> Version:
        """Return a committed version. Version numbers start at 1."""
        commit = json.loads(self._marker(number).read())
        return Version(
            self.spark, f"{self.root}/{commit['folder']}", number, commit["tag"]
        )

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return [self.version(number) for number in range(1, self._count() + 1)]

    def latest(self) -> Version:
        if not (number := self._count()):
            raise FileNotFoundError(f"Nothing has been committed to {self.root}")
        return self.version(number)

    def has_applied(self, tag: str) -> bool:
        """Return whether a version with this tag was committed. Tag markers left by failed runs do not count."""
        candidates = map(int, StoragePath(self.spark, self._tag_folder(tag)).children())
        return any(
            number <= self._count() and self.version(number).tag == tag
            for number in candidates
        )

    @contextmanager
    def new_version(self, tag: str = "") -> Iterator[Version]:
        """Open a version for writing, and commit it if the context exits without an error."""
        number = self._count() + 1
        folder_name = (
            f"{number:06d}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        folder = ManagedFolder(self.spark, f"{self.root}/{folder_name}")
        yield Version(self.spark, folder.uri, number, tag)

        commit_marker = StoragePath(self.spark, f"{folder.uri}/_commit")
        commit_marker.create(json.dumps({"folder": folder_name, "tag": tag}))
        if (
            tag
            and not (
                tag_marker := StoragePath(
                    self.spark, f"{self._tag_folder(tag)}/{number}"
                )
            ).exists()
        ):
            tag_marker.create()
        if not commit_marker.move_to(self._marker(number)):
            raise RuntimeError(
                f"Another run committed to {self.root} while this one was writing"
            )
        self._newest_own = (number, folder)

    def expire(self, in_use: Iterable[int] = ()) -> None:
        """Delete versions that have been superseded for ``GRACE_COMMITS`` commits. Call after each commit.

        ``in_use`` lists the earlier version numbers that the latest version still references. Only versions
        written by this instance are deleted, never those of an earlier run.
        """
        latest_number, folder = self._newest_own
        self._own[latest_number] = (folder, latest_number)
        self._own |= {
            number: (self._own[number][0], latest_number)
            for number in in_use
            if number in self._own
        }
        for number, (folder, last_referenced) in list(self._own.items()):
            if latest_number - last_referenced > GRACE_COMMITS:
                folder.remove()
                del self._own[number]

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest version."""
        return self.latest().read(name)

    def replace(self, name: str, table: DataFrame, tag: str = "") -> DataFrame:
        """Commit a new version containing a single table, and read that table back."""
        with self.new_version(tag) as version:
            return version.write(name, table)

    def _marker(self, number: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.root}/_commits/{number:06d}")

    def _tag_folder(self, tag: str) -> str:
        return f"{self.root}/_tags/{sha256(tag.encode()).hexdigest()}"

    def _count(self) -> int:
        """Return the number of commits, using exponential search from the last known commit."""
        step = 1
        while self._marker(self._n_known + step).exists():
            self._n_known, step = self._n_known + step, 2 * step
        while step := step // 2:
            if self._marker(self._n_known + step).exists():
                self._n_known += step
        return self._n_known
