"""Versioned output directories with atomic commits.

Overwriting a directory deletes the old output before the new one exists. Instead, each write goes
to a new numbered subdirectory and is committed by creating a marker file. Readers never see a
partial write, and an interrupted job is safe to rerun. Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cataloom.sources import filesystem

FINISHED_MARKER = "_FINISHED"

_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]{8,})\.([a-z]+)(?:\.([\w-]+))?")


@dataclass(frozen=True)
class Version:
    """A version subdirectory, named ``v<number>.<kind>`` or ``v<number>.<kind>.<label>``."""

    number: int
    kind: str
    label: str | None
    path: str


class VersionedFolder:
    """A directory of sequentially numbered output versions."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def finished(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for version in self.started():
            if filesystem.exists(self.spark, f"{version.path}/{FINISHED_MARKER}"):
                yield version

    def latest(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.finished(), None)

    def latest_path(self) -> str:
        """Return the path of the latest committed version, or raise ``FileNotFoundError``."""
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"{self.location} holds no finished output.")
        return version.path

    def has_gap(self, after_version: int) -> bool:
        """Return whether the version numbers above ``after_version`` have a gap from a deletion."""
        numbers = [
            version.number
            for version in self.started()
            if version.number > after_version
        ]
        return len(numbers) < max(numbers, default=after_version) - after_version

    @contextmanager
    def new_version(
        self, kind: str = "full", label: str | None = None
    ) -> Iterator[str]:
        """Yield the path of the next version and commit it if the block succeeds."""
        number = max((version.number for version in self.started()), default=0) + 1
        name = ".".join(filter(None, [f"v{number:08d}", kind, label]))
        if not _VERSION_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        path = f"{self.location}/{name}"
        yield path
        filesystem.create_marker(self.spark, f"{path}/{FINISHED_MARKER}")

    def started(self) -> list[Version]:
        """Return all versions, including uncommitted ones, newest first."""
        versions = [
            Version(int(match[1]), match[2], match[3], f"{self.location}/{name}")
            for name in filesystem.list_child_names(self.spark, self.location)
            if (match := _VERSION_FOLDER_PATTERN.fullmatch(name))
        ]
        return sorted(versions, key=lambda version: version.number, reverse=True)
