"""Delete obsolete directories and report those that must be retained.

The library only deletes directories created by the current process. On-disk state alone never
proves ownership: a marker file could have been copied, and a wrong argument must never cause data
loss. Directories from earlier runs are reported with their sizes for a retention policy to handle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cataloom.sources import filesystem
from cataloom.sources.versions import FINISHED_MARKER

_WRITER_MARKER = "_WRITER-"

# Maps each directory created by this process to the name of its unique ownership marker file.
_owned_folders: dict[str, str] = {}


@dataclass(frozen=True)
class Cleanup:
    """Obsolete directories deleted (``freed``) or retained (``left``), with sizes in bytes."""

    freed: dict[str, int]
    left: dict[str, int]

    def __or__(self, other: Cleanup) -> Cleanup:
        return Cleanup(self.freed | other.freed, self.left | other.left)

    def __str__(self) -> str:
        summary = (
            f"Freed {sum(self.freed.values())} bytes."
            if self.freed
            else "Nothing was freed."
        )
        if not self.left:
            return summary
        return (
            f"{summary} {sum(self.left.values())} bytes that earlier runs wrote are still on disk. "
            "No reader needs the folders listed as left; remove them to free that space."
        )


def create_owned_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory that this process owns and may later delete. Fail if it already exists."""
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    owner_marker = f"{_WRITER_MARKER}{uuid.uuid4().hex}"
    filesystem.create_marker(spark, f"{folder}/{owner_marker}")
    _owned_folders[_get_qualified_uri(spark, folder)] = owner_marker


def free(spark: SparkSession, folders: Iterable[str]) -> Cleanup:
    """Delete the ``folders`` owned by this process and report those written by other runs.

    Directories that were not written by this library are neither deleted nor reported.
    """
    result = Cleanup({}, {})
    for folder in folders:
        names = filesystem.list_child_names(spark, folder)
        owner_marker = _owned_folders.get(_get_qualified_uri(spark, folder))
        if owner_marker in names:
            result.freed[folder] = filesystem.total_bytes(spark, folder)
            # Delete the commit marker first and the ownership marker last, so that after an
            # interruption readers ignore the partial data and a retry still recognizes it.
            deletion_order = sorted(
                names, key=lambda name: (name != FINISHED_MARKER, name == owner_marker)
            )
            for location in [*(f"{folder}/{name}" for name in deletion_order), folder]:
                fs, path = filesystem.resolve(spark, location)
                fs.delete(path, True)
            del _owned_folders[_get_qualified_uri(spark, folder)]
        elif any(name.startswith(_WRITER_MARKER) for name in names):
            result.left[folder] = filesystem.total_bytes(spark, folder)
    return result


def _get_qualified_uri(spark: SparkSession, folder: str) -> str:
    return filesystem.qualify_path(spark, folder).toString()
