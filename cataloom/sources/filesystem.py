"""Path utilities built on the Hadoop FileSystem API, supporting any location Spark can read."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> JavaObject:
    """Return the fully qualified Hadoop ``Path`` for a location, including its scheme."""
    fs, path = resolve(spark, location)
    return fs.makeQualified(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    fs, path = resolve(spark, location)
    return fs.isFile(path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it is missing."""
    fs, path = resolve(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map file names directly under ``folder`` to sizes in bytes; empty if it does not exist."""
    fs, path = resolve(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else []
    return {
        status.getPath().getName(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``, recursively."""
    fs, path = resolve(spark, folder)
    return fs.getContentSummary(path).getLength()


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, path = resolve(spark, location)
    fs.create(path, False).close()


def move(spark: SparkSession, location: str, target: str) -> None:
    """Move a file within the same file system. ``target`` must not exist."""
    fs, source_path = resolve(spark, location)
    _, target_path = resolve(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"Cannot move {location} to {target}.")


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so the location is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)
