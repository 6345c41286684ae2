"""Read the files in a large download folder (XML by default) as delivery records.

A folder holds one file per path, so ``delivery_id`` is always 0. Missing directories, empty files
and files deleted mid-run do not fail the job; a load reports them as missing or empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import from_arrow_type

from cataloom.codes import XML_DIRECTORIES
from cataloom.plans.reshape import create_literal_table
from cataloom.plans.sizing import input_bytes
from cataloom.sources import filesystem
from cataloom.sources.catalog import BATCH_BYTES
from cataloom.sources.schemas import DELIVERIES

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_READ_OPTIONS = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
_XML_SUFFIX = ".xml"

# Allow exactly one directory and a file name. Paths are built from supplier-provided ids, so this
# guards against path traversal.
_SAFE_PATH_PATTERN = r"\A[A-Z_]+/[^/\\\x00]+\z"
_MAX_FILENAME_BYTES = 255

# Spark assumes an open cost of megabytes per file, and would launch a task per few dozen files.
_BYTES_PER_TASK = 4 * 1024 * 1024

# Reading small files from remote storage is latency-bound, so each task reads several concurrently.
_READS_PER_TASK = 16
_FILES_PER_TASK = 20_000


def read_download_folder(
    spark: SparkSession,
    root: str,
    directories: Iterable[str] = XML_DIRECTORIES.values(),
    suffix: str = _XML_SUFFIX,
) -> DataFrame:
    """Read all files matching ``<root>/<directory>/*<suffix>``, for storage only Spark can access.

    Spark lists the files in a single process, which scales to a few million; :func:`fetch_files`
    has no such limit.
    """
    existing_names = set(filesystem.list_child_names(spark, root))
    paths = [
        filesystem.escape_glob(f"{root}/{name}")
        for name in directories
        if name in existing_names
    ]
    if not paths:
        return create_literal_table(spark, [], DELIVERIES.ddl)
    file_glob = f"*{filesystem.escape_glob(suffix)}"
    files_df = spark.read.load(
        paths, "binaryFile", pathGlobFilter=file_glob, **_READ_OPTIONS
    )
    num_partitions = max(
        _get_min_partitions(spark), input_bytes(files_df) // _BYTES_PER_TASK
    )
    return _to_deliveries(files_df.coalesce(num_partitions), root)


def stream_download_folder(
    spark: SparkSession, root: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the folder's XML files. Spark reads each path once, so later updates are missed."""
    directory_glob = (
        f"{filesystem.escape_glob(root)}/{{{','.join(XML_DIRECTORIES.values())}}}"
    )
    reader = spark.readStream.options(**_READ_OPTIONS, maxBytesPerTrigger=batch_bytes)
    files_df = reader.load(
        directory_glob, "binaryFile", _FILE_SCHEMA, pathGlobFilter=f"*{_XML_SUFFIX}"
    )
    return _to_deliveries(files_df, root)


def fetch_files(
    manifest: DataFrame,
    root: str,
    suffix: str = _XML_SUFFIX,
    files_per_task: int = _FILES_PER_TASK,
) -> DataFrame:
    """Fetch the files in ``manifest`` whose ``path`` ends with ``suffix``.

    Executors open the paths in their own partitions, so no process lists or holds them all and the
    folder can be any size. File contents are read only if the query uses ``file_bytes``. ``root``
    must be accessible to PyArrow.
    """
    spark = manifest.sparkSession
    # PyArrow uses the s3 scheme instead of Hadoop's s3a and s3n.
    uri = re.sub(
        "^s3[an]:", "s3:", filesystem.qualify_path(spark, root).toUri().toASCIIString()
    )

    def map_files(
        func: Callable[[fs.FileSystem, str], object], return_type: pa.DataType
    ) -> Column:
        def process_batch(paths: pa.Array) -> pa.Array:
            arrow_fs, base_dir = fs.FileSystem.from_uri(uri)
            with ThreadPoolExecutor(_READS_PER_TASK) as pool:
                results = pool.map(
                    lambda path: func(arrow_fs, f"{base_dir}/{path}"), paths.to_pylist()
                )
                return pa.array(list(results), return_type)

        return arrow_udf(
            process_batch, from_arrow_type(return_type)
        ).asNondeterministic()("path")

    def get_mtime_if_nonempty(arrow_fs: fs.FileSystem, path: str) -> datetime | None:
        file_info = arrow_fs.get_file_info(path)
        return file_info.mtime if file_info.is_file and file_info.size else None

    def read_bytes(arrow_fs: fs.FileSystem, path: str) -> bytes:
        try:
            with arrow_fs.open_input_file(path) as file:
                return file.read()
        except FileNotFoundError:
            return b""

    has_valid_length = expr(
        f"octet_length(substring_index(path, '/', -1)) <= {_MAX_FILENAME_BYTES}"
    )
    is_valid_path = col("path").rlike(_SAFE_PATH_PATTERN) & col("path").endswith(suffix)
    paths_df = manifest.select("path").where(is_valid_path & has_valid_length)
    # Repartition explicitly: the path rows are so small that Spark would use very few tasks.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, paths_df.count() // files_per_task
    )
    return (
        paths_df.repartition(num_partitions, "path")
        .selectExpr("0L AS delivery_id", "path")
        .withColumn(
            "modified_at", map_files(get_mtime_if_nonempty, pa.timestamp("us", "UTC"))
        )
        .where("modified_at IS NOT NULL")
        .withColumn("file_bytes", map_files(read_bytes, pa.binary()))
    )


def _get_min_partitions(spark: SparkSession) -> int:
    return 4 * spark.sparkContext.defaultParallelism


def _to_deliveries(files_df: DataFrame, root: str) -> DataFrame:
    prefix = (
        filesystem.qualify_path(files_df.sparkSession, root).toString().rstrip("/")
        + "/"
    )
    return files_df.selectExpr(
        "0L AS delivery_id",
        f"substring(path, {len(prefix) + 1}) AS path",
        "modificationTime AS modified_at",
        "content AS file_bytes",
    )
