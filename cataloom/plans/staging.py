"""Materialize intermediate tables in the cluster's shared folder.

A staged table truncates lineage, survives executor loss, and gives the planner accurate size
statistics. The shared folder is set by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, GroupedData, SparkSession

from cataloom.plans.sizing import is_small
from cataloom.sources import filesystem

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staged_in_scope: ContextVar[list[str] | None] = ContextVar(
    "staged_in_scope", default=None
)
_staged_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The setting is required except in local mode, which falls back to a temporary folder that is
    deleted when Python exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="cataloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path, cleaned up by the enclosing :func:`staging_scope`, if any."""
    folder = new_shared_path(spark, "staged")
    if (scope_folders := _staged_in_scope.get()) is not None:
        scope_folders.append(folder)
    return folder


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder and return the staged table.

    Filters on the ``partition_by`` columns then benefit from partition pruning.
    """
    return _write(rows, new_scratch_path(rows.sparkSession), *partition_by)


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate tables it staged."""
    folder = new_scratch_path(spark)
    with staging_scope(spark), short_lived_shuffles(spark):
        return _write(build(), folder)


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame for reuse, unless it is small enough that recomputing it is cheaper."""
    return rows if is_small(rows) else stage(rows)


def stage_bucketed(
    rows: DataFrame,
    key: str,
    num_buckets: int,
    transform_groups: Callable[[GroupedData], DataFrame] | None = None,
) -> DataFrame:
    """Stage ``rows`` bucketed by ``key``, so later aggregations on that key need no shuffle.

    ``transform_groups`` optionally transforms each group before the write. Its output can be of any
    size but must preserve the key.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark)
    table_name = f"staged_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    rows = rows.repartition(num_buckets, key)
    if transform_groups is not None:
        rows = transform_groups(rows.groupBy(key))
    writer = rows.write.bucketBy(num_buckets, key).option(
        "parquet.page.size.row.check.min", 1
    )
    writer.saveAsTable(table_name, format="parquet", path=folder, compression="zstd")
    staged_df = spark.table(table_name).select(*rows.columns)
    # The plan has already resolved the files and bucketing, and the files outlive the catalog entry.
    spark.sql(f"DROP TABLE {table_name}")
    _staged_folders[staged_df] = folder
    return staged_df


def release_staged(*tables: DataFrame) -> None:
    """Delete staged tables that are no longer needed. Unstaged DataFrames are ignored."""
    for table in tables:
        if folder := _staged_folders.pop(table, None):
            _delete_staged_folder(table.sparkSession, folder)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged inside the block on exit.

    Jobs must write their results before the block ends. Tables staged outside any scope back
    DataFrames that are still in use, so they are retained like checkpoints.
    """
    scope_folders: list[str] = []
    token = _staged_in_scope.set(scope_folders)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for folder in scope_folders:
            _delete_staged_folder(spark, folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup immediately after each action in the block.

    This limits the peak local disk usage of a chain of staged steps to that of its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _write(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    _staged_folders[staged_df] = folder
    return staged_df


def _delete_staged_folder(spark: SparkSession, staged_folder: str) -> None:
    fs, path = filesystem.resolve(spark, staged_folder)
    fs.delete(path, True)
