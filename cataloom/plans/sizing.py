"""Size checks for choosing between a simple plan and a skew-aware plan.

They use Spark's file size statistics and do not trigger a job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_SETTING = "spark.cataloom.smallInputBytes"
HOT_KEY_SETTING = "spark.cataloom.hotKeyRows"

_DEFAULTS = {SMALL_INPUT_SETTING: 16 * 1024 * 1024, HOT_KEY_SETTING: 200_000}

# Spark's minimum file split size, and the smallest partition worth the overhead of a task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_PARTITION_BYTES = 1024 * 1024

_few_rows: ContextVar[bool] = ContextVar("few_rows", default=False)


@contextmanager
def expecting_few_rows(few: bool = True) -> Iterator[None]:
    """Treat inputs as small within the block, so building a plan triggers no jobs or staging.

    Use this for highly selective filters on large files, where file size overestimates the data.
    """
    token = _few_rows.set(few)
    try:
        yield
    finally:
        _few_rows.reset(token)


def few_rows_expected() -> bool:
    """Return whether :func:`expecting_few_rows` is in effect."""
    return _few_rows.get()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for one of this module's settings, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def input_bytes(rows: DataFrame) -> int:
    """Return the total source size of ``rows``. Sources of unknown size count as very large."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the entire input of ``rows`` fits in one task, making skew irrelevant."""
    if few_rows_expected():
        return True
    return input_bytes(rows) <= get_setting(rows.sparkSession, SMALL_INPUT_SETTING)


def will_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def repartition_for_parallelism(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition an input that would leave cores idle during expensive work, such as parsing.

    A large input already has a split for every core and is not shuffled.
    """
    size_bytes = input_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_PARTITION_BYTES,
    )
    return (
        rows.repartition(num_partitions, unique_key)
        if num_partitions > size_bytes // _MIN_SPLIT_BYTES + 1
        else rows
    )
