"""Skew-aware joins and aggregations for data with hot keys.

Hot keys are common in catalogs: one manual linked to half of the products, one "Yes" in a tenth
of the specification lines, one product in most requests. Adaptive query execution splits a skewed
partition only when both sides come directly from a shuffle, and measures skew by input size rather
than by fan-out, so this module detects and salts hot keys explicitly.

Detection needs an extra scan of the key columns of ``df``, which is cheap for a stored or staged
table. If ``df`` is expensive to compute, pass its stored source table as ``like``. That table's
non-null keys are sampled instead, and the result is cached for later steps.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from cataloom.plans.bloom import split_by_bloom_filter
from cataloom.plans.reshape import create_literal_table, union_all
from cataloom.plans.sizing import HOT_KEY_SETTING, is_small, get_setting, will_broadcast
from cataloom.plans.staging import stage

# Keys ranked past this limit each hold less than 1/10,000 of the rows and are not treated as hot.
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_TASK = 200

# Hot key results per table, cached for the lifetime of its DataFrame.
_sample_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """The values of ``columns`` whose row count exceeds the per-task threshold.

    ``table`` holds each key's ``_key_hash`` and the number of ``_shards`` it needs. It has at most
    ``MAX_HOT_KEYS`` rows of twelve bytes, so it is safe to broadcast.
    """

    columns: list[str]
    table: DataFrame

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows that have a hot key."""
        return self._join(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not have a hot key."""
        return self._join(df, "left_anti")

    def salt(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its shards."""
        # Hashing the partition id spreads out exact duplicates. Neither the id nor the hash
        # depends on row order, so the salt is deterministic across task retries.
        salt_value = pmod(F.hash(spark_partition_id(), *df.columns), "_shards")
        shard = coalesce(salt_value, lit(0)).alias(salt_column)
        return self._join(df, "left").select(*df.columns, shard)

    def repeat(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Add the matching salt column, replicating each hot key's rows once per shard."""
        shard = expr("explode(sequence(0, coalesce(_shards, 1) - 1))").alias(
            salt_column
        )
        return self._join(df, "left").select(*df.columns, shard)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = xxhash64(*self.columns) == col("_key_hash")
        return df.join(broadcast(self.table), join_condition, how)


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
    share: float = 1.0,
) -> HotKeys | None:
    """Return the keys that exceed ``share`` of the per-task row threshold, or ``None`` if none do.

    Detection uses sampling, which affects work distribution but never results. If ``like`` has
    only some of the key columns, every key with a hot value in those columns counts as hot.
    """
    if is_small(df if like is None else like):
        return None
    if like is None:
        return _sample_hot_keys(df, list(keys), share)
    columns = [key for key in keys if key in like.columns]
    table_cache = _sample_cache.setdefault(like, {})
    if (cache_key := (*columns, share)) not in table_cache:
        table_cache[cache_key] = _sample_hot_keys(
            like.dropna(subset=columns), columns, share
        )
    return table_cache[cache_key]


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows. The latter is ``None`` if no key is hot."""
    hot_keys = find_hot_keys(df, keys, like)
    if hot_keys is None:
        return df, None
    stored_df = df if like is None else stage(df)
    return hot_keys.without(stored_df), hot_keys.only(stored_df)


def colocate(
    df: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys`` so that all aggregations within a key reuse one shuffle.

    If any key is hot, ``df`` is returned unchanged. Each aggregation then runs map-side first and
    shuffles by its own, more granular key.
    """
    return df if find_hot_keys(df, keys, like) else df.repartition(*keys)


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    lookup_like: DataFrame | None = None,
    share: float = 1.0,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. A side within Spark's size
    threshold is broadcast. Otherwise each hot key is salted across several shards, and only that
    key's lookup rows are replicated to each. If the lookup side of an inner join may also be
    skewed, pass the table to sample as ``lookup_like`` to salt that side too. For joins with high
    fan-out, lower ``share``, the shard size as a fraction of the per-task row threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if (is_small(df) and is_small(lookup_df)) or will_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)
    if will_broadcast(df):
        # Spark cannot broadcast the preserved side of an outer join, but a semi join on its keys
        # filters the lookup during the scan, so a small batch never shuffles a whole table.
        pruned_lookup_df = (
            lookup_df if how == "inner" else lookup_df.join(df, join_keys, "left_semi")
        )
        return df.join(pruned_lookup_df, join_keys, how)

    salt_columns = []
    if hot_keys := find_hot_keys(df, join_keys, like, share):
        df = hot_keys.salt(df, "_shard")
        lookup_df = hot_keys.repeat(lookup_df, "_shard")
        salt_columns.append("_shard")
    check_lookup_skew = how == "inner" and lookup_like is not None
    if check_lookup_skew and (
        hot_keys := find_hot_keys(lookup_df, join_keys, lookup_like, share)
    ):
        df = hot_keys.repeat(df, "_lookup_shard")
        lookup_df = hot_keys.salt(lookup_df, "_lookup_shard")
        salt_columns.append("_lookup_shard")
    return df.join(lookup_df, [*join_keys, *salt_columns], how).drop(
        "_shard", "_lookup_shard"
    )


def bloom_filter_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a :func:`skew_join` with a Bloom filter to avoid shuffling rows that cannot match.

    Use this when most rows have no match. It scans the keys of ``lookup_df`` twice, and also scans
    ``df`` twice in a ``left`` or ``left_anti`` join.
    """
    unmatched_df, candidates_df = split_by_bloom_filter(
        df, lookup_df, [on] if isinstance(on, str) else on
    )
    if unmatched_df is None:
        return skew_join(df, lookup_df, on, how, like)
    joined_df = skew_join(
        candidates_df, lookup_df, on, how, df if like is None else like
    )
    return (
        union_all([joined_df, unmatched_df])
        if how in ("left", "left_anti")
        else joined_df
    )


def _sample_hot_keys(df: DataFrame, columns: list[str], share: float) -> HotKeys | None:
    spark = df.sparkSession
    rows_per_task = get_setting(spark, HOT_KEY_SETTING)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    sampled_rows_per_shard = max(2, rows_per_task * share * fraction)
    key_counts = (
        df.select(*columns)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*columns))
        .count()
        .where(col("count") > sampled_rows_per_shard)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not key_counts:
        return None
    shard_counts = [
        (key_hash, math.ceil(count / sampled_rows_per_shard))
        for key_hash, count in key_counts
    ]
    return HotKeys(
        columns,
        create_literal_table(spark, shard_counts, "_key_hash bigint, _shards int"),
    )
