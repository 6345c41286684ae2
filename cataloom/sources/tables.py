"""Merge-on-read Parquet tables that support appends, upserts and deletes without a full rewrite.

A table is a :class:`~cataloom.sources.versions.VersionedFolder` holding a snapshot followed by
deltas. A delta stores the ``rows`` it adds and the ``keys`` whose earlier rows it supersedes
(tombstones). Write cost is proportional to the size of the change, and a read is a scan plus one
anti join against the tombstones.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cataloom.plans.bloom import split_by_bloom_filter
from cataloom.plans.reshape import create_literal_table, union_all
from cataloom.sources import filesystem, retention
from cataloom.sources.schemas import TableSchema
from cataloom.sources.versions import Version, VersionedFolder

_SNAPSHOT_KINDS = ("full", "compact")
_SUPERSEDING_KINDS = ("upsert", "delete")
_DAY_PARTITION_COLUMN = "day"
_FILE_VERSION_EXPR = (
    r"CAST(regexp_extract(_metadata.file_path, r'.*/v([0-9]+)\.', 1) AS bigint) AS {}"
)

# Every _COMPACTION_INTERVAL deltas, compact if they have reached this fraction of the snapshot size
# or the maximum count. This keeps reads fast without rewriting a large table for a few rows.
_COMPACTION_INTERVAL = 20
_COMPACTION_RATIO = 0.25
_MAX_CHANGES = 1_000


class Table:
    """A table at ``<base_dir>/<schema name>``. Upserts and deletes require a non-null ``key``.

    Every write is atomic and may carry a ``label``. A delta is skipped if its label matches that of
    the latest labelled write, which makes retrying a step or micro-batch idempotent.

    Snapshots are partitioned by ``partition_by``. If ``day`` names a date column, every write is
    partitioned by day; that column must be part of the key, if there is one. ``sort_by`` sorts rows
    within each file, so filters on those columns can skip most Parquet pages. ``compression``
    overrides the session's codec for the row files.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: TableSchema,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        day: str | None = None,
        sort_by: Sequence[str] = (),
        compression: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.partition_by = list(partition_by)
        self.day = day
        self.sort_by = list(sort_by)
        self.compression = compression
        self.versions = VersionedFolder(spark, f"{base_dir}/{schema.name}")

    def version(self) -> int:
        """Return the latest version number, or 0 if the table has never been written."""
        latest = self.versions.latest()
        return latest.number if latest else 0

    def last_label(self) -> str | None:
        """Return the label of the latest labelled write, if any."""
        return next(
            (version.label for version in self.versions.finished() if version.label),
            None,
        )

    def read(
        self, keys: DataFrame | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the returned DataFrame.

        ``keys`` restricts the result to matching rows. The filter is applied before deltas are
        merged, so a small lookup never shuffles the table. ``days`` restricts the read to those
        partitions; files in other partitions are not listed.
        """

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if keys is None:
                return df
            return split_by_bloom_filter(df, keys, self.key)[1].join(
                keys, self.key, "left_semi"
            )

        live_versions = self._live()
        superseding_versions = [
            version for version in live_versions if version.kind in _SUPERSEDING_KINDS
        ]
        if not self._paths(superseding_versions, "keys", days):
            return filter_by_keys(self._rows(live_versions, days)).select(
                *self.schema.columns
            )
        # No tombstone applies to rows written in or after the latest superseding version.
        split_index = live_versions.index(superseding_versions[0]) + 1
        recent_df = filter_by_keys(self._rows(live_versions[:split_index], days))
        older_df = filter_by_keys(
            self._rows(
                live_versions[split_index:], days, _FILE_VERSION_EXPR.format("_written")
            )
        )
        tombstones_df = self._keys(superseding_versions, days).selectExpr(
            "*", _FILE_VERSION_EXPR.format("_retired")
        )
        tombstones_df = filter_by_keys(tombstones_df)
        unaffected_df, candidates_df = (
            split_by_bloom_filter(older_df, tombstones_df, self.key)
            if keys is None
            else (None, older_df)
        )
        tombstones_df = tombstones_df.withColumnsRenamed(
            {column: f"_retired_{column}" for column in self.key}
        )
        key_conditions = [
            col(column) == col(f"_retired_{column}") for column in self.key
        ]
        retained_df = candidates_df.join(
            tombstones_df, [*key_conditions, expr("_written < _retired")], "left_anti"
        )
        dfs = [df for df in (unaffected_df, retained_df, recent_df) if df is not None]
        return union_all(df.select(*self.schema.columns) for df in dfs)

    def changed_keys(self, since_version: int) -> DataFrame | None:
        """Return the keys written or deleted after ``since_version``.

        ``None`` means any key may have changed: the table was overwritten, or some of those deltas
        have been cleaned up.
        """
        newer_versions = takewhile(
            lambda version: version.number > since_version, self.versions.finished()
        )
        changes = [version for version in newer_versions if version.kind != "compact"]
        if any(version.kind == "full" for version in changes) or self.versions.has_gap(
            since_version
        ):
            return None
        deletions = [version for version in changes if version.kind == "delete"]
        written_keys = self._rows(changes).select(*self.key)
        return (
            written_keys.unionByName(self._keys(deletions))
            if deletions
            else written_keys
        )

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write("full", df, label)

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._write("append", df, label)

    def upsert(self, df: DataFrame, label: str | None = None) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._write("upsert", df, label)

    def delete(self, keys: DataFrame, label: str | None = None) -> None:
        """Delete the rows matching ``keys``."""
        self._write("delete", keys, label)

    def compact(self) -> None:
        """Merge all deltas into a new snapshot."""
        self._write("compact", self.read(), self.last_label())

    def superseded(self) -> list[str]:
        """Return the directories :meth:`read` no longer needs, for a retention policy to handle."""
        return [version.path for version in self._superseded()]

    def clear_superseded(self) -> retention.Cleanup:
        """Purge replaced and deleted rows from live files, then clean up superseded versions.

        Superseded directories written by this process are deleted, which invalidates previously
        read DataFrames. Those from other runs are only reported. Delete versions contain only keys
        and are retained for :meth:`changed_keys`.
        """
        if any(version.kind in _SUPERSEDING_KINDS for version in self._live()):
            self.compact()
        data_paths = [
            version.path for version in self._superseded() if version.kind != "delete"
        ]
        return retention.free(self.spark, data_paths)

    def held_rows(self) -> int:
        """Count the physical rows in the table's files, including rows not visible to readers."""
        data_dirs = (f"{version.path}/rows" for version in self.versions.started())
        existing_dirs = [
            path for path in data_dirs if filesystem.exists(self.spark, path)
        ]
        reader = self.spark.read.schema(self.schema.ddl)
        return reader.parquet(*existing_dirs, recursiveFileLookup=True).count()

    def _superseded(self) -> list[Version]:
        live_versions = self._live()
        latest_number = live_versions[0].number if live_versions else 0
        return [
            v
            for v in self.versions.started()
            if v.number < latest_number and v not in live_versions
        ]

    def _live(self) -> list[Version]:
        live_versions = []
        for version in self.versions.finished():
            live_versions.append(version)
            if version.kind in _SNAPSHOT_KINDS:
                break
        return live_versions

    def _rows(
        self,
        versions: Sequence[Version],
        days: Collection[date] | None = None,
        *extra_exprs: str,
    ) -> DataFrame:
        # A snapshot may be partitioned, so it must be scanned separately from the deltas.
        scans = [
            self._scan(paths, self.schema.ddl).selectExpr("*", *extra_exprs)
            for kinds in (_SNAPSHOT_KINDS, ("append", "upsert"))
            if (
                paths := self._paths(
                    [v for v in versions if v.kind in kinds], "rows", days
                )
            )
        ]
        if scans:
            return union_all(scans)
        return create_literal_table(
            self.spark, [], f"{self.schema.ddl}, _written bigint"
        )

    def _keys(
        self, versions: Sequence[Version], days: Collection[date] | None = None
    ) -> DataFrame:
        key_schema = ", ".join(
            f"{column} {self.schema.columns[column]}" for column in self.key
        )
        return self._scan(self._paths(versions, "keys", days), key_schema)

    def _paths(
        self, versions: Sequence[Version], subdir: str, days: Collection[date] | None
    ) -> list[str]:
        folders = [f"{version.path}/{subdir}" for version in versions]
        if days is None:
            return folders
        partition_names = {f"{_DAY_PARTITION_COLUMN}={day}" for day in days}
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in partition_names.intersection(
                filesystem.list_child_names(self.spark, folder)
            )
        ]

    def _scan(self, paths: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *paths, recursiveFileLookup=bool(self.day)
        )

    def _save(
        self,
        df: DataFrame,
        path: str,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ) -> None:
        if self.day:
            df = df.withColumn(_DAY_PARTITION_COLUMN, col(self.day))
            partition_by = [_DAY_PARTITION_COLUMN]
        if self.sort_by:
            df = df.sortWithinPartitions(*partition_by, *self.sort_by)
        df.write.partitionBy(*partition_by).parquet(path, compression=codec)

    def _write(self, kind: str, df: DataFrame, label: str | None) -> None:
        if label and kind not in _SNAPSHOT_KINDS and label == self.last_label():
            return
        with self.versions.new_version(kind, label) as version_dir:
            retention.create_owned_folder(self.spark, version_dir)
            if kind != "delete":
                partition_columns = self.partition_by if kind in _SNAPSHOT_KINDS else []
                conformed_df = self.schema.conform(df)
                self._save(
                    conformed_df,
                    f"{version_dir}/rows",
                    partition_columns,
                    self.compression,
                )
            if kind == "upsert":
                df = self._scan([f"{version_dir}/rows"], self.schema.ddl)
            if kind in _SUPERSEDING_KINDS:
                # Store keys separately from rows so the planner sees their much smaller size.
                self._save(df.select(*self.key), f"{version_dir}/keys")
        if kind not in _SNAPSHOT_KINDS and self._compaction_due():
            self.compact()

    def _compaction_due(self) -> bool:
        *deltas, base_version = self._live()
        if not deltas or len(deltas) % _COMPACTION_INTERVAL:
            return False
        if len(deltas) >= _MAX_CHANGES:
            return True
        delta_bytes = sum(
            filesystem.total_bytes(self.spark, version.path) for version in deltas
        )
        return delta_bytes >= _COMPACTION_RATIO * filesystem.total_bytes(
            self.spark, base_version.path
        )
