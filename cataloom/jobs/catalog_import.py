"""Import a supplier's dump of delimited text files into a Parquet catalog."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cataloom.plans.concurrency import map_concurrently
from cataloom.plans.reshape import create_literal_table
from cataloom.sources import filesystem
from cataloom.sources.catalog import Catalog, read_catalog
from cataloom.sources.delimited import MALFORMED_COLUMN, read_delimited
from cataloom.sources.schemas import CATALOG_TABLES, CatalogError
from cataloom.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = "table_name string, record string"


@dataclass(frozen=True)
class ImportResult:
    """The imported catalog and its quarantined malformed records (``table_name, record``)."""

    catalog: Catalog
    quarantine: DataFrame


def import_catalog(
    spark: SparkSession, dump: str, target: str, **options: str | bool
) -> ImportResult:
    """Import the ten tables from ``dump`` as the next version of the catalog at ``target``.

    Files and folders are matched to tables by name, ignoring case and extension. All tables and
    headers are validated before anything is written, and the new version replaces the previous one
    atomically. ``options`` are passed to :func:`~cataloom.sources.delimited.read_delimited`.
    """
    schemas = {schema.name: schema for schema in CATALOG_TABLES.values()}
    paths: dict[str, list[str]] = {}
    for name in sorted(filesystem.list_child_names(spark, dump)):
        paths.setdefault(name.partition(".")[0].lower(), []).append(f"{dump}/{name}")
    if missing_tables := [table for table in schemas if table not in paths]:
        raise CatalogError(
            f"The dump at {dump} has no table {', '.join(missing_tables)}."
        )

    def read_source_table(table: str) -> DataFrame:
        return read_delimited(spark, paths[table], schemas[table], **options)

    source_dfs = dict(zip(schemas, map_concurrently(spark, read_source_table, schemas)))
    with VersionedFolder(spark, target).new_version() as folder:
        results = map_concurrently(
            spark, lambda item: _import_table(*item, folder), source_dfs.items()
        )

    if quarantine_paths := [path for path in results if path]:
        quarantine_df = spark.read.schema(_QUARANTINE_SCHEMA).parquet(*quarantine_paths)
    else:
        quarantine_df = create_literal_table(spark, [], _QUARANTINE_SCHEMA)
    return ImportResult(read_catalog(spark, folder), quarantine_df)


def _import_table(table: str, df: DataFrame, folder: str) -> str | None:
    """Write one table and return its quarantine path, or ``None`` if no records are malformed.

    Malformed records are counted during the write, so a clean table is parsed only once.
    """
    observation = Observation()
    observed_df = df.observe(observation, count(MALFORMED_COLUMN).alias("records"))
    observed_df.where(f"{MALFORMED_COLUMN} IS NULL").drop(
        MALFORMED_COLUMN
    ).write.parquet(f"{folder}/{table}.parquet")
    if not observation.get["records"]:
        return None
    path = f"{folder}/quarantine/{table}"
    malformed_df = df.where(f"{MALFORMED_COLUMN} IS NOT NULL")
    # Keep the parsed columns too: Spark does not detect invalid numbers in pruned columns.
    malformed_df.selectExpr(
        f"'{table}' AS table_name", f"{MALFORMED_COLUMN} AS record", "*"
    ).write.parquet(path)
    log.warning(
        "%d records of %s do not fit its schema: %s",
        observation.get["records"],
        table,
        path,
    )
    return path
