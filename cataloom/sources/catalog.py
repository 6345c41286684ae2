"""Read and write catalog tables, and read the associated delivery and request logs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cataloom.plans.concurrency import map_concurrently
from cataloom.sources import filesystem
from cataloom.sources.schemas import (
    CATALOG_TABLES,
    NEXT_CATALOG,
    CatalogError,
    TableSchema,
)
from cataloom.sources.versions import VersionedFolder

# Tables with a product id. There is no product table: a product is an id found in any of these.
PRODUCT_TABLES = ("links", "descriptions", "main_lines", "ext_lines")

# Streams process a backlog in micro-batches of about this size, checkpointing after each one.
BATCH_BYTES = 16 * 1024**3


class Catalog:
    """The ten tables of a product catalog, as DataFrames with their declared schemas.

    Tables are lazily loaded and validated on first access, so a job needs only the tables it reads.
    ``open_table`` receives the supplier's table name and may read it from any source.
    """

    assets: DataFrame
    links: DataFrame
    attributes: DataFrame
    attribute_values: DataFrame
    content: DataFrame
    descriptions: DataFrame
    main_lines: DataFrame
    main_terms: DataFrame
    ext_lines: DataFrame
    ext_terms: DataFrame

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        opened_tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self._open_table = open_table
        self._opened = dict(opened_tables or {})

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            schema = CATALOG_TABLES[table]
            self._opened[table] = schema.conform(self._open_table(schema.name))
        return self._opened[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table not in CATALOG_TABLES:
            raise AttributeError(f"A catalog has no table {table!r}.")
        return self[table]

    def require(self, *tables: str) -> Catalog:
        """Open ``tables`` (default: all) concurrently, failing fast on a missing or invalid one."""
        if unopened := sorted(set(tables or CATALOG_TABLES) - set(self._opened)):
            map_concurrently(self.spark, self.__getitem__, unopened)
        return self

    def replace(self, **tables: DataFrame) -> Catalog:
        """Return a new catalog with the named tables replaced by the given DataFrames."""
        overrides = {
            name: CATALOG_TABLES[name].conform(df) for name, df in tables.items()
        }
        return Catalog(self.spark, self._open_table, {**self._opened, **overrides})


def read_catalog(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> Catalog:
    """Read a catalog from the files or directories at ``<location>/<table>.<file_format>``.

    If :func:`write_catalog` or an import has written to ``location``, each table is read from the
    latest committed version that contains it.
    """
    snapshot_path, partial_paths = location, []
    for version in VersionedFolder(spark, location).finished():
        if version.kind == "full":
            snapshot_path = version.path
            break
        partial_paths.append(version.path)

    def open_table(name: str) -> DataFrame:
        matching_paths = (
            path
            for path in partial_paths
            if filesystem.exists(spark, f"{path}/{name}.{file_format}")
        )
        return _load_table(
            spark, next(matching_paths, snapshot_path), name, file_format
        )

    return Catalog(spark, open_table)


def read_next_catalog(spark: SparkSession, location: str) -> Catalog:
    """Read the supplier's next dump from two tables stored alongside the current catalog.

    ``next_cds_digcontent_data`` holds the XML content. ``next_catalog`` is the union of the other
    nine tables, with ``table_name`` identifying each row's source table.
    """

    def open_table(name: str) -> DataFrame:
        if name == CATALOG_TABLES["content"].name:
            return _load_table(spark, location, f"next_{name}", "parquet")
        combined_df = _load_table(spark, location, NEXT_CATALOG.name, "parquet")
        NEXT_CATALOG.match_columns(combined_df.columns)
        return combined_df.where(f"table_name = '{name}'")

    return Catalog(spark, open_table)


def read_database(spark: SparkSession, database: str) -> Catalog:
    """Read a catalog from the tables registered with Spark in ``database``."""

    def open_table(name: str) -> DataFrame:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            raise CatalogError(f"Table {name} is missing from database {database}.")
        return spark.table(f"{database}.{name}")

    return Catalog(spark, open_table)


def write_catalog(catalog: Catalog, target: str, *tables: str) -> Catalog:
    """Write ``tables`` (default: all) as a new version of ``target`` and return that catalog."""
    spark = catalog.require(*tables).spark
    with VersionedFolder(spark, target).new_version(
        "partial" if tables else "full"
    ) as version_dir:

        def write_table(table: str) -> tuple[str, DataFrame]:
            path = f"{version_dir}/{CATALOG_TABLES[table].name}.parquet"
            catalog[table].write.parquet(path, compression="zstd")
            return table, spark.read.schema(CATALOG_TABLES[table].ddl).parquet(path)

        written_tables = map_concurrently(spark, write_table, tables or CATALOG_TABLES)
    return read_catalog(spark, target).replace(**dict(written_tables))


def read_table(spark: SparkSession, location: str, schema: TableSchema) -> DataFrame:
    """Read ``<location>/<name>.parquet`` and conform it to its declared schema."""
    return schema.conform(_load_table(spark, location, schema.name, "parquet"))


def stream_table(
    spark: SparkSession,
    location: str,
    schema: TableSchema,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read ``<location>/<name>.parquet`` as a stream of existing and newly arriving files."""
    path = _resolve_table_path(spark, location, schema.name, "parquet")
    try:
        schema.match_columns(spark.read.parquet(path).columns)
    except AnalysisException as error:
        # A new log may not have any files to validate yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    if filesystem.is_file(spark, path):
        # The streaming file source accepts a directory or a glob, but not a single file path.
        path = f"{filesystem.escape_glob(location)}/{{{schema.name}}}.parquet"
    reader = spark.readStream.schema(schema.ddl).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)


def _resolve_table_path(
    spark: SparkSession, location: str, name: str, file_format: str
) -> str:
    path = f"{location}/{name}.{file_format}"
    if not filesystem.exists(spark, path):
        raise CatalogError(f"Table {name} is missing: there is nothing at {path}.")
    return path


def _load_table(
    spark: SparkSession, location: str, name: str, file_format: str
) -> DataFrame:
    # Infer the schema from the files: an explicit schema would fill missing columns with nulls.
    return spark.read.format(file_format).load(
        _resolve_table_path(spark, location, name, file_format)
    )
