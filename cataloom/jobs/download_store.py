"""The download store: holds data sheets, manuals and guides, and tracks missing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloom.codes import DOWNLOAD_DIRECTORIES, DOWNLOAD_EXTENSION
from cataloom.operators.downloads import (
    download_files,
    build_download_manifest,
    product_downloads,
)
from cataloom.plans.staging import stage, staging_scope
from cataloom.sources.download_folder import fetch_files, read_download_folder
from cataloom.sources.retention import Cleanup
from cataloom.sources.schemas import TableSchema
from cataloom.sources.tables import Table

_KEY_COLUMNS = {"contentguid": "string", "mediatypeid": "int"}
_CHECKSUM_COLUMNS = {"size_bytes": "bigint", "sha256": "string"}

DOWNLOAD_FILES = TableSchema(
    "download_files",
    _KEY_COLUMNS
    | _CHECKSUM_COLUMNS
    | {"modified_at": "timestamp", "file_bytes": "binary"},
)
DOWNLOADS = TableSchema(
    "downloads", _KEY_COLUMNS | {"url": "string", "path": "string"} | _CHECKSUM_COLUMNS
)

# A manual can be several megabytes, and a task holds all the files it opens in memory.
_FILES_PER_TASK = 50


class DownloadStore:
    """Manages the download store's two tables under a single folder.

    Attributes:
        files: each download's non-empty file, stored once even if several products link to it.
        downloads: every download in the registry; ``size_bytes`` and ``sha256`` are null if it has
            no file. It is written last, so an interrupted load leaves the previous list intact.
    """

    def __init__(
        self, spark: SparkSession, folder: str, ending: str = DOWNLOAD_EXTENSION
    ):
        self.spark = spark
        self.ending = ending
        self.files = Table(spark, folder, DOWNLOAD_FILES)
        self.downloads = Table(spark, folder, DOWNLOADS)

    def load(self, assets: DataFrame, deliveries: DataFrame) -> None:
        """Overwrite the store with the delivered files referenced by the asset registry."""
        with staging_scope(self.spark):
            manifest = stage(build_download_manifest(assets, self.ending))
            self.files.replace(download_files(manifest, deliveries, self.ending))
            checksums = self.files.read().select(*_KEY_COLUMNS, *_CHECKSUM_COLUMNS)
            self.downloads.replace(manifest.join(checksums, list(_KEY_COLUMNS), "left"))

    def load_folder(
        self, assets: DataFrame, root: str, list_files: bool = False
    ) -> None:
        """Load from a download folder, tolerating missing files and directories.

        Executors open only the required files. Set ``list_files`` if only Spark can access them.
        """
        if list_files:
            directories = DOWNLOAD_DIRECTORIES.values()
            files = read_download_folder(self.spark, root, directories, self.ending)
        else:
            manifest = build_download_manifest(assets, self.ending)
            files = fetch_files(manifest, root, self.ending, _FILES_PER_TASK)
        self.load(assets, files)

    def missing(self) -> DataFrame:
        """Return ``contentguid, mediatypeid, url, path`` for each missing or empty download."""
        return self.downloads.read().where("sha256 IS NULL").drop(*_CHECKSUM_COLUMNS)

    def of_products(self, links: DataFrame) -> DataFrame:
        """Return ``prodid, contentguid, mediatypeid, url, size_bytes, sha256`` per product download."""
        return product_downloads(links, self.downloads.read().drop("path"))

    def clear_superseded(self) -> Cleanup:
        """Delete superseded versions written by this process, and report those from other runs."""
        return self.files.clear_superseded() | self.downloads.clear_superseded()
