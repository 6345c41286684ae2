"""Product downloads: data sheets, manuals and quick start guides.

Unlike the XML content, these files are large, and their bytes are neither validated nor modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from cataloom.codes import DOWNLOAD_DIRECTORIES, DOWNLOAD_EXTENSION
from cataloom.operators.content import filter_media_types
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage

_DIRECTORY_CASES = " ".join(
    f"WHEN {n} THEN '{name}'" for n, name in DOWNLOAD_DIRECTORIES.items()
)
_MEDIA_TYPE_CASES = " ".join(
    f"WHEN '{name}' THEN {n}" for n, name in DOWNLOAD_DIRECTORIES.items()
)
_DELIVERY_KEY = ["path", "delivery_id"]


def build_download_manifest(
    assets: DataFrame, extension: str = DOWNLOAD_EXTENSION
) -> DataFrame:
    """Return ``contentguid, mediatypeid, url, path`` per download, keeping the minimum URL."""
    path = concat(
        expr(f"CASE mediatypeid {_DIRECTORY_CASES} END"), lit("/"), "contentguid"
    )
    return (
        filter_media_types(assets, DOWNLOAD_DIRECTORIES)
        .where("contentguid IS NOT NULL")
        .groupBy("contentguid", "mediatypeid")
        .agg(F.min("url").alias("url"))
        .withColumn("path", concat(path, lit(extension)))
    )


def download_files(
    manifest: DataFrame, deliveries: DataFrame, extension: str = DOWNLOAD_EXTENSION
) -> DataFrame:
    """Return the latest delivery for each manifest path.

    Adds ``contentguid, mediatypeid, size_bytes, sha256``. If the latest delivery is empty, it is
    dropped with no fallback to an older one. Superseded and unlisted deliveries are identified from
    metadata alone, so no file bytes are shuffled as long as that set is small enough to broadcast.
    """
    media_type = expr(f"CASE substring_index(path, '/', 1) {_MEDIA_TYPE_CASES} END")
    candidates = deliveries.where(
        col("path").endswith(extension) & media_type.isNotNull()
    )
    metadata = stage(candidates.drop("file_bytes"))
    latest_id = expr("max(struct(modified_at, delivery_id)).delivery_id AS delivery_id")
    latest_keys = (
        metadata.groupBy("path").agg(latest_id).join(manifest, "path", "left_semi")
    )
    excluded_keys = stage(
        metadata.join(latest_keys, _DELIVERY_KEY, "left_anti").select(*_DELIVERY_KEY)
    )
    stem = f"left(path, length(path) - {len(extension)})"
    return (
        candidates.join(excluded_keys, _DELIVERY_KEY, "left_anti")
        .where("length(file_bytes) > 0")
        .withColumn("mediatypeid", media_type)
        .selectExpr(
            "*",
            f"substring({stem}, instr(path, '/') + 1) AS contentguid",
            "bigint(length(file_bytes)) AS size_bytes",
            "sha2(file_bytes, 256) AS sha256",
        )
    )


def product_downloads(links: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join downloads to product links on ``contentguid`` to add ``prodid``, then deduplicate."""
    linked = skew_join(links.dropna(), downloads, "contentguid", like=links)
    return linked.select("prodid", *downloads.columns).distinct()
