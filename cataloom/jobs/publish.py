"""End-to-end pipeline: load the downloaded XML files, build all documents and export them."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from cataloom.codes import XML_TYPES
from cataloom.jobs.content_store import ContentStore
from cataloom.jobs.export import export_documents
from cataloom.operators.content import filter_media_types
from cataloom.operators.documents import product_documents
from cataloom.operators.layout import DEFAULT_OPTIONS, DocumentOptions
from cataloom.plans.staging import staging_scope
from cataloom.sources.catalog import Catalog
from cataloom.sources.schemas import CATALOG_TABLES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Summary of a run. ``resumed`` is true if an earlier run had already loaded the same files."""

    files_loaded: int
    files_rejected: int
    documents_written: int
    resumed: bool
    export_folder: str


def publish_catalog(
    catalog: Catalog,
    deliveries: DataFrame,
    target: str,
    options: DocumentOptions = DEFAULT_OPTIONS,
) -> PublishReport:
    """Load ``deliveries`` into ``<target>/store`` and export all documents to ``<target>/export``.

    The catalog's own content table is not read. Each load is labelled with a fingerprint of its
    inputs, and is skipped if the store's latest version is a full load with the same fingerprint.
    """
    spark = catalog.require(*CATALOG_TABLES.keys() - {"content"}).spark
    store = ContentStore(spark, f"{target}/store")
    export_folder = f"{target}/export"

    fingerprint = _compute_input_fingerprint(catalog.assets, deliveries)
    latest = store.table.versions.latest()
    resumed = latest is not None and (latest.kind, latest.label) == (
        "full",
        fingerprint,
    )
    if resumed:
        files_loaded = store.table.read().count()
        files_rejected = store.quarantine.read().count()
    else:
        files_loaded, files_rejected = store.full_load(
            catalog.assets, deliveries, fingerprint
        )

    with staging_scope(spark):
        documents = product_documents(
            catalog.replace(content=store.table.read()), options=options
        )
        documents_written = export_documents(documents, export_folder)
    report = PublishReport(
        files_loaded, files_rejected, documents_written, resumed, export_folder
    )
    log.info("%s", report)
    return report


def _compute_input_fingerprint(assets: DataFrame, deliveries: DataFrame) -> str:
    """Hash the required asset keys and the delivery metadata, without reading file contents."""
    asset_hashes = filter_media_types(assets, XML_TYPES).select(
        xxhash64("contentguid", "mediatypeid")
    )
    delivery_hashes = deliveries.select(xxhash64("path", "delivery_id", "modified_at"))
    totals = (
        asset_hashes.union(delivery_hashes)
        .toDF("h")
        .selectExpr("count(*)", "sum(CAST(h AS decimal(19)))")
    )
    return (
        "inputs-"
        + hashlib.sha256(repr(tuple(totals.first())).encode()).hexdigest()[:16]
    )
