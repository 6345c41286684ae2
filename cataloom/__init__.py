"""Cataloom denormalizes a supplier's product catalog into one JSON document per product."""

from cataloom.functions.json_text import register_json_functions
from cataloom.jobs.catalog_import import import_catalog
from cataloom.jobs.content_store import ContentStore
from cataloom.jobs.download_store import DownloadStore
from cataloom.jobs.publish import publish_catalog
from cataloom.jobs.published_documents import PublishedDocuments
from cataloom.jobs.serving_store import ServingStore
from cataloom.operators.documents import (
    product_document,
    product_documents,
    product_sections,
    register_sql,
)
from cataloom.operators.layout import DocumentOptions
from cataloom.session import build_session
from cataloom.sources.catalog import Catalog, read_catalog, read_database
from cataloom.sources.download_folder import read_download_folder
from cataloom.sources.schemas import CatalogError

__all__ = [
    "Catalog",
    "CatalogError",
    "ContentStore",
    "DocumentOptions",
    "DownloadStore",
    "PublishedDocuments",
    "ServingStore",
    "build_session",
    "import_catalog",
    "product_document",
    "product_documents",
    "product_sections",
    "publish_catalog",
    "read_catalog",
    "read_database",
    "read_download_folder",
    "register_json_functions",
    "register_sql",
]
