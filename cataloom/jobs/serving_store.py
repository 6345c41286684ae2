"""A serving store for SQL point lookups of product documents, at a cost independent of catalog size.

Products are hash-partitioned by id into Parquet files, each sorted by id and split into small
pages. A lookup computes the same hash, so Spark prunes all files but one, and that file's page
index narrows the read to one page. A larger catalog gets more files, not larger ones.
"""

from __future__ import annotations

import re
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cataloom.operators.documents import build_empty_document, product_documents
from cataloom.operators.layout import DEFAULT_OPTIONS, DocumentOptions
from cataloom.plans.reshape import create_literal_table
from cataloom.plans.sizing import input_bytes
from cataloom.plans.staging import stage, staging_scope
from cataloom.sources import retention
from cataloom.sources.catalog import Catalog
from cataloom.sources.versions import VersionedFolder

# Target size and row limit of a Parquet page. Each lookup reads one page.
_PAGE_BYTES = 128 * 1024
_MAX_PAGE_ROWS = 500
# Id and document pages must share row boundaries, so only huge documents should hit this limit.
_MAX_RAW_PAGE_BYTES = 16 * 1024 * 1024
# A lookup also reads the page index (about 70 bytes per page); this keeps it smaller than a page.
PAGES_PER_FILE = 640

_DOCUMENTS_SCHEMA = "prodid string, document string, shard int"
_MANIFEST_SCHEMA = "products bigint, shards int, unknown_document string"
_SHARD_EXPR = "int(pmod(xxhash64({id}), {shards}))"


@dataclass(frozen=True)
class Manifest:
    """Metadata a session needs to serve a store, including the fallback document for unknown ids."""

    products: int
    shards: int
    unknown_document: str


class ServingStore:
    """A versioned document store. Each publish creates a version, served only once complete."""

    def __init__(
        self, spark: SparkSession, folder: str, pages_per_file: int = PAGES_PER_FILE
    ):
        self.spark = spark
        self.pages_per_file = pages_per_file
        self.versions = VersionedFolder(spark, f"{folder}/serving")

    def publish(
        self, catalog: Catalog, options: DocumentOptions = DEFAULT_OPTIONS
    ) -> Manifest:
        """Build all product documents and publish them as a new version."""
        with staging_scope(self.spark):
            return self.publish_documents(
                product_documents(catalog, options=options), options
            )

    def publish_documents(
        self, documents: DataFrame, options: DocumentOptions = DEFAULT_OPTIONS
    ) -> Manifest:
        """Publish prebuilt documents as a new version. ``prodid`` must be unique."""
        with staging_scope(self.spark), self.versions.new_version() as folder:
            retention.create_owned_folder(self.spark, folder)
            df = stage(
                documents.select("prodid", "document").where("prodid IS NOT NULL")
            )
            num_products = df.count()
            rows_per_page = min(
                1 + _PAGE_BYTES * num_products // (input_bytes(df) + 1), _MAX_PAGE_ROWS
            )
            num_shards = 1 + num_products // (rows_per_page * self.pages_per_file)
            parquet_options = {
                "parquet.page.row.count.limit": rows_per_page,
                "parquet.page.size": _MAX_RAW_PAGE_BYTES,
                "parquet.page.size.row.check.min": 1,
                "parquet.enable.dictionary": False,
            }
            (
                df.withColumn(
                    "shard", expr(_SHARD_EXPR.format(id="prodid", shards=num_shards))
                )
                .repartitionById(num_shards, "shard")
                .sortWithinPartitions("shard", "prodid")
                .write.options(**parquet_options)
                .parquet(f"{folder}/documents", partitionBy="shard")
            )
            manifest = Manifest(
                num_products, num_shards, build_empty_document(self.spark, options)
            )
            manifest_df = create_literal_table(
                self.spark, [astuple(manifest)], _MANIFEST_SCHEMA
            )
            manifest_df.write.json(f"{folder}/manifest")
        return manifest

    def register_sql(self, prefix: str = "product") -> Manifest:
        """Register temporary SQL functions and a view over the latest complete version.

        ``product_document(id)`` returns the document, ``product_lookup(id)`` returns one row of
        ``prodid, known, document``, and ``product_documents`` is a view of all documents. Ids must
        match exactly. An unknown or null id returns a fallback document of headings and null lists.
        The session stays on this version until the method is called again. To serve several
        stores, give each its own ``prefix``.
        """
        if not re.fullmatch(r"[A-Za-z_]\w*", prefix, re.ASCII):
            raise ValueError(f"The prefix must be a plain SQL name, not {prefix!r}.")
        folder = self.versions.latest_path()
        manifest = Manifest(
            *self.spark.read.json(f"{folder}/manifest", _MANIFEST_SCHEMA).first()
        )
        documents = self.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
            f"{folder}/documents"
        )
        documents.createOrReplaceTempView(f"{prefix}_documents")

        shard_expr = _SHARD_EXPR.format(id="wanted", **asdict(manifest))
        lookup_clause = (
            f"FROM {prefix}_documents WHERE shard = {shard_expr} AND prodid = wanted"
        )
        fallback_expr = f"CAST(X'{manifest.unknown_document.encode().hex()}' AS STRING)"
        self.spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {prefix}_document(wanted STRING) RETURNS STRING
            RETURN coalesce((SELECT max(document) {lookup_clause}), {fallback_expr})"""
        )
        self.spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {prefix}_lookup(wanted STRING)
            RETURNS TABLE (prodid STRING, known BOOLEAN, document STRING)
            RETURN SELECT prodid, max(known), max_by(document, known) FROM (
                SELECT prodid, true AS known, document {lookup_clause}
                UNION ALL SELECT wanted, false, {fallback_expr}
            ) GROUP BY prodid"""
        )
        return manifest

    def replaced(self) -> list[str]:
        """Return the folders of all versions older than the latest complete version."""
        latest = self.versions.latest()
        return [
            v.path
            for v in self.versions.started()
            if latest and v.number < latest.number
        ]

    def free_replaced(self) -> retention.Cleanup:
        """Delete superseded versions written by this process. No session may still be using them."""
        return retention.free(self.spark, self.replaced())
