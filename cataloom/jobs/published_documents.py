"""A materialized table of all product documents, updated incrementally as its sources change."""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, expr, lit, octet_length

from cataloom.functions.json_text import build_json_object
from cataloom.functions.scalars import byte_slice
from cataloom.jobs.content_store import ContentStore
from cataloom.operators.changes import find_changed_products
from cataloom.operators.content import join_matching_links, build_product_texts
from cataloom.operators.documents import product_sections
from cataloom.operators.layout import (
    PICTURE_MEMBERS,
    SPEC_MEMBERS,
    DEFAULT_OPTIONS,
    TEXT_MEMBERS,
    DocumentOptions,
    render_document_members,
    member_text,
)
from cataloom.operators.selection import get_product_ids, find_linked_products
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage, stage_if_large, staging_scope
from cataloom.sources.catalog import Catalog
from cataloom.sources.schemas import TableSchema
from cataloom.sources.tables import Table

DOCUMENTS = TableSchema(
    "documents",
    {
        "prodid": "string",
        "document": "string",
        "content_as_of": "timestamp",
        "picture_bytes": "int",
        "spec_bytes": "int",
    },
)
DOCUMENT_CHANGES = TableSchema(
    "document_changes",
    {"after_version": "bigint", "prodid": "string", "status": "string"},
)

_DOCUMENT_SECTIONS = {
    "pictures": PICTURE_MEMBERS,
    "texts": TEXT_MEMBERS,
    "specs": SPEC_MEMBERS,
}


class PublishedDocuments:
    """Maintains the ``DOCUMENTS`` table in a folder.

    A document consists of picture, text and specification sections, in that order. The table stores
    the byte lengths of the first and last sections, so new XML text can be spliced between them
    without reading the eight catalog tables they are built from.

    Each write is labelled with the options and content store version it reflects. A refresh uses
    that label as a checkpoint, so it picks up all pending changes after an interrupted run. If no
    content store is given, the XML is read from the catalog's own content table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        options: DocumentOptions = DEFAULT_OPTIONS,
    ):
        self.spark = spark
        self.folder = folder
        self.options = options
        self.table = Table(
            spark,
            folder,
            DOCUMENTS,
            key=["prodid"],
            sort_by=["prodid"],
            compression="zstd",
        )
        self.change_log = Table(spark, folder, DOCUMENT_CHANGES)
        self._options_label = f"options-{crc32(repr(options).encode()):08x}"
        self._label_start = f"{self._options_label}-store-"

    def read(self) -> DataFrame:
        """Return ``prodid``, ``document`` and ``content_as_of`` (its latest XML delivery time)."""
        return self.table.read().select("prodid", "document", "content_as_of")

    def changes(self, since: int = 0) -> DataFrame:
        """Return ``prodid, status`` for changes by :meth:`follow_catalog` since a table version.

        The status is ``new``, ``changed`` or ``withdrawn``. Consumers only need to fetch these.
        """
        log_entries = self.change_log.read().where(col("after_version") >= since)
        return log_entries.select("prodid", "status").distinct()

    def rebuild(self, catalog: Catalog, store: ContentStore | None = None) -> None:
        """Rebuild all documents and overwrite the table."""
        label = self._label(store)
        content = _read_content(catalog, store)
        with staging_scope(self.spark):
            self.table.replace(self._build(catalog, content), label)

    def follow_catalog(
        self, before: Catalog, after: Catalog, store: ContentStore | None = None
    ) -> None:
        """Incrementally update documents built from the ``before`` snapshot to match ``after``.

        Only affected products are rebuilt, and only changed rows are written. Withdrawn products
        are deleted. Each change is logged before it is applied, so an interrupted run can be
        retried without losing changes; repeating a completed run is a no-op.
        A table that is new, or was written with different options, is fully rebuilt first.
        """
        content = _read_content(after, store)
        if store is not None:
            # The store, not either catalog's own content table, is the source of the XML.
            before, after = (
                snapshot.replace(content=content.limit(0))
                for snapshot in (before, after)
            )
        for catalog in (before, after):
            catalog.require()
        if store is not None:
            self.refresh(after, store)
        elif self.table.last_label() != self._label(None):
            self.rebuild(before)

        with staging_scope(self.spark):
            if self.options.features_from is None:
                affected_ids = find_changed_products(before, after)
            else:
                affected_ids = get_product_ids(before).union(get_product_ids(after))
            self._apply(
                stage(
                    self._differences(self._build(after, content, stage(affected_ids)))
                )
            )

    def refresh(self, catalog: Catalog, store: ContentStore) -> None:
        """Rebuild the text section of any product whose stored content has changed.

        A table that is new, or was written with different options, is fully rebuilt.
        """
        last_label = self.table.last_label() or ""
        label = self._label(store)
        if last_label == label:
            return
        changed_keys = None
        if last_label.startswith(self._label_start):
            changed_keys = store.table.changed_keys(
                int(last_label.removeprefix(self._label_start))
            )
        if changed_keys is None or self.options.features_from is not None:
            self.rebuild(catalog, store)
            return
        with staging_scope(self.spark):
            affected_ids = stage(
                find_linked_products(catalog, changed_keys.distinct()).distinct()
            )
            links = stage_if_large(
                skew_join(catalog.links, affected_ids, "prodid", "left_semi")
            )
            content = stage_if_large(
                store.table.read(links.select("contentguid").distinct())
            )
            filtered_catalog = catalog.replace(links=links, content=content)
            sections = self._with_new_text(
                self.table.read(affected_ids), filtered_catalog
            )
            self.table.upsert(
                _build_document_rows(sections, filtered_catalog, content), label
            )

    def _label(self, store: ContentStore | None) -> str:
        if store is None:
            return f"{self._options_label}-catalog"
        return f"{self._label_start}{store.table.version()}"

    def _differences(self, documents: DataFrame) -> DataFrame:
        """Return the rebuilt rows that differ from the stored table, with a ``status`` column."""
        existing = self.table.read().selectExpr(
            "prodid",
            "unhex(sha2(document, 256)) AS held_digest",
            "content_as_of AS held_as_of",
        )
        status_expr = """CASE
            WHEN held_digest IS NULL THEN IF(known, 'new', NULL)
            WHEN NOT known THEN 'withdrawn'
            WHEN held_digest <> unhex(sha2(document, 256)) THEN 'changed'
            WHEN NOT held_as_of <=> content_as_of THEN 'unchanged'
        END"""
        joined = documents.join(existing, "prodid", "left").withColumn(
            "status", expr(status_expr)
        )
        return joined.where("status IS NOT NULL")

    def _apply(self, changes: DataFrame) -> None:
        status_counts = dict(changes.groupBy("status").count().collect())
        if status_counts.keys() - {"unchanged"}:
            log_entries = changes.withColumn("after_version", lit(self.table.version()))
            self.change_log.append(log_entries.where("status <> 'unchanged'"))
        if status_counts.keys() - {"withdrawn"}:
            self.table.upsert(changes.where("known"))
        if "withdrawn" in status_counts:
            self.table.delete(changes.where("NOT known"))

    def _build(
        self, catalog: Catalog, content: DataFrame, ids: DataFrame | None = None
    ) -> DataFrame:
        sections = product_sections(catalog.replace(content=content), ids, self.options)
        rendered_sections = render_document_members(sections, self.options).select(
            "prodid",
            "known",
            *(
                member_text(keys).alias(section)
                for section, keys in _DOCUMENT_SECTIONS.items()
            ),
        )
        return _build_document_rows(rendered_sections, catalog, content)

    def _with_new_text(self, published: DataFrame, catalog: Catalog) -> DataFrame:
        options = self.options
        document = col("document")
        spec_offset = expr("octet_length(document) - 1 - spec_bytes")
        reused_sections = published.select(
            "prodid",
            byte_slice(document, 1, col("picture_bytes")).alias("pictures"),
            byte_slice(document, spec_offset, col("spec_bytes")).alias("specs"),
        )
        texts = build_product_texts(
            catalog, options.media_types, options.pairing, options.plain_text
        )
        members = render_document_members(
            reused_sections.join(texts, "prodid", "left"), options, TEXT_MEMBERS
        )
        return members.select(
            *reused_sections.columns, member_text(TEXT_MEMBERS).alias("texts")
        )


def _read_content(catalog: Catalog, store: ContentStore | None) -> DataFrame:
    if store is None:
        return catalog.content.withColumn("modified_at", lit(None).cast("timestamp"))
    return store.table.read()


def _build_document_rows(
    sections: DataFrame, catalog: Catalog, content: DataFrame
) -> DataFrame:
    delivery_times = join_matching_links(
        catalog, content.select("contentguid", "modified_at").dropna()
    )
    latest_times = delivery_times.groupBy("prodid").agg(
        expr("max(modified_at) AS content_as_of")
    )
    return sections.join(latest_times, "prodid", "left").select(
        *sections.drop(*_DOCUMENT_SECTIONS).columns,
        build_json_object(array_remove(array(*_DOCUMENT_SECTIONS), "")).alias(
            "document"
        ),
        "content_as_of",
        octet_length("pictures").alias("picture_bytes"),
        octet_length("specs").alias("spec_bytes"),
    )
