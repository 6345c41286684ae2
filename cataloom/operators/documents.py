"""Assembles the JSON document for each product.

Assembly has three steps, each producing one row per product: the typed *sections*, the JSON text
of each top-level *member*, and the *document* that concatenates the members. The last two are
defined by :mod:`cataloom.operators.layout`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cataloom.codes import PRODUCT_FEATURES
from cataloom.operators.content import (
    TEXT_SECTIONS,
    TEXT_TABLES,
    join_parsed_content,
    parse_content_per_link,
    build_product_texts,
    build_text_entries,
)
from cataloom.operators.images import (
    GALLERY,
    validate_renditions,
    validate_renditions_per_link,
    build_image_variants,
    filter_valid_renditions,
)
from cataloom.operators.layout import (
    SECTION_TYPES,
    DEFAULT_OPTIONS,
    DocumentOptions,
    render_document_members,
    render_document,
)
from cataloom.operators.sections import aggregate_sections
from cataloom.operators.selection import ProductIds, ProductSelection
from cataloom.operators.specs import (
    EXT_SPEC,
    MAIN_SPEC,
    find_frequent_entries,
    build_spec_entries,
    get_standard_description,
)
from cataloom.plans.concurrency import run_concurrently
from cataloom.plans.reshape import create_literal_table, union_all
from cataloom.plans.sizing import expecting_few_rows
from cataloom.plans.staging import staging_scope
from cataloom.sources.catalog import Catalog


def product_documents(
    catalog: Catalog,
    ids: ProductIds | None = None,
    options: DocumentOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return ``prodid, known, document`` for every product in the catalog, or for each of ``ids``.

    An id not found in any table has ``known`` set to false and gets a document containing only
    headings and null lists.
    """
    return _documents(product_sections(catalog, ids, options), options)


def product_document(
    catalog: Catalog, prodid: str, options: DocumentOptions = DEFAULT_OPTIONS
) -> str:
    """Return the JSON document for a single product."""
    with staging_scope(catalog.spark):
        return product_documents(catalog, prodid, options).first().document


def build_empty_document(
    spark: SparkSession, options: DocumentOptions = DEFAULT_OPTIONS
) -> str:
    """Build the document returned for an unknown product id."""
    null_columns = [
        f"CAST(NULL AS {dtype}) AS {section}"
        for section, dtype in SECTION_TYPES.items()
    ]
    empty_sections = create_literal_table(
        spark, [(False,)], "described boolean"
    ).selectExpr("*", *null_columns)
    return (
        render_document_members(empty_sections, options)
        .select(render_document())
        .first()[0]
    )


def register_sql(
    source: Catalog | DataFrame, options: DocumentOptions = DEFAULT_OPTIONS
) -> None:
    """Register the ``product_documents`` temp view and the ``product_document(id)`` SQL function.

    ``source`` is a table of documents, or a catalog to build them from on demand. A catalog-backed
    view is optimized for point lookups: it parses and pivots only the assets of the requested ids.
    """
    documents = source
    if isinstance(source, Catalog):
        with expecting_few_rows():
            entries = _entries(source.require(), options, per_link=True)
        documents = _documents(_build_sections(source, [entries], options), options)
    spark = documents.sparkSession
    documents.createOrReplaceTempView("product_documents")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION product_document(wanted STRING) RETURNS STRING
        RETURN coalesce(
            (SELECT max(document) FROM product_documents WHERE prodid = wanted),
            r'{build_empty_document(spark, options)}')"""
    )


def product_sections(
    catalog: Catalog,
    ids: ProductIds | None = None,
    options: DocumentOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the content of each document as typed columns, with null for empty lists.

    The columns are ``prodid, known, described, description, images, marketing, box, features,
    main_spec, ext_spec`` and, if requested, ``selling_points``. ``described`` distinguishes a
    product with a null description from one with no description row.
    """
    catalog.require()
    if ids is None:
        entries, frequent_entries = _build_entries_and_codes(catalog, options)
        return _build_sections(catalog, [entries], options, frequent_entries)
    selection = ProductSelection(catalog.spark, ids)
    filtered = selection.filtered(catalog)
    with expecting_few_rows(filtered is not None):
        entries, frequent_entries = _build_entries_and_codes(
            filtered or selection.apply(catalog), options
        )
    return _build_sections(catalog, [entries, selection.ids], options, frequent_entries)


def _documents(sections: DataFrame, options: DocumentOptions) -> DataFrame:
    members = render_document_members(sections, options)
    return members.select("prodid", "known", render_document().alias("document"))


def _build_sections(
    catalog: Catalog,
    entries: list[DataFrame],
    options: DocumentOptions,
    frequent_entries: Sequence[DataFrame] = (),
) -> DataFrame:
    text_sections = [TEXT_SECTIONS[media_type] for media_type in options.media_types]
    sections = aggregate_sections(
        entries,
        [GALLERY, *text_sections, MAIN_SPEC, EXT_SPEC],
        expr("count(known) > 0 AS known"),
        expr("count(described) > 0 AS described"),
        expr("min(description) AS description"),
        common=frequent_entries,
    )
    if options.features_from is None:
        return sections
    feature_source = ProductSelection(catalog.spark, options.features_from).apply(
        catalog, TEXT_TABLES
    )
    features = build_product_texts(
        feature_source, [PRODUCT_FEATURES], options.pairing, options.plain_text
    )
    return sections.withColumn("features", features.select("features").scalar())


def _build_entries_and_codes(
    catalog: Catalog, options: DocumentOptions
) -> tuple[DataFrame, list[DataFrame]]:
    entries, *frequent_entries = run_concurrently(
        catalog.spark,
        lambda: _entries(catalog, options),
        lambda: find_frequent_entries(catalog, MAIN_SPEC),
        lambda: find_frequent_entries(catalog, EXT_SPEC),
    )
    return entries, [table for table in frequent_entries if table is not None]


def _entries(
    catalog: Catalog, options: DocumentOptions, per_link: bool = False
) -> DataFrame:
    """Union the entries from all sources. In a large catalog, each source detects hot keys first.

    Links and spec lines with no displayable content still produce a row, which avoids a separate
    scan to collect the product ids.
    """

    def get_image_entries() -> DataFrame:
        validated = (
            validate_renditions_per_link(catalog)
            if per_link
            else validate_renditions(catalog)
        )
        renditions = filter_valid_renditions(validated, options.strict_numbers)
        return GALLERY.entries(build_image_variants(renditions, catalog.links))

    def get_text_entries() -> DataFrame:
        if per_link:
            links = parse_content_per_link(catalog, options.media_types)
        else:
            links = join_parsed_content(catalog, options.media_types, "left")
        return build_text_entries(
            links, options.media_types, options.pairing, options.plain_text
        )

    sources = run_concurrently(
        catalog.spark,
        get_image_entries,
        get_text_entries,
        lambda: build_spec_entries(catalog, MAIN_SPEC),
        lambda: build_spec_entries(catalog, EXT_SPEC),
        lambda: get_standard_description(catalog).selectExpr("*", "true AS described"),
    )
    return union_all(sources).withColumn("known", lit(True))
