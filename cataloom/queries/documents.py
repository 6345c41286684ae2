"""Queries that build product documents and report on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from cataloom.operators import document_insights, documents, layout
from cataloom.operators.layout import DEFAULT_OPTIONS, DocumentOptions
from cataloom.operators.requests import enrich_documents
from cataloom.queries.content import PRODUCT_TEXTS_SQL, build_product_texts_sql
from cataloom.queries.images import IMAGE_GALLERY_SQL
from cataloom.queries.json_objects import APPENDED_MEMBERS_SQL, REQUEST_JSON_SQL
from cataloom.queries.specs import EXT_SPEC_SQL, MAIN_SPEC_SQL, STANDARD_DESCRIPTION_SQL
from cataloom.sources.catalog import read_catalog, read_table
from cataloom.sources.schemas import REQUESTS

EXAMPLE_PRODUCT = "K10000000"

PRODUCT_IDS_SQL = """
SELECT prodid FROM (
    SELECT prodid FROM cds_digcontent_links UNION SELECT prodid FROM cds_stdnez
    UNION SELECT prodid FROM cds_mspecez UNION SELECT prodid FROM cds_especez
) WHERE prodid IS NOT NULL
"""


def build_sections_sql(
    ids_sql: str = PRODUCT_IDS_SQL, texts_sql: str = PRODUCT_TEXTS_SQL
) -> str:
    """Build SQL that joins the description and JSON arrays to each product in ``ids_sql``."""
    return f"""
    FROM ({ids_sql})
    NATURAL LEFT JOIN (SELECT prodid, images::JSON AS images FROM ({IMAGE_GALLERY_SQL}))
    NATURAL LEFT JOIN ({texts_sql})
    NATURAL LEFT JOIN (SELECT *, true AS described FROM ({STANDARD_DESCRIPTION_SQL}))
    NATURAL LEFT JOIN (SELECT prodid, items::JSON AS main_spec FROM ({MAIN_SPEC_SQL}))
    NATURAL LEFT JOIN (SELECT prodid, blocks::JSON AS ext_spec FROM ({EXT_SPEC_SQL}))
    """


def build_members_sql(
    ids_sql: str = PRODUCT_IDS_SQL, options: DocumentOptions = DEFAULT_OPTIONS
) -> str:
    """Build SQL for one row per product and JSON member; ``shown`` flags the members to include."""
    texts_sql = build_product_texts_sql("plain" if options.plain_text else "escaped")
    features_expr = "features"
    if options.features_from is not None:
        features_expr = f"(SELECT features FROM ({texts_sql}) WHERE prodid = '{options.features_from}')"
    features_block_expr = "json_object('head', 'Product Features', 'items', features)"
    selling_points_args = (
        ", 'ksp', json_object('name', 'Key Selling Points', 'lines', selling_points)"
    )
    description_expr = "IF(described, coalesce(to_json(standard_desc), 'null'), NULL)"
    gallery_expr = "IF(images IS NULL, NULL, json_object('images', images))"
    return f"""
    SELECT prodid, place, member[1] AS key, member[2]::VARCHAR AS value,
           member[{3 if options.omit_empty else 2}] IS NOT NULL AS shown
    FROM (SELECT prodid, unnest(range(12)) AS place, unnest([
        ('ccs-tiled-gallery', {gallery_expr}, images),
        ('ccs-gallery', {gallery_expr}, images),
        ('ccs-standard-image',
         IF(images IS NULL, NULL, json_object('json_array_elements', json_extract(images, 0))),
         images),
        ('ccs-mkt-desc', json_object('lines', marketing), marketing),
        ('ccs-in-the-box', json_object('lines', box), box),
        ('ccs-features', json_object('items', features), features),
        ('ccs-ksp-features',
         json_object('features', {features_block_expr} {selling_points_args if options.selling_points else ""}), features),
        ('ccs-mkt-ksp-features',
         json_object('mktDesc', json_object('name', 'Marketing Description', 'lines', marketing),
                     'features', {features_block_expr}), coalesce(marketing, features)),
        ('ccs-standard-desc', {description_expr}, to_json(standard_desc)),
        ('ccs-product-name', {description_expr}, to_json(standard_desc)),
        ('ccs-main-spec', json_object('items', main_spec), main_spec),
        ('ccs-ext-spec', json_object('blocks', ext_spec), ext_spec)
    ]) AS member FROM (SELECT * REPLACE ({features_expr} AS features) {build_sections_sql(ids_sql, texts_sql)}))
    """


_DOCUMENT_EXPR = """
concat('{', string_agg(to_json(key) || ':' || value ORDER BY place) FILTER (shown), '}') AS document
"""


def build_documents_sql(
    ids_sql: str = PRODUCT_IDS_SQL, options: DocumentOptions = DEFAULT_OPTIONS
) -> str:
    """Build SQL that returns one ``prodid, document`` row per product."""
    return f"SELECT prodid, {_DOCUMENT_EXPR} FROM ({build_members_sql(ids_sql, options)}) GROUP BY prodid"


def product_documents(spark: SparkSession, location: str) -> DataFrame:
    """Build each product's JSON document from its images, text, description and specifications."""
    return _documents(spark, location, DEFAULT_OPTIONS)


PRODUCT_DOCUMENTS_SQL = build_documents_sql()


def product_document_lookup(
    spark: SparkSession, location: str, prodid: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Look up one product's document. ``register_sql`` also exposes this as a SQL function."""
    return documents.product_documents(read_catalog(spark, location), prodid).drop(
        "known"
    )


PRODUCT_DOCUMENT_LOOKUP_SQL = build_documents_sql(
    f"SELECT '{EXAMPLE_PRODUCT}' AS prodid"
)


def requested_documents(spark: SparkSession, location: str) -> DataFrame:
    """Build a document for each requested product ID and flag whether it is in the catalog."""
    requests = read_table(spark, location, REQUESTS)
    return documents.product_documents(read_catalog(spark, location), requests)


REQUESTED_DOCUMENTS_SQL = f"""
SELECT prodid, prodid IN ({PRODUCT_IDS_SQL}) AS known, document
FROM ({build_documents_sql("SELECT DISTINCT prodid FROM document_requests WHERE prodid IS NOT NULL")})
"""


def documents_with_selling_points(spark: SparkSession, location: str) -> DataFrame:
    """Build all documents with the key selling points added after the features."""
    return _documents(spark, location, DocumentOptions(selling_points=True))


DOCUMENTS_WITH_SELLING_POINTS_SQL = build_documents_sql(
    options=DocumentOptions(selling_points=True)
)


def documents_plain_text(spark: SparkSession, location: str) -> DataFrame:
    """Build all documents with XML entities unescaped, for consumers that display plain text."""
    return _documents(spark, location, DocumentOptions(plain_text=True))


DOCUMENTS_PLAIN_TEXT_SQL = build_documents_sql(options=DocumentOptions(plain_text=True))


def documents_with_shared_features(
    spark: SparkSession, location: str, prodid: str = EXAMPLE_PRODUCT
) -> DataFrame:
    """Build all documents using the features of ``prodid``, for compatibility with legacy feeds."""
    return _documents(spark, location, DocumentOptions(features_from=prodid))


DOCUMENTS_WITH_SHARED_FEATURES_SQL = build_documents_sql(
    options=DocumentOptions(features_from=EXAMPLE_PRODUCT)
)


def documents_without_empty_sections(spark: SparkSession, location: str) -> DataFrame:
    """Build all documents with empty members omitted, and count the remaining members."""
    options = DocumentOptions(omit_empty=True)
    sections = documents.product_sections(
        read_catalog(spark, location), options=options
    )
    members = layout.render_document_members(sections, options)
    count_expr = " + ".join(f"int(`{key}` IS NOT NULL)" for key in layout.MEMBERS)
    document = layout.render_document().alias("document")
    return members.select("prodid", expr(f"{count_expr} AS section_count"), document)


DOCUMENTS_WITHOUT_EMPTY_SECTIONS_SQL = f"""
SELECT prodid, count_if(shown)::INT AS section_count, {_DOCUMENT_EXPR}
FROM ({build_members_sql(options=DocumentOptions(omit_empty=True))}) GROUP BY prodid
"""


def document_enrichment(spark: SparkSession, location: str) -> DataFrame:
    """Enrich each document with the latest caller-supplied fields, such as price and stock."""
    requests = read_table(spark, location, REQUESTS)
    return enrich_documents(product_documents(spark, location), requests)


DOCUMENT_ENRICHMENT_SQL = f"""
SELECT prodid, request_id, concat(document[:-2], tail, '}}') AS document
FROM ({PRODUCT_DOCUMENTS_SQL})
LEFT JOIN (
    SELECT prodid, arg_max(request_id, (requested_at, request_id)) AS request_id
    FROM document_requests JOIN ({REQUEST_JSON_SQL}) USING (request_id)
    WHERE column_name = 'extra_json' AND is_object GROUP BY prodid
) USING (prodid)
LEFT JOIN ({APPENDED_MEMBERS_SQL}) USING (request_id)
"""


def document_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Count each product's requests and items per section, to help editors prioritize."""
    requests = read_table(spark, location, REQUESTS)
    return document_insights.compute_completeness(
        read_catalog(spark, location), requests
    )


DOCUMENT_COMPLETENESS_SQL = f"""
SELECT prodid, standard_desc IS NOT NULL AS has_description,
       coalesce(json_array_length(images), 0)::BIGINT AS image_count,
       coalesce(json_array_length(marketing), 0)::BIGINT AS marketing_count,
       coalesce(json_array_length(selling_points), 0)::BIGINT AS selling_point_count,
       coalesce(json_array_length(box), 0)::BIGINT AS box_count,
       coalesce(json_array_length(features), 0)::BIGINT AS feature_count,
       coalesce(json_array_length(main_spec), 0)::BIGINT AS main_spec_count,
       coalesce(len(json_extract(ext_spec, '$[*].items[*]')), 0) AS ext_spec_count,
       coalesce(requests, 0) AS request_count
{build_sections_sql()}
NATURAL LEFT JOIN (
    SELECT prodid, count(DISTINCT request_id) AS requests FROM document_requests GROUP BY prodid
)
"""


def approx_document_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Estimate document and member size percentiles, for sizing caches and setting limits."""
    sections = documents.product_sections(read_catalog(spark, location))
    return document_insights.compute_size_percentiles(
        layout.render_document_members(sections)
    )


def _documents(
    spark: SparkSession, location: str, options: DocumentOptions
) -> DataFrame:
    return documents.product_documents(
        read_catalog(spark, location), options=options
    ).drop("known")
