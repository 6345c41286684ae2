"""Queries that extract text from the stored XML documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from cataloom.codes import (
    BOX_CONTENTS,
    KEY_SELLING_POINTS,
    MARKETING_TEXT,
    PRODUCT_FEATURES,
)
from cataloom.functions.json_text import json_value
from cataloom.operators import content
from cataloom.operators.layout import SELLING_POINTS, render_document_members
from cataloom.plans.reports import observe_count
from cataloom.sources.catalog import read_catalog

# Selects the tags and text nodes of every well-formed document: one root, properly nested tags, and
# only legal characters and defined entities. Details such as attribute syntax are not validated.
XML_NODES_SQL = r"""
WITH split AS (
    SELECT contentguid, mediatypeid, regexp_extract_all(
        regexp_replace(ltrim(content, chr(65279)), '\r\n?', chr(10), 'g'),
        '(?s)<!--.*?-->|<\?.*?\?>|(?:<!\[CDATA\[.*?\]\]>|[^<])+|<(?:"[^"]*"|''[^'']*''|[^<>])*>?'
    ) AS tokens
    FROM cds_digcontent_data
), token AS (
    SELECT *, regexp_extract(token, '^</?([^\s/>]+)', 1) AS tag, CASE
        WHEN regexp_matches(token, '[^\t\n -\x{FFFD}\x{10000}-\x{10FFFF}]') THEN 'bad'
        WHEN regexp_matches(token, '^<\?xml\s') THEN IF(n = 1, 'skip', 'bad')
        WHEN regexp_full_match(token, '(?s)<!--.*-->|<\?.*\?>') THEN 'skip'
        WHEN regexp_full_match(token, '(?s)(?:<!\[CDATA\[.*?\]\]>|[^<&]|'
            || '&(?:amp|lt|gt|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);)+') THEN 'text'
        WHEN regexp_full_match(token, '</\pL[^\s>]*\s*>') THEN 'close'
        WHEN regexp_full_match(token, '(?s)<\pL.*/>') THEN 'empty'
        WHEN regexp_full_match(token, '(?s)<\pL.*>') THEN 'open'
        ELSE 'bad'
    END AS kind
    FROM (SELECT contentguid, mediatypeid, unnest(tokens) AS token,
                 generate_subscripts(tokens, 1) AS n FROM split)
), nested AS (
    SELECT *, sum((kind = 'open')::INT - (kind = 'close')::INT) OVER so_far
              + (kind IN ('close', 'empty'))::INT AS depth
    FROM token WINDOW so_far AS (PARTITION BY contentguid ORDER BY n)
), placed AS (
    SELECT *, IF(kind IN ('open', 'empty'), tag, NULL) AS opened,
        lag(opened IGNORE NULLS) OVER (PARTITION BY contentguid, depth ORDER BY n) AS last_opened,
        IF(depth > 4, '', '/' || array_to_string([
            last(IF(depth = 1, opened, NULL) IGNORE NULLS) OVER so_far,
            last(IF(depth = 2, opened, NULL) IGNORE NULLS) OVER so_far,
            last(IF(depth = 3, opened, NULL) IGNORE NULLS) OVER so_far,
            last(IF(depth = 4, opened, NULL) IGNORE NULLS) OVER so_far
        ][:depth::INT], '/')) AS path
    FROM nested WINDOW so_far AS (PARTITION BY contentguid ORDER BY n)
), well_formed AS (
    FROM placed
    WINDOW whole AS (PARTITION BY contentguid)
    QUALIFY count(IF(depth = 1, opened, NULL)) OVER whole = 1
        AND count_if(kind = 'open') OVER whole = count_if(kind = 'close') OVER whole
        AND NOT bool_or(kind = 'bad' OR (kind = 'close' AND tag IS DISTINCT FROM last_opened)
            OR (kind = 'text' AND depth = 0 AND regexp_matches(token, '[^ \t\n]'))) OVER whole
)
SELECT contentguid, mediatypeid, n, path, CASE WHEN kind = 'text' THEN array_to_string([
    CASE WHEN piece LIKE '<%' THEN piece[10:-4]
         WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INT)
         ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': ''''}
                       [piece], piece) END
    FOR piece IN regexp_extract_all(token, '(?s)<!\[CDATA\[.*?\]\]>|&[^;]*;|[^&<]+')
], '') END AS text
FROM well_formed WHERE kind IN ('open', 'empty') OR (kind = 'text' AND depth > 0)
"""

# Selects the rendered text nodes. Names and texts are numbered separately within each document.
SHOWN_TEXT_SQL = f"""
SELECT contentguid, mediatypeid, path = '/body/ul/li/strong' AS is_name, text AS plain,
       replace(replace(replace(replace(text, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
               chr(13), '&#x0d;') AS escaped,
       (row_number() OVER (PARTITION BY contentguid, path ORDER BY n) - 1)::INT AS pos
FROM ({XML_NODES_SQL})
WHERE text <> '' AND CASE path
    WHEN '/body' THEN mediatypeid = 4
    WHEN '/body/ul/li' THEN mediatypeid IN (5, 10, 14)
    WHEN '/body/ul/li/strong' THEN mediatypeid = 14
END
"""


def xml_text_lines(spark: SparkSession, location: str) -> DataFrame:
    """Extract text lines from the stored marketing, selling-point and box-contents documents.

    Documents that cannot be parsed are counted for :func:`~cataloom.plans.reports.collect_reports`.
    Use the ``unparsable_content`` query to list them.
    """
    parsed_df = content.parse_content(
        read_catalog(spark, location).content, content.LINE_TYPES
    )
    unparsable_count = expr("count_if(texts IS NULL)")
    return content.explode_text_lines(
        observe_count(parsed_df, "unparsable_content", unparsable_count)
    )


XML_TEXT_LINES_SQL = f"""
SELECT contentguid, mediatypeid, pos, escaped AS line
FROM ({SHOWN_TEXT_SQL}) WHERE mediatypeid <> 14
"""


def xml_feature_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Pair the names and texts of stored feature documents, padding the shorter list with nulls."""
    return content.extract_feature_pairs(read_catalog(spark, location).content)


XML_FEATURE_PAIRS_SQL = f"""
SELECT contentguid, pos, min(escaped) FILTER (is_name) AS name,
       min(escaped) FILTER (NOT is_name) AS lines
FROM ({SHOWN_TEXT_SQL}) WHERE mediatypeid = 14 GROUP BY ALL
"""


def xml_feature_pairs_cycled(spark: SparkSession, location: str) -> DataFrame:
    """Pair feature names and texts as in legacy feeds, cycling both to the LCM of their lengths."""
    return content.extract_feature_pairs(read_catalog(spark, location).content, "cycle")


XML_FEATURE_PAIRS_CYCLED_SQL = f"""
WITH lists AS (
    SELECT contentguid, list(escaped ORDER BY pos) FILTER (is_name) AS names,
           list(escaped ORDER BY pos) FILTER (NOT is_name) AS texts
    FROM ({SHOWN_TEXT_SQL}) WHERE mediatypeid = 14 GROUP BY contentguid
)
SELECT contentguid, pos::INT AS pos, names[pos % len(names) + 1] AS name,
       texts[pos % len(texts) + 1] AS lines
FROM (SELECT *, unnest(range(lcm(len(names), len(texts)))) AS pos FROM lists)
"""


def product_content(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's raw XML documents, for consumers that render the markup themselves."""
    return content.get_product_content(read_catalog(spark, location))


PRODUCT_CONTENT_SQL = """
SELECT prodid, contentguid, mediatypeid, content
FROM cds_digcontent_links JOIN cds_digcontent_data USING (contentguid)
WHERE prodid IS NOT NULL AND mediatypeid IN (4, 5, 10, 14)
"""


def build_product_texts_sql(text_column: str = "escaped") -> str:
    """Build the SQL for each product's four JSON arrays of ``escaped`` or ``plain`` text."""
    sections = {
        "marketing": (4, "lines"),
        "selling_points": (5, "lines"),
        "box": (10, "lines"),
        "features": (14, "struct_pack(name, lines)"),
    }
    select_list = ", ".join(
        f"to_json(list({item_expr} ORDER BY contentguid, pos) FILTER (mediatypeid = {media_type})) AS {name}"
        for name, (media_type, item_expr) in sections.items()
    )
    return f"""
    SELECT prodid, {select_list}
    FROM cds_digcontent_links JOIN (
        SELECT contentguid, mediatypeid, pos, min({text_column}) FILTER (is_name) AS name,
               min({text_column}) FILTER (NOT is_name) AS lines
        FROM ({SHOWN_TEXT_SQL}) GROUP BY ALL
    ) USING (contentguid)
    WHERE prodid IS NOT NULL GROUP BY prodid
    """


PRODUCT_TEXTS_SQL = build_product_texts_sql()


def marketing_text(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's marketing text, across all languages, as a JSON array of lines."""
    return _build_text_list(spark, location, MARKETING_TEXT, "lines")


MARKETING_TEXT_SQL = f"""
SELECT prodid, marketing::VARCHAR AS lines FROM ({PRODUCT_TEXTS_SQL}) WHERE lines IS NOT NULL
"""


def key_selling_points(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's key selling points, which the standard document omits."""
    selling_points_df = _build_text_list(spark, location, KEY_SELLING_POINTS, "lines")
    return selling_points_df.select(
        "prodid", lit(SELLING_POINTS["name"]).alias("name"), "lines"
    )


KEY_SELLING_POINTS_SQL = f"""
SELECT prodid, 'Key Selling Points' AS name, selling_points::VARCHAR AS lines
FROM ({PRODUCT_TEXTS_SQL}) WHERE lines IS NOT NULL
"""


def box_contents(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's box contents as a JSON array of lines."""
    return _build_text_list(spark, location, BOX_CONTENTS, "lines")


BOX_CONTENTS_SQL = f"""
SELECT prodid, box::VARCHAR AS lines FROM ({PRODUCT_TEXTS_SQL}) WHERE lines IS NOT NULL
"""


def product_features(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's features as a JSON array of name and text pairs."""
    return _build_text_list(spark, location, PRODUCT_FEATURES, "items")


PRODUCT_FEATURES_SQL = f"""
SELECT prodid, features::VARCHAR AS items FROM ({PRODUCT_TEXTS_SQL}) WHERE items IS NOT NULL
"""


def feature_sections(spark: SparkSession, location: str) -> DataFrame:
    """Render the document's four marketing and feature JSON members with their fixed headings."""
    texts_df = content.build_product_texts(
        read_catalog(spark, location), [MARKETING_TEXT, PRODUCT_FEATURES]
    )
    column_mapping = {
        "ccs-mkt-desc": "mkt_desc",
        "ccs-features": "features",
        "ccs-ksp-features": "ksp_features",
        "ccs-mkt-ksp-features": "mkt_ksp_features",
    }
    return render_document_members(texts_df, keys=column_mapping).withColumnsRenamed(
        column_mapping
    )


FEATURE_SECTIONS_SQL = f"""
SELECT prodid, json_object('lines', marketing)::VARCHAR AS mkt_desc,
       json_object('items', features)::VARCHAR AS features,
       json_object('features', headed)::VARCHAR AS ksp_features,
       json_object('mktDesc', json_object('name', 'Marketing Description', 'lines', marketing),
                   'features', headed)::VARCHAR AS mkt_ksp_features
FROM (SELECT *, json_object('head', 'Product Features', 'items', features) AS headed
      FROM ({PRODUCT_TEXTS_SQL}) WHERE marketing IS NOT NULL OR features IS NOT NULL)
"""


def _build_text_list(
    spark: SparkSession, location: str, media_type: int, output_column: str
) -> DataFrame:
    texts_df = content.build_product_texts(read_catalog(spark, location), [media_type])
    return texts_df.select(
        "prodid",
        json_value(content.TEXT_SECTIONS[media_type].name).alias(output_column),
    )
