"""Audits images and XML that render incorrectly or not at all, and reports affected products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cataloom.codes import (
    IMAGE_ATTRIBUTES,
    PRODUCT_FEATURES,
    THUMBNAIL_WIDTHS,
    XML_TYPES,
)
from cataloom.functions.scalars import strict_int
from cataloom.operators.content import (
    ITEM_DEPTH,
    NAME_DEPTH,
    filter_media_types,
    parse_content,
)
from cataloom.operators.deliveries import with_path_parts
from cataloom.operators.images import (
    IMAGE_TABLES,
    get_image_assets,
    get_image_attributes,
)
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import skew_join
from cataloom.sources.catalog import Catalog


def with_product_count(catalog: Catalog, findings: DataFrame) -> DataFrame:
    """Add the number of distinct products that link to each finding's ``contentguid``."""
    counts = catalog.links.dropna().distinct().groupBy("contentguid").count()
    return findings.join(counts, "contentguid", "left").selectExpr(
        *findings.columns, "coalesce(count, 0) AS product_count"
    )


def reconcile_content(catalog: Catalog, deliveries: DataFrame) -> DataFrame:
    """Report whether each XML asset id is ``registered``, ``delivered`` and ``stored``."""
    catalog.require("assets", "content", "links")
    sources = {
        "registered": filter_media_types(catalog.assets, XML_TYPES).where(
            "contentguid IS NOT NULL"
        ),
        "delivered": with_path_parts(deliveries).where(
            r"contentguid RLIKE r'\A[^/]+\z'"
        ),
        "stored": catalog.content,
    }
    occurrences = union_all(
        df.selectExpr("contentguid", f"true AS `{source}`")
        for source, df in sources.items()
    )
    flags = [expr(f"count(`{source}`) > 0 AS `{source}`") for source in sources]
    return with_product_count(catalog, occurrences.groupBy("contentguid").agg(*flags))


def image_attribute_faults(catalog: Catalog) -> DataFrame:
    """Return the most severe fault of each image attribute.

    The columns are ``contentguid, metaatrid, fault, product_count``. In descending severity:
    ``missing``, ``unknown_value`` and ``not_integer`` drop the rendition, ``null_value`` renders as
    null, and ``several_values`` duplicates the rendition.
    """
    catalog.require(*IMAGE_TABLES)
    values = catalog.attribute_values.withColumns(
        {"number": strict_int("metavaluename"), "defined": lit(True)}
    )
    actual = skew_join(get_image_attributes(catalog), values, "metavalueid", "left")
    expected = get_image_assets(catalog).selectExpr(
        "contentguid",
        f"explode(array{tuple(IMAGE_ATTRIBUTES.values())}) AS metaatrid",
        "true AS expected",
    )
    fault_expr = f"""CASE
        WHEN count(expected) = count(*) THEN 'missing'
        WHEN count(defined) = 0 THEN 'unknown_value'
        WHEN metaatrid <> {IMAGE_ATTRIBUTES["imageid"]} AND count(number) < count(metavaluename)
            THEN 'not_integer'
        WHEN count(metavaluename) < count(defined) THEN 'null_value'
        WHEN count(defined) > 1 THEN 'several_values'
    END"""
    faults = (
        union_all([actual, expected])
        .groupBy("contentguid", "metaatrid")
        .agg(expr(f"IF(count(expected) > 0, {fault_expr}, NULL) AS fault"))
    )
    return with_product_count(catalog, faults.where("fault IS NOT NULL"))


def find_missing_thumbnails(renditions: DataFrame) -> DataFrame:
    """Return each image's missing thumbnail widths, with the widest rendition as their source."""
    missing_widths = ", ".join(
        f"IF(bool_or(width = {width}), NULL, {width})"
        for width in THUMBNAIL_WIDTHS.values()
    )
    best_source = (
        "min(IF(width IS NULL, NULL, struct(~width, url IS NULL, url, width)))"
    )
    images = (
        renditions.where("imageid IS NOT NULL")
        .groupBy("prodid", "imageid")
        .agg(
            expr(f"array_compact(array({missing_widths})) AS lacking"),
            expr(f"{best_source} source"),
        )
    )
    return images.selectExpr(
        "prodid",
        "imageid",
        "explode(lacking) AS missing_width",
        "source.width AS source_width",
        "source.url AS source_url",
    )


def unparsable_content(catalog: Catalog) -> DataFrame:
    """Return ``contentguid, mediatypeid, problem, product_count`` for unparsable stored XML."""
    unparsable = parse_content(catalog.require("content", "links").content).where(
        "nodes IS NULL"
    )
    problem_expr = "IF(content IS NULL, 'null_content', 'bad_xml') AS problem"
    return with_product_count(
        catalog, unparsable.selectExpr("contentguid", "mediatypeid", problem_expr)
    )


def audit_feature_pairing(catalog: Catalog) -> DataFrame:
    """Find feature documents with an item that does not have exactly one name and one text.

    From ``first_irregular`` onwards, pairing by position may match a name to the wrong text.
    """
    parsed = parse_content(
        catalog.require("content", "links").content, [PRODUCT_FEATURES]
    )
    # Encode the structure as a string such as "|NT|T": "|" per item, "N" per name, "T" per text.
    structure_expr = f"""array_join(transform(nodes, node -> CASE
        WHEN node.depth = {ITEM_DEPTH} THEN IF(node.text IS NULL, '|', 'T')
        WHEN node.depth = {NAME_DEPTH} AND node.text IS NOT NULL THEN 'N'
    END), '')"""
    items_expr = f"regexp_extract_all({structure_expr}, '[|]([NT]*)')"
    is_paired_expr = f"transform({items_expr}, item -> item IN ('NT', 'TN'))"
    audited = parsed.withColumn("regular", expr(is_paired_expr)).selectExpr(
        "contentguid",
        "size(regular) AS item_count",
        "size(names) AS name_count",
        "size(texts) AS text_count",
        "CAST(array_position(regular, false) - 1 AS int) AS first_irregular",
    )
    return with_product_count(catalog, audited.where("first_irregular >= 0"))


def find_unrendered_text(catalog: Catalog) -> DataFrame:
    """Find stored documents with non-whitespace text outside the rendered elements."""

    def count_visible_chars(texts: str) -> str:
        return rf"CAST(length(regexp_replace(concat_ws('', {texts}), r'[ \t\r\n]+', '')) AS bigint)"

    char_counts = parse_content(catalog.require("content", "links").content).selectExpr(
        "contentguid",
        "mediatypeid",
        f"{count_visible_chars('nodes.text')} AS total_chars",
        f"{count_visible_chars('names, texts')} AS kept_chars",
    )
    return with_product_count(catalog, char_counts.where("kept_chars < total_chars"))
