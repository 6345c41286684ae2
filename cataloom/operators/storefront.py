"""Denormalized tables for storefront listing pages and search."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, when

from cataloom.codes import CATEGORY_NAME, MARKETING_TEXT, PRODUCT_FEATURES
from cataloom.functions.scalars import words
from cataloom.operators.content import (
    TEXT_TABLES,
    join_product_links,
    extract_display_text,
)
from cataloom.operators.images import (
    IMAGE_TABLES,
    build_image_renditions,
    standard_image,
)
from cataloom.operators.selection import get_product_ids
from cataloom.operators.specs import MAIN_SPEC, main_spec_rows, get_standard_description
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import colocate, skew_join
from cataloom.plans.staging import stage, stage_if_large
from cataloom.sources.catalog import PRODUCT_TABLES, Catalog

# Default listing feed columns, mapped to the main specification names that populate them.
LISTING_COLUMNS = {
    "category": CATEGORY_NAME,
    "maker": "Maker",
    "finish": "Finish",
    "room": "Room",
    "net_mass": "Net Mass",
    "guarantee": "Guarantee",
}


def listing_feed(
    catalog: Catalog, columns: Mapping[str, str] = LISTING_COLUMNS
) -> DataFrame:
    """Return ``prodid, product_name, image_url, thumbnail_url`` and the given ``columns``.

    Each of ``columns`` holds the value of the first main specification line with the mapped name.
    """
    catalog.require(*PRODUCT_TABLES, *IMAGE_TABLES, "main_terms")
    selected_specs = main_spec_rows(catalog).where(col("name").isin(*columns.values()))
    combined = union_all(
        [
            get_product_ids(catalog),
            catalog.descriptions.dropna(),
            standard_image(build_image_renditions(catalog)),
            MAIN_SPEC.entries(selected_specs),
        ]
    )
    line = col(MAIN_SPEC.name)
    return combined.groupBy("prodid").agg(
        expr("min(description) AS product_name"),
        expr("min(`full`) AS image_url"),
        expr("min(s200) AS thumbnail_url"),
        *(
            F.min(when(line["name"] == name, line))["lines"].alias(column)
            for column, name in columns.items()
        ),
    )


def search_index(catalog: Catalog) -> DataFrame:
    """Build an inverted index of displayed text: ``term, prodid, term_count, product_count``.

    Indexes the description, marketing text, features and main specification values. Each XML
    document is tokenized once, regardless of how many products share it.
    """
    catalog.require(*TEXT_TABLES, "descriptions", "main_lines", "main_terms")
    xml_texts = extract_display_text(
        catalog.content, [MARKETING_TEXT, PRODUCT_FEATURES]
    )
    sources = [
        join_product_links(
            catalog, xml_texts.select("contentguid", words("text").alias("words"))
        ),
        get_standard_description(catalog).select(
            "prodid", words("description").alias("words")
        ),
        main_spec_rows(catalog).select("prodid", words("lines").alias("words")),
    ]
    product_refs = union_all([catalog.links, catalog.main_lines])
    # With a plain explode, Spark would tokenize every text again to check for empty arrays.
    postings = stage(
        colocate(union_all(sources), ["prodid"], like=product_refs)
        .selectExpr("prodid", "explode_outer(words) AS word")
        .where("word IS NOT NULL")
        .groupBy(lower("word").alias("term"), "prodid")
        .agg(expr("count(*) AS term_count"))
    )
    frequencies = postings.groupBy("term").agg(expr("count(*) AS product_count"))
    return skew_join(postings, stage_if_large(frequencies), "term")
