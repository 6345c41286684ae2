"""Product analytics queries: specification quality checks, storefront tables and ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloom.functions.json_text import json_value
from cataloom.jobs.storefront import write_listing_feed, write_search_index
from cataloom.learning.categories import propose_categories
from cataloom.learning.suggestions import suggest_values
from cataloom.learning.templates import cluster_by_template
from cataloom.operators import families, similarity, spec_insights
from cataloom.operators.replacements import find_replacement_products
from cataloom.plans.staging import new_shared_path
from cataloom.queries.content import SHOWN_TEXT_SQL
from cataloom.queries.documents import PRODUCT_IDS_SQL
from cataloom.queries.images import STANDARD_IMAGE_SQL
from cataloom.queries.specs import (
    EXT_SPEC_ROWS_SQL,
    MAIN_SPEC_ROWS_SQL,
    STANDARD_DESCRIPTION_SQL,
)
from cataloom.sources.catalog import read_catalog, read_next_catalog

CATEGORIZED_LINES_SQL = f"""
FROM ({EXT_SPEC_ROWS_SQL}) LEFT JOIN (
    SELECT prodid, min(lines) AS category
    FROM ({MAIN_SPEC_ROWS_SQL}) WHERE name = 'Category' GROUP BY prodid
) USING (prodid)
"""


def spec_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Find products with conflicting values in their main and extended specifications."""
    conflicts = spec_insights.spec_conflicts(read_catalog(spark, location))
    return conflicts.withColumns(
        {column: json_value(column) for column in ("main_values", "ext_values")}
    )


SPEC_CONFLICTS_SQL = f"""
SELECT prodid, name, to_json(main)::VARCHAR AS main_values, to_json(ext)::VARCHAR AS ext_values
FROM (
    SELECT prodid, name, list(DISTINCT lines ORDER BY lines) AS main
    FROM ({MAIN_SPEC_ROWS_SQL}) WHERE lines IS NOT NULL GROUP BY ALL
) NATURAL JOIN (
    SELECT prodid, name, list(DISTINCT lines ORDER BY lines) AS ext
    FROM ({EXT_SPEC_ROWS_SQL}) WHERE lines IS NOT NULL GROUP BY ALL
) WHERE NOT list_has_any(main, ext)
"""


def spec_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find attributes missing from a product but present on most products in its category."""
    return spec_insights.spec_gaps(read_catalog(spark, location))


SPEC_GAPS_SQL = f"""
WITH line AS ({CATEGORIZED_LINES_SQL}), usual AS (
    SELECT category, head, name, count(DISTINCT prodid) / any_value(products) AS coverage
    FROM line NATURAL JOIN (
        SELECT category, count(DISTINCT prodid) AS products FROM line GROUP BY category
    )
    WHERE head IS NOT NULL AND name IS NOT NULL GROUP BY ALL HAVING coverage >= 0.8
)
SELECT prodid, head, name, category, coverage
FROM (FROM (SELECT DISTINCT prodid, category FROM line) JOIN usual USING (category))
ANTI JOIN line USING (prodid, head, name)
"""


def spec_measure_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Find likely unit errors: values far from the median per category, attribute and unit."""
    return spec_insights.find_measurement_outliers(read_catalog(spark, location))


SPEC_MEASURE_OUTLIERS_SQL = rf"""
SELECT prodid, name, lines, category, amount::VARCHAR::DOUBLE AS amount,
       middle::VARCHAR::DOUBLE AS median
FROM (
    SELECT *, try_cast(split_part(lines, ' ', 1) AS DECIMAL(24, 7)) AS amount,
           median(amount) OVER (PARTITION BY category, name, split_part(lines, ' ', 2)) AS middle
    FROM (SELECT DISTINCT prodid, name, lines, category {CATEGORIZED_LINES_SQL})
    WHERE category IS NOT NULL AND name IS NOT NULL
      AND regexp_full_match(lines, '[0-9]{{1,12}}(\.[0-9]{{1,6}})? [A-Za-z/]+')
) measurement WHERE measurement.amount > middle * 10 OR measurement.amount * 10 < middle
"""


def spec_facets(spark: SparkSession, location: str) -> DataFrame:
    """Count products per category and specification value, for faceted search."""
    return spec_insights.spec_facets(read_catalog(spark, location))


SPEC_FACETS_SQL = f"""
SELECT category, head, name, lines, count(DISTINCT prodid) AS product_count,
       product_count / any_value(products) AS share
FROM (
    SELECT *, count(DISTINCT prodid) OVER (PARTITION BY category, head, name) AS products
    {CATEGORIZED_LINES_SQL} WHERE head IS NOT NULL AND name IS NOT NULL AND lines IS NOT NULL
) GROUP BY category, head, name, lines
"""


def approx_spec_cardinality(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct product and value counts per attribute, to help choose facets."""
    return spec_insights.estimate_attribute_cardinality(read_catalog(spark, location))


def product_listing_feed(spark: SparkSession, location: str) -> DataFrame:
    """Write a flat feed for listing pages to delimited files and read it back."""
    return write_listing_feed(
        read_catalog(spark, location), new_shared_path(spark, "feed")
    )


PRODUCT_LISTING_FEED_SQL = f"""
FROM ({PRODUCT_IDS_SQL})
NATURAL LEFT JOIN (SELECT prodid, product_name FROM ({STANDARD_DESCRIPTION_SQL}))
NATURAL LEFT JOIN (
    SELECT prodid, "full" AS image_url, s200 AS thumbnail_url FROM ({STANDARD_IMAGE_SQL})
)
NATURAL LEFT JOIN (
    SELECT prodid, min(lines) FILTER (name = 'Category') AS category,
           min(lines) FILTER (name = 'Maker') AS maker,
           min(lines) FILTER (name = 'Finish') AS finish,
           min(lines) FILTER (name = 'Room') AS room,
           min(lines) FILTER (name = 'Net Mass') AS net_mass,
           min(lines) FILTER (name = 'Guarantee') AS guarantee
    FROM (FROM ({MAIN_SPEC_ROWS_SQL})
          QUALIFY row_number() OVER (PARTITION BY prodid, name ORDER BY displayorder, lines) = 1)
    GROUP BY prodid
)
"""


def product_search_index(spark: SparkSession, location: str) -> DataFrame:
    """Write an inverted index of document display text to a table and read it back."""
    return write_search_index(
        read_catalog(spark, location), new_shared_path(spark, "search")
    ).read()


PRODUCT_SEARCH_INDEX_SQL = rf"""
SELECT term, prodid, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS product_count
FROM (
    SELECT prodid, lower(unnest(regexp_extract_all(text, '[\pL\pM\p{{Nd}}]+'))) AS term FROM (
        SELECT prodid, standard_desc AS text FROM ({STANDARD_DESCRIPTION_SQL})
        UNION ALL SELECT prodid, lines FROM ({MAIN_SPEC_ROWS_SQL})
        UNION ALL SELECT prodid, plain FROM cds_digcontent_links NATURAL JOIN ({SHOWN_TEXT_SQL})
                  WHERE prodid IS NOT NULL AND mediatypeid IN (4, 14)
    )
) GROUP BY term, prodid
"""


def similar_products(spark: SparkSession, location: str) -> DataFrame:
    """Find product pairs whose extended specifications have at least 80% similarity."""
    return similarity.similar_products(read_catalog(spark, location))


def withdrawn_product_replacements(spark: SparkSession, location: str) -> DataFrame:
    """Find the most similar redirect target for each product removed in the next catalog."""
    catalog = read_catalog(spark, location)
    next_catalog = read_next_catalog(spark, location)
    return find_replacement_products(catalog, next_catalog)


def identical_products(spark: SparkSession, location: str) -> DataFrame:
    """Group products with identical extended specifications to find likely duplicate listings."""
    return similarity.identical_products(read_catalog(spark, location))


IDENTICAL_PRODUCTS_SQL = f"""
SELECT prodid, min(prodid) OVER same AS group_id, count(*) OVER same AS group_size
FROM (
    SELECT prodid, list_sort(list(DISTINCT [head, name, lines])) AS line_set
    FROM ({EXT_SPEC_ROWS_SQL}) WHERE COLUMNS(*) IS NOT NULL GROUP BY prodid
) WINDOW same AS (PARTITION BY line_set) QUALIFY group_size > 1
"""


def product_families(spark: SparkSession, location: str) -> DataFrame:
    """Find product families: connected components of products linked by shared images."""
    return families.find_product_families(read_catalog(spark, location))


def category_prediction(spark: SparkSession, location: str) -> DataFrame:
    """Predict categories for uncategorized products and a 20% holdout set used for evaluation."""
    return propose_categories(
        read_catalog(spark, location), new_shared_path(spark, "model")
    ).predictions


def spec_template_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Group products into 20 clusters based on which extended attributes are populated."""
    return cluster_by_template(read_catalog(spark, location))


def spec_value_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """Suggest a value for each missing specification attribute, with evidence and confidence."""
    return suggest_values(read_catalog(spark, location))
