"""Verify that each query with a reference SQL statement returns exactly the same rows as that SQL."""

import inspect
import re

import pytest

from cataloom.cli import get_named_queries
from tests.support import assert_matches_sql, get_physical_plan, session_settings

QUERIES = get_named_queries()
SQL_BY_QUERY = {
    name: text
    for name, query in QUERIES.items()
    if (text := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|NestedLoopJoin|SinglePartition|BatchEvalPython"
)

# Together, these queries cover every execution plan used only for large or skewed catalogs.
SIZE_DEPENDENT_QUERIES = [
    "catalog_repeated_keys",
    "change_impact",
    "content_version_history",
    "image_attribute_faults",
    "near_miss_ids",
    "near_miss_repair",
    "product_document_lookup",
    "product_documents",
    "product_search_index",
    "product_select",
    "rendition_order",
    "spec_conflicts",
    "spec_facets",
    "spec_gaps",
    "spec_measure_outliers",
    "stream_content_load",
    "stream_document_responses",
    "vocabulary_compaction",
    "widest_rendition",
]

SAMPLE_CATALOG_QUERIES = [
    "content_upsert",
    "identical_products",
    "json_merge",
    "near_miss_ids",
    "near_miss_repair",
    "product_documents",
    "product_downloads",
    "spec_gaps",
    "spec_measure_outliers",
    "xml_feature_pairs_cycled",
    "xml_lost_text",
]


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_dirty_catalog(spark, rough_location, name):
    result_df = QUERIES[name](spark, rough_location)
    assert_matches_sql(result_df, rough_location, SQL_BY_QUERY[name])
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result_df))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_catalog_plans(spark, rough_location, large_plans, name):
    assert_matches_sql(
        QUERIES[name](spark, rough_location), rough_location, SQL_BY_QUERY[name]
    )


@pytest.mark.parametrize("name", SAMPLE_CATALOG_QUERIES)
def test_matches_sql_on_sample_catalog(spark, sample_catalogs, name):
    catalog_path = str(sample_catalogs / "sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, catalog_path), catalog_path, SQL_BY_QUERY[name]
    )


@pytest.mark.parametrize(
    "name",
    [
        "product_documents",
        "stream_product_demand",
        "xml_feature_pairs_cycled",
        "json_merge",
    ],
)
def test_matches_sql_with_session_config_overrides(spark, rough_location, name):
    settings = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_settings(spark, settings):
        assert_matches_sql(
            QUERIES[name](spark, rough_location), rough_location, SQL_BY_QUERY[name]
        )
