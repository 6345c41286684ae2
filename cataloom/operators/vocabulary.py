"""Compacts the specification vocabularies without changing any decoded line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from cataloom.operators.specs import EXT_ROLES, MAIN_ROLES, get_referenced_term_ids
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage_if_large
from cataloom.plans.windows import with_group_totals
from cataloom.sources.catalog import Catalog

# Vocabulary name -> (terms table, lines table, term id columns of the lines table).
VOCABULARIES = {
    "main": ("main_terms", "main_lines", MAIN_ROLES),
    "ext": ("ext_terms", "ext_lines", EXT_ROLES),
}


def term_mapping(catalog: Catalog) -> DataFrame:
    """Return ``vocabulary, id, new_id``, where ``new_id`` is the canonical id, or null if unused.

    Used ids with the same text map to the smallest id. An id with multiple rows or null text maps
    to itself, because merging it would change how often a line appears.
    """
    occurrences = []
    for vocabulary, (terms, lines, roles) in VOCABULARIES.items():
        label = f"'{vocabulary}' AS vocabulary"
        used_ids = get_referenced_term_ids(catalog[lines], roles)
        occurrences.append(
            catalog[terms].selectExpr("id", label, "text", "true AS defined")
        )
        occurrences.append(used_ids.selectExpr("id", label, "true AS used"))
    ids = (
        union_all(occurrences)
        .where("id IS NOT NULL")
        .groupBy("id", "vocabulary")
        .agg(
            expr("count(defined) AS definitions"),
            expr("count(used) > 0 AS used"),
            expr(
                "IF(count(used) > 0 AND count(defined) = 1, min(text), NULL) AS mergeable_text"
            ),
        )
        .where("definitions > 0")
    )
    # Key unmergeable terms by id to avoid one large null group. The aggregation ignores them.
    grouped = stage_if_large(ids.withColumn("group", coalesce("mergeable_text", "id")))
    aggregations = {"smallest": expr("min(IF(mergeable_text IS NULL, NULL, id))")}
    new_id = "CASE WHEN mergeable_text IS NOT NULL THEN smallest WHEN used THEN id END AS new_id"
    with_min_id = with_group_totals(grouped, ["group", "vocabulary"], aggregations)
    return with_min_id.selectExpr("vocabulary", "id", new_id)


def apply_term_mapping(catalog: Catalog, mapping: DataFrame) -> Catalog:
    """Return the catalog with only canonical terms, and with lines remapped to their ids."""
    tables = {}
    for vocabulary, (terms, lines, roles) in VOCABULARIES.items():
        id_map = mapping.where(f"vocabulary = '{vocabulary}'")
        tables[terms] = skew_join(
            catalog[terms], id_map.where("id = new_id"), "id", "left_semi"
        )
        remapped = stage_if_large(id_map.where("id <> new_id"))
        df = catalog[lines]
        for column in roles:
            joined = skew_join(
                df, remapped.selectExpr(f"id AS {column}", "new_id"), column, "left"
            )
            df = joined.withColumn(column, coalesce("new_id", column)).drop("new_id")
        tables[lines] = df
    return catalog.replace(**tables)
