"""Compares two versions of a catalog to find the products whose documents may have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from cataloom.codes import IMAGE, XML_TYPES
from cataloom.operators.content import filter_media_types
from cataloom.operators.images import get_image_attributes
from cataloom.operators.selection import ASSET_TABLES, find_linked_products
from cataloom.operators.vocabulary import VOCABULARIES
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import bloom_filter_join
from cataloom.plans.staging import stage, stage_if_large
from cataloom.sources.catalog import PRODUCT_TABLES, Catalog

# The join key that links each table's rows to a document.
_TABLE_KEYS = {
    **dict.fromkeys(PRODUCT_TABLES, "prodid"),
    **dict.fromkeys(ASSET_TABLES, "contentguid"),
    "attribute_values": "metavalueid",
    "main_terms": "id",
    "ext_terms": "id",
}


def changed_keys(before: Catalog, after: Catalog) -> DataFrame:
    """Return ``table, key`` for keys with inserted, deleted or updated rows, counting duplicates.

    Instead of joining rows, this sums their 64-bit hashes per key with the old hashes negated.
    Each task shuffles one small row per key, and an unchanged key sums to zero.
    """

    def compute_signed_hashes(df: DataFrame, table: str, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in df.columns)
        return df.selectExpr(
            f"'{table}' AS table",
            f"{_TABLE_KEYS[table]} AS key",
            f"xxhash64({hash_inputs}) AS hash",
            f"{sign} AS sign",
        )

    hashes = union_all(
        compute_signed_hashes(catalog[table], table, sign)
        for catalog, sign in [(before.require(), -1), (after.require(), 1)]
        for table in _TABLE_KEYS
    )
    # Sum the high and low 32 bits separately to avoid overflow.
    sum_exprs = [
        expr("sum(sign * (hash >> 32)) high"),
        expr("sum(sign * (hash << 32 >> 32)) low"),
    ]
    sums = hashes.where("key IS NOT NULL").groupBy("table", "key").agg(*sum_exprs)
    return sums.where("high <> 0 OR low <> 0").select("table", "key")


def find_changed_products(before: Catalog, after: Catalog) -> DataFrame:
    """Return the distinct ``prodid`` values that have a changed row or use a changed asset or term.

    Includes added and removed products. Every other product has the same document in both versions.
    """
    changes = stage(
        changed_keys(
            _filter_to_rendered_types(before), _filter_to_rendered_types(after)
        )
    )

    def get_table_changes(table: str, column: str) -> DataFrame:
        return changes.where(col("table") == table).select(col("key").alias(column))

    def find_affected_rows(table: str, column: str, referenced_table: str) -> DataFrame:
        return bloom_filter_join(
            after[table],
            get_table_changes(referenced_table, column),
            column,
            "left_semi",
        )

    assets = [get_table_changes(table, "contentguid") for table in ASSET_TABLES]
    assets.append(
        find_affected_rows("attributes", "metavalueid", "attribute_values").select(
            "contentguid"
        )
    )

    products = [get_table_changes(table, "prodid") for table in PRODUCT_TABLES]
    products.append(
        find_linked_products(after, stage_if_large(union_all(assets).distinct()))
    )
    for terms_table, lines_table, term_columns in VOCABULARIES.values():
        products += [
            find_affected_rows(lines_table, column, terms_table).select("prodid")
            for column in term_columns
        ]
    return union_all(products).dropna().distinct()


def _filter_to_rendered_types(catalog: Catalog) -> Catalog:
    """Filter the catalog to the asset and attribute types that are rendered in documents."""
    return catalog.require().replace(
        assets=filter_media_types(catalog.assets, [IMAGE]),
        attributes=get_image_attributes(catalog),
        content=filter_media_types(catalog.content, XML_TYPES),
    )
