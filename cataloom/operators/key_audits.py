"""Audit keys that silently drop or duplicate document rows, and ids shared between products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, get, lit

from cataloom.operators.specs import EXT_ROLES, MAIN_ROLES
from cataloom.plans.reshape import create_literal_table, union_all
from cataloom.plans.skew import split_by_hot_keys
from cataloom.plans.staging import stage_if_large
from cataloom.plans.windows import with_group_totals
from cataloom.sources.catalog import PRODUCT_TABLES, Catalog
from cataloom.sources.schemas import CATALOG_TABLES

# Maps each foreign key (table, column) to the table it references.
FOREIGN_KEYS = {
    ("links", "contentguid"): "assets",
    ("attributes", "contentguid"): "assets",
    ("attributes", "metavalueid"): "attribute_values",
    ("content", "contentguid"): "assets",
    **{("main_lines", column): "main_terms" for column in MAIN_ROLES},
    **{("ext_lines", column): "ext_terms" for column in EXT_ROLES},
}

# The intended primary key of each table. Uniqueness is not enforced.
INTENDED_KEYS = {
    "assets": ("contentguid",),
    "links": ("prodid", "contentguid"),
    "attributes": ("contentguid", "metaatrid"),
    "attribute_values": ("metavalueid",),
    "descriptions": ("prodid",),
    "main_terms": ("id",),
    "ext_terms": ("id",),
}

# Maps each kind of id that products can share to the table and columns that reference it.
SHARED_IDS = {
    "asset": ("links", ("contentguid",)),
    "main_term": ("main_lines", tuple(MAIN_ROLES)),
    "ext_term": ("ext_lines", tuple(EXT_ROLES)),
}


def compute_control_totals(catalog: Catalog) -> DataFrame:
    """Count rows, nulls, distinct values and bytes per column to reconcile copies of a catalog."""
    catalog.require()
    columns = [
        (table, name)
        for table, schema in CATALOG_TABLES.items()
        for name in schema.columns
    ]
    return _aggregate_by_column(
        _count_values(catalog, columns),
        columns,
        "sum(copies) AS row_count",
        "sum(IF(value IS NULL, copies, 0)) AS null_count",
        "count(value) AS distinct_count",
        "sum(octet_length(value) * copies) AS total_bytes",
    )


def audit_referential_integrity(catalog: Catalog) -> DataFrame:
    """For each foreign key, count the rows whose id is null, orphaned or defined more than once.

    Both sides are aggregated to one row per id before the join, so hot keys do not cause skew.
    """
    columns = list(FOREIGN_KEYS)
    targets = list(FOREIGN_KEYS.values())
    catalog.require(*(table for table, _ in columns), *targets)
    reference_counts_df = _count_values(catalog, columns).withColumn(
        "target", get(lit(targets), "place")
    )
    target_keys_df = union_all(
        catalog[target].selectExpr(
            f"'{target}' AS target", f"{INTENDED_KEYS[target][0]} AS value"
        )
        for target in sorted(set(targets))
    )
    target_counts_df = target_keys_df.groupBy("value", "target").agg(
        expr("count(*) AS definitions")
    )
    is_orphan = "value IS NOT NULL AND definitions IS NULL"
    return _aggregate_by_column(
        reference_counts_df.join(target_counts_df, ["value", "target"], "left"),
        columns,
        "sum(copies) AS row_count",
        "sum(IF(value IS NULL, copies, 0)) AS null_rows",
        f"sum(IF({is_orphan}, copies, 0)) AS orphan_rows",
        "sum(IF(definitions > 1, copies, 0)) AS multiplied_rows",
        f"count_if({is_orphan}) AS orphan_values",
    )


def find_duplicate_keys(catalog: Catalog) -> DataFrame:
    """Find duplicate primary keys; ``distinct_rows`` is 1 when the rows are exact duplicates.

    Most keys are unique, so rows are counted first and only those with duplicate keys are compared.
    """
    catalog.require(*INTENDED_KEYS)

    def normalize_schema(table: str) -> DataFrame:
        first_key, second_key = (*INTENDED_KEYS[table], "''")[:2]
        non_key_columns = [
            column
            for column in catalog[table].columns
            if column not in INTENDED_KEYS[table]
        ]
        return catalog[table].selectExpr(
            f"'{CATALOG_TABLES[table].name}' AS table_name",
            f"{first_key} AS key_1",
            f"CAST({second_key} AS string) AS key_2",
            *(
                f"CAST({column} AS string) AS other_{i}"
                for i, column in enumerate(non_key_columns)
            ),
        )

    combined_df = union_all(map(normalize_schema, INTENDED_KEYS)).dropna(
        subset=["key_1", "key_2"]
    )
    return (
        with_group_totals(
            combined_df, ["key_1", "key_2", "table_name"], {"row_count": count("*")}
        )
        .where("row_count > 1")
        .distinct()
        .groupBy("table_name", "key_1", "key_2", "row_count")
        .agg(expr("count(*) AS distinct_rows"))
    )


def near_miss_ids(catalog: Catalog) -> DataFrame:
    """Return ``kind, id, likely_id, row_count`` for ids that differ only by case or whitespace.

    Joins match ids exactly, so rows with such an id are missing from their intended document.
    For ``asset``, ``id`` is linked but not registered and ``likely_id`` is a registered variant.
    For ``product``, ``likely_id`` is the variant with the most rows. Ties go to the smallest id.
    """
    catalog.require("assets", *PRODUCT_TABLES)
    occurrence_dfs = [
        catalog.assets.selectExpr(
            "'asset' AS kind", "contentguid AS id", "true AS registered"
        ),
        catalog.links.selectExpr(
            "'asset' AS kind", "contentguid AS id", "true AS used"
        ),
        *(
            catalog[table].selectExpr(
                "'product' AS kind", "prodid AS id", "true AS used"
            )
            for table in PRODUCT_TABLES
        ),
    ]
    variants_df = (
        union_all(occurrence_dfs)
        .where("id IS NOT NULL")
        .groupBy("kind", "id")
        .agg(
            expr("count(used) AS row_count"),
            expr("count(registered) > 0 AS registered"),
        )
        .withColumn("folded", expr(r"upper(btrim(id, ' \t\r\n'))"))
    )
    best_variant = expr(
        "min(IF(registered OR kind = 'product', struct(-row_count, id), NULL))"
    )
    return (
        with_group_totals(
            stage_if_large(variants_df), ["folded", "kind"], {"best": best_variant}
        )
        .where("id <> best.id AND NOT registered")
        .selectExpr("kind", "id", "best.id AS likely_id", "row_count")
    )


def change_impact(catalog: Catalog, min_products: int = 2) -> DataFrame:
    """Return ``kind, id, product_count`` for assets and terms used by at least ``min_products``."""
    catalog.require(*(table for table, _ in SHARED_IDS.values()))
    references_df = union_all(
        _deduplicate_ids_per_product(catalog[table], columns).withColumn(
            "kind", lit(kind)
        )
        for kind, (table, columns) in SHARED_IDS.items()
    )
    counts_df = references_df.groupBy("kind", "id").agg(
        expr("count(*) AS product_count")
    )
    return counts_df.where(col("product_count") >= min_products)


def _deduplicate_ids_per_product(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each non-null ``id`` in ``columns`` once per product that references it.

    Small per-product sets are much faster than a global ``distinct``, which only hot keys need.
    """
    regular_df, hot_df = split_by_hot_keys(df.where("prodid IS NOT NULL"), ["prodid"])
    collect_sets_sql = ", ".join(f"collect_set({column})" for column in columns)
    ids_df = (
        regular_df.repartition("prodid")
        .groupBy("prodid")
        .agg(expr(f"explode(array_distinct(concat({collect_sets_sql}))) AS id"))
    )
    if hot_df is not None:
        exploded_df = hot_df.selectExpr(
            "prodid", f"explode(array({', '.join(columns)})) AS id"
        )
        ids_df = ids_df.unionByName(exploded_df.dropna().distinct())
    return ids_df.select("id")


def _count_values(catalog: Catalog, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Count value frequencies for each (table, column) pair, scanning each table once.

    Returns ``place`` (the pair's index in ``columns``), ``value`` and ``copies`` (its frequency).
    """
    stack_args_by_table: dict[str, list[str]] = {}
    for index, (table, column) in enumerate(columns):
        stack_args_by_table.setdefault(table, []).append(
            f"{index}, CAST({column} AS string)"
        )
    values_df = union_all(
        catalog[table].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, value)"
        )
        for table, stack_args in stack_args_by_table.items()
    )
    return values_df.groupBy("place", "value").agg(expr("count(*) AS copies"))


def _aggregate_by_column(
    counts_df: DataFrame, columns: Sequence[tuple[str, str]], *agg_exprs: str
) -> DataFrame:
    """Aggregate :func:`_count_values` output per ``table_name, column_name``; 0 if it has no rows."""
    column_names_df = create_literal_table(
        counts_df.sparkSession,
        [
            (index, CATALOG_TABLES[table].name, name)
            for index, (table, name) in enumerate(columns)
        ],
        "place int, table_name string, column_name string",
    )
    totals_df = counts_df.groupBy("place").agg(*map(expr, agg_exprs))
    return column_names_df.join(totals_df, "place", "left").drop("place").fillna(0)
