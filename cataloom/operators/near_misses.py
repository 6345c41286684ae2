"""Find and repair ids that differ from another id only by case or surrounding whitespace.

Joins match ids exactly, so rows with such an id are missing from their intended document.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from cataloom.operators.specs import EXT_ROLES, MAIN_ROLES
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage_if_large
from cataloom.plans.windows import with_group_totals
from cataloom.sources.catalog import PRODUCT_TABLES, Catalog
from cataloom.sources.schemas import CATALOG_TABLES


class IdKind(NamedTuple):
    """The (table, column) pairs that reference one kind of id, and those that define it."""

    uses: list[tuple[str, str]]
    definitions: list[tuple[str, str]]


# No table defines product ids, so the most frequent variant is treated as canonical.
ID_KINDS = [
    IdKind([(table, "prodid") for table in PRODUCT_TABLES], []),
    IdKind(
        [("links", "contentguid"), ("attributes", "contentguid")],
        [("assets", "contentguid"), ("content", "contentguid")],
    ),
    IdKind([("attributes", "metavalueid")], [("attribute_values", "metavalueid")]),
    IdKind([("main_lines", column) for column in MAIN_ROLES], [("main_terms", "id")]),
    IdKind([("ext_lines", column) for column in EXT_ROLES], [("ext_terms", "id")]),
]

_ID_REFERENCES = [reference for kind in ID_KINDS for reference in kind.uses]
_ID_COLUMNS_BY_TABLE = {
    table: [column for ref_table, column in _ID_REFERENCES if ref_table == table]
    for table, _ in _ID_REFERENCES
}


def id_repairs(catalog: Catalog) -> DataFrame:
    """Return ``table_name, column_name, given_id, likely_id, row_count`` for each id to replace.

    Ids are variants of each other if they are equal after lowercasing and trimming spaces, tabs
    and line breaks. A product id maps to the variant with the most rows. Any other id is kept if
    it is defined, and otherwise maps to a defined variant. Ties go to the smallest id.

    Counts are partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    catalog.require()
    slots = range(max(len(kind.uses) for kind in ID_KINDS))
    slot_counts = array(*(count_if(col("slot") == slot) for slot in slots))
    variants_df = (
        union_all(_extract_id_occurrences(catalog, table) for table in CATALOG_TABLES)
        .where("id IS NOT NULL")
        .groupBy("kind", "id")
        .agg(
            slot_counts.alias("counts"),
            expr("count(slot) AS uses"),
            expr("count(*) AS mentions"),
        )
        .withColumn("folded", expr(r"lower(btrim(id, ' \t\r\n'))"))
    )
    has_no_defining_table = col("kind").isin(
        [i for i, kind in enumerate(ID_KINDS) if not kind.definitions]
    )
    rank = when(has_no_defining_table, -col("uses")).when(expr("mentions > uses"), 0)
    best_variant = F.min(when(rank.isNotNull(), struct(rank, "id")))
    reference_names = lit(
        [[[CATALOG_TABLES[t].name, name] for t, name in kind.uses] for kind in ID_KINDS]
    )
    return (
        with_group_totals(
            stage_if_large(variants_df), ["folded", "kind"], {"best": best_variant}
        )
        .where("id <> best.id AND mentions = uses")
        .selectExpr("*", "posexplode(counts) AS (slot, row_count)")
        .where("row_count > 0")
        .withColumn("use", reference_names[col("kind")][col("slot")])
        .selectExpr(
            "use[0] AS table_name",
            "use[1] AS column_name",
            "id AS given_id",
            "best.id AS likely_id",
            "row_count",
        )
    )


def apply_repairs(catalog: Catalog, repairs_df: DataFrame) -> tuple[Catalog, DataFrame]:
    """Apply :func:`id_repairs` output and return the repaired catalog and the affected rows.

    No rows are dropped or merged. Affected rows are reported as ``table_name``, ``row_json`` (the
    original row) and ``likely_ids`` (a map from column name to new value).
    """
    repaired_tables, affected_dfs = {}, []
    for table, columns in _ID_COLUMNS_BY_TABLE.items():
        df = _with_likely_ids(catalog, table, repairs_df)
        repaired_tables[table] = df.withColumns(
            {c: coalesce(f"likely_{c}", c) for c in columns}
        )
        map_entries = ", ".join(f"'{column}', likely_{column}" for column in columns)
        original_json = to_json(
            struct(*catalog[table].columns), {"ignoreNullFields": "false"}
        )
        affected_dfs.append(
            df.where(
                coalesce(*(f"likely_{column}" for column in columns)).isNotNull()
            ).select(
                lit(CATALOG_TABLES[table].name).alias("table_name"),
                original_json.alias("row_json"),
                expr(
                    f"map_filter(map({map_entries}), (name, id) -> id IS NOT NULL) AS likely_ids"
                ),
            )
        )
    return catalog.replace(**repaired_tables), union_all(affected_dfs)


def _extract_id_occurrences(catalog: Catalog, table: str) -> DataFrame:
    """Unpivot a table's id columns into ``kind, slot, id`` rows in a single scan.

    ``slot`` is the column's index in its kind's ``uses``, or null for a column that defines ids.
    """
    stack_args = [
        f"{kind_index}, {slot if slot < len(kind.uses) else 'int(NULL)'}, {column}"
        for kind_index, kind in enumerate(ID_KINDS)
        for slot, (source_table, column) in enumerate(kind.uses + kind.definitions)
        if source_table == table
    ]
    return catalog[table].selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (kind, slot, id)"
    )


def _with_likely_ids(catalog: Catalog, table: str, repairs_df: DataFrame) -> DataFrame:
    """Add ``likely_<column>`` for each id column of a table; null where no repair is needed.

    Each column's lookup is sized separately, so a column with few repairs avoids a shuffle.
    """
    df = catalog[table]
    table_repairs_df = repairs_df.where(col("table_name") == CATALOG_TABLES[table].name)
    for column in _ID_COLUMNS_BY_TABLE[table]:
        column_repairs_df = table_repairs_df.where(col("column_name") == column).select(
            "given_id", "likely_id"
        )
        lookup_df = stage_if_large(column_repairs_df.toDF(column, f"likely_{column}"))
        df = skew_join(df, lookup_df, column, "left")
    return df
