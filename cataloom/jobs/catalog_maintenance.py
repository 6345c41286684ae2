"""Catalog maintenance jobs: subsetting, deduplication, vocabulary compaction and id repair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cataloom.operators.near_misses import apply_repairs, id_repairs
from cataloom.operators.selection import ProductIds, select_products
from cataloom.operators.specs import SPEC_TABLES
from cataloom.operators.vocabulary import apply_term_mapping, term_mapping
from cataloom.plans.bloom import split_by_bloom_filter
from cataloom.plans.concurrency import map_concurrently
from cataloom.plans.reshape import create_literal_table, union_all
from cataloom.plans.sizing import is_small
from cataloom.plans.staging import stage, staging_scope
from cataloom.sources.catalog import Catalog, write_catalog
from cataloom.sources.schemas import CATALOG_TABLES, TableSchema
from cataloom.sources.tables import Table

TERM_MAPPING = TableSchema(
    "term_mapping", {"vocabulary": "string", "id": "string", "new_id": "string"}
)
ID_REPAIRS = TableSchema(
    "id_repairs",
    dict.fromkeys(["table_name", "column_name", "given_id", "likely_id"], "string")
    | {"row_count": "bigint"},
)
REPAIRED_ROWS = TableSchema(
    "repaired_rows",
    {"table_name": "string", "row_json": "string", "likely_ids": "map<string,string>"},
)


def extract_products(catalog: Catalog, ids: ProductIds, target: str) -> DataFrame:
    """Write a self-contained catalog of the given products, such as one shop's product range.

    Returns ``table_name, rows_in, rows_kept`` for the ten tables.
    """
    with staging_scope(catalog.spark):
        return _compare_row_counts(
            catalog, write_catalog(select_products(catalog, ids), target)
        )


def deduplicate_catalog(catalog: Catalog, target: str) -> DataFrame:
    """Write the catalog without exact duplicate rows, which cause repeated spec lines and pictures.

    Rows with the same key but different values are all kept, since they need manual review.
    Returns ``table_name, rows_in, rows_kept`` for the ten tables.
    """
    tables = {table: catalog[table] for table in CATALOG_TABLES if table != "content"}
    with staging_scope(catalog.spark):
        deduplicated = dict(
            zip(
                tables,
                map_concurrently(catalog.spark, _deduplicate_rows, tables.values()),
            )
        )
        return _compare_row_counts(
            catalog, write_catalog(catalog.replace(**deduplicated), target)
        )


def compact_vocabularies(catalog: Catalog, target: str) -> DataFrame:
    """Write both vocabularies without unused or duplicate terms, and remap both spec line tables.

    If ``target`` is the catalog's own folder, the four existing tables are replaced atomically.
    Returns the mapping from old to new ids, which is also saved in ``target`` as ``TERM_MAPPING``.
    """
    mapping = Table(catalog.spark, target, TERM_MAPPING)
    with staging_scope(catalog.spark):
        mapping.replace(term_mapping(catalog.require(*SPEC_TABLES)))
        write_catalog(apply_term_mapping(catalog, mapping.read()), target, *SPEC_TABLES)
    return mapping.read()


def repair_mismatched_ids(catalog: Catalog, target: str) -> DataFrame:
    """Repair ids that fail to match only because of case or whitespace, and write the catalog.

    Also writes two audit tables to ``target``: ``REPAIRED_ROWS``, the original of each changed row
    to send back to the supplier, and ``ID_REPAIRS``, the replaced values, which is returned. The
    catalog is written last, so it is never committed without its audit tables.
    """
    repairs = Table(catalog.spark, target, ID_REPAIRS)
    with staging_scope(catalog.spark):
        repairs.replace(id_repairs(catalog))
        repaired_catalog, affected_rows = apply_repairs(catalog, repairs.read())
        Table(catalog.spark, target, REPAIRED_ROWS).replace(affected_rows)
        write_catalog(repaired_catalog, target)
    return repairs.read()


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    """The distinct rows. Hashes are compared first, so that only rows that may repeat move."""
    if is_small(rows):
        return rows.distinct()
    hashed = rows.withColumn("_hash", F.hash(*rows.columns))
    # Repartition first: partial aggregation before the shuffle would not reduce the data.
    hash_counts = hashed.select("_hash").repartition("_hash").groupBy("_hash").count()
    duplicate_hashes = stage(hash_counts.where("count > 1").select("_hash"))
    unique, candidates = split_by_bloom_filter(hashed, duplicate_hashes, ["_hash"])
    if unique is None:
        unique, candidates = (
            hashed.join(duplicate_hashes, "_hash", how) for how in ("anti", "semi")
        )
    return unique.drop("_hash").unionByName(candidates.drop("_hash").distinct())


def _compare_row_counts(given: Catalog, kept: Catalog) -> DataFrame:
    table_names = [(schema.name,) for schema in CATALOG_TABLES.values()]
    tagged_dfs = [
        catalog[table].selectExpr(f"'{schema.name}' AS table_name", f"true AS {side}")
        for side, catalog in {"given": given, "kept": kept}.items()
        for table, schema in CATALOG_TABLES.items()
    ]
    return (
        union_all(
            [
                *tagged_dfs,
                create_literal_table(given.spark, table_names, "table_name string"),
            ]
        )
        .groupBy("table_name")
        .agg(expr("count(given) AS rows_in"), expr("count(kept) AS rows_kept"))
    )
