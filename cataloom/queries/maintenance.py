"""Maintenance jobs that write a modified copy of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloom.jobs.catalog_maintenance import (
    compact_vocabularies,
    extract_products,
    deduplicate_catalog,
    repair_mismatched_ids,
)
from cataloom.jobs.change_capture import apply_change_feed, write_change_feed
from cataloom.plans.staging import new_shared_path
from cataloom.sources.catalog import (
    read_catalog,
    read_next_catalog,
    read_table,
    write_catalog,
)
from cataloom.sources.schemas import CATALOG_TABLES, REQUESTS


def product_select(spark: SparkSession, location: str) -> DataFrame:
    """Extract a self-contained catalog of the requested products and return its row counts."""
    requests = read_table(spark, location, REQUESTS)
    return extract_products(
        read_catalog(spark, location), requests, new_shared_path(spark, "extract")
    )


PRODUCT_SELECT_SQL = """
WITH wanted AS (SELECT prodid FROM document_requests),
     links AS (FROM cds_digcontent_links SEMI JOIN wanted USING (prodid)),
     descriptions AS (FROM cds_stdnez SEMI JOIN wanted USING (prodid)),
     main_lines AS (FROM cds_mspecez SEMI JOIN wanted USING (prodid)),
     ext_lines AS (FROM cds_especez SEMI JOIN wanted USING (prodid)),
     assets AS (FROM cds_digcontent SEMI JOIN links USING (contentguid)),
     content AS (FROM cds_digcontent_data SEMI JOIN links USING (contentguid)),
     attributes AS (FROM cds_digcontent_meta SEMI JOIN links USING (contentguid)),
     attribute_values AS (FROM cds_digcontent_meta_valvoc SEMI JOIN attributes USING (metavalueid)),
     main_terms AS (FROM cds_mvocez WHERE id IN (SELECT unnest([hdrid, bodyid]) FROM main_lines)),
     ext_terms AS (
         FROM cds_evocez WHERE id IN (SELECT unnest([sectid, hdrid, bodyid]) FROM ext_lines)
     )
""" + " UNION ALL ".join(
    f"""
    SELECT '{schema.name}' AS table_name, (SELECT count(*) FROM {schema.name}) AS rows_in,
           (SELECT count(*) FROM {table}) AS rows_kept
    """ for table, schema in CATALOG_TABLES.items()
)


def catalog_deduplication(spark: SparkSession, location: str) -> DataFrame:
    """Write a deduplicated copy of the catalog and return its row counts."""
    catalog = read_catalog(spark, location).require()
    return deduplicate_catalog(catalog, new_shared_path(spark, "catalog"))


CATALOG_DEDUPLICATION_SQL = " UNION ALL ".join(f"""
    SELECT '{schema.name}' AS table_name, count(*) AS rows_in, count(DISTINCT whole) AS rows_kept
    FROM {schema.name} whole
    """ for schema in CATALOG_TABLES.values())


def vocabulary_compaction(spark: SparkSession, location: str) -> DataFrame:
    """Merge duplicate vocabulary terms, drop unused ones and return the old-to-new ID mapping."""
    return compact_vocabularies(
        read_catalog(spark, location), new_shared_path(spark, "compacted")
    )


VOCABULARY_COMPACTION_SQL = " UNION ALL ".join(
    f"""
    SELECT '{vocabulary}' AS vocabulary, id, CASE
        WHEN used AND only_text IS NOT NULL THEN min(id) OVER (PARTITION BY used, only_text)
        WHEN used THEN id
    END AS new_id
    FROM (
        SELECT id, IF(count(*) = 1, min(text), NULL) AS only_text,
               id IN (SELECT unnest([{id_columns}]) FROM {spec_table}) AS used
        FROM {terms_table} WHERE id IS NOT NULL GROUP BY id
    )
    """
    for vocabulary, terms_table, spec_table, id_columns in [
        ("main", "cds_mvocez", "cds_mspecez", "hdrid, bodyid"),
        ("ext", "cds_evocez", "cds_especez", "sectid, hdrid, bodyid"),
    ]
)


def near_miss_repair(spark: SparkSession, location: str) -> DataFrame:
    """Repair case and whitespace mismatches in IDs in a catalog copy and return the corrections."""
    return repair_mismatched_ids(
        read_catalog(spark, location), new_shared_path(spark, "repaired")
    )


NEAR_MISS_REPAIR_SQL = r"""
WITH cell AS (
    UNPIVOT (
        SELECT 'cds_digcontent_links' AS table_name, prodid, contentguid FROM cds_digcontent_links
        UNION ALL BY NAME SELECT 'cds_digcontent_meta' AS table_name, * FROM cds_digcontent_meta
        UNION ALL BY NAME SELECT 'cds_stdnez' AS table_name, * FROM cds_stdnez
        UNION ALL BY NAME SELECT 'cds_mspecez' AS table_name, * FROM cds_mspecez
        UNION ALL BY NAME SELECT 'cds_especez' AS table_name, * FROM cds_especez
    ) ON prodid, contentguid, metavalueid, sectid, hdrid, bodyid
    INTO NAME column_name VALUE given_id
), used AS (
    SELECT table_name, column_name, given_id, count(*) AS row_count,
           IF(column_name IN ('sectid', 'hdrid', 'bodyid'), table_name, column_name) AS kind
    FROM cell GROUP BY ALL
), candidate AS (
    SELECT kind, given_id AS id, sum(row_count) AS weight FROM used WHERE kind = 'prodid'
    GROUP BY ALL
    UNION SELECT 'contentguid', contentguid, 0 FROM cds_digcontent
    UNION SELECT 'contentguid', contentguid, 0 FROM cds_digcontent_data
    UNION SELECT 'metavalueid', metavalueid, 0 FROM cds_digcontent_meta_valvoc
    UNION SELECT 'cds_mspecez', id, 0 FROM cds_mvocez
    UNION SELECT 'cds_especez', id, 0 FROM cds_evocez
)
SELECT table_name, column_name, given_id,
       first(id ORDER BY used.kind <> 'prodid' AND id = given_id DESC, weight DESC, id) likely_id,
       row_count
FROM used JOIN candidate ON used.kind = candidate.kind
    AND lower(trim(given_id, e' \t\r\n')) = lower(trim(id, e' \t\r\n'))
GROUP BY ALL HAVING likely_id <> given_id
"""


def catalog_change_capture(spark: SparkSession, location: str) -> DataFrame:
    """Write and return the change feed between this catalog and the next, applying it to a copy."""
    catalog = read_catalog(spark, location)
    output_dir = new_shared_path(spark, "changes")
    change_feed = write_change_feed(
        catalog, read_next_catalog(spark, location), output_dir
    ).read()
    write_catalog(catalog, f"{output_dir}/catalog")
    apply_change_feed(change_feed, f"{output_dir}/catalog")
    return change_feed


CATALOG_CHANGE_CAPTURE_SQL = " UNION ALL ".join(f"""
    SELECT '{schema.name}' AS table_name,
           to_json(struct_pack({", ".join(sorted(schema.columns))}))::VARCHAR AS row_json,
           count(old) AS old_count, count(*) - count(old) AS new_count
    FROM (
        SELECT *, true AS old FROM {schema.name} UNION ALL BY NAME FROM {
            f"next_{schema.name}"
            if table == "content"
            else f"next_catalog WHERE table_name = '{schema.name}'"
        }
    ) GROUP BY row_json HAVING old_count <> new_count
    """ for table, schema in CATALOG_TABLES.items())
