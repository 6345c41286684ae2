"""Data quality audits of the catalog's ids, images and XML."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloom.operators import asset_audits, key_audits
from cataloom.operators.images import build_image_renditions
from cataloom.queries.content import SHOWN_TEXT_SQL, XML_NODES_SQL
from cataloom.queries.images import ATTRIBUTE_VALUES_SQL, IMAGE_RENDITIONS_SQL
from cataloom.sources.catalog import read_catalog, read_table
from cataloom.sources.schemas import CATALOG_TABLES, DELIVERIES

_PRODUCT_COUNT_SQL = """(
    SELECT count(DISTINCT prodid) FROM cds_digcontent_links WHERE contentguid = finding.contentguid
) AS product_count"""


def catalog_scan(spark: SparkSession, location: str) -> DataFrame:
    """Compute per-column control totals for the ten tables, read with their declared schemas."""
    return key_audits.compute_control_totals(read_catalog(spark, location))


CATALOG_SCAN_SQL = " UNION ALL ".join(f"""
    SELECT '{schema.name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count("{column}") AS null_count, count(DISTINCT "{column}") AS distinct_count,
           coalesce(sum(strlen("{column}"::VARCHAR)), 0)::BIGINT AS total_bytes
    FROM {schema.name}
    """ for schema in CATALOG_TABLES.values() for column in schema.columns)


def catalog_integrity_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count rows dropped or multiplied in documents due to null, orphaned or duplicate join keys."""
    return key_audits.audit_referential_integrity(read_catalog(spark, location))


CATALOG_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(used) AS null_rows, count(used) FILTER (matches = 0) AS orphan_rows,
           count(*) FILTER (matches > 1) AS multiplied_rows,
           count(DISTINCT used) FILTER (matches = 0) AS orphan_values
    FROM (SELECT used, (SELECT count(*) FROM {parent_table} WHERE {parent_key} = used) AS matches
          FROM (SELECT {column} AS used FROM {table}))
    """
    for table, foreign_keys, parent_table, parent_key in [
        ("cds_digcontent_links", ["contentguid"], "cds_digcontent", "contentguid"),
        ("cds_digcontent_meta", ["contentguid"], "cds_digcontent", "contentguid"),
        ("cds_digcontent_data", ["contentguid"], "cds_digcontent", "contentguid"),
        (
            "cds_digcontent_meta",
            ["metavalueid"],
            "cds_digcontent_meta_valvoc",
            "metavalueid",
        ),
        ("cds_mspecez", ["hdrid", "bodyid"], "cds_mvocez", "id"),
        ("cds_especez", ["sectid", "hdrid", "bodyid"], "cds_evocez", "id"),
    ]
    for column in foreign_keys
)


def catalog_repeated_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate keys, distinguishing exact duplicates from conflicting rows."""
    return key_audits.find_duplicate_keys(read_catalog(spark, location))


CATALOG_REPEATED_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {first_key} AS key_1, {second_key}::VARCHAR AS key_2,
           count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
    FROM {table} whole_row WHERE key_1 IS NOT NULL AND key_2 IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
    """
    for table, first_key, second_key in [
        ("cds_digcontent", "contentguid", "''"),
        ("cds_digcontent_links", "prodid", "contentguid"),
        ("cds_digcontent_meta", "contentguid", "metaatrid"),
        ("cds_digcontent_meta_valvoc", "metavalueid", "''"),
        ("cds_stdnez", "prodid", "''"),
        ("cds_mvocez", "id", "''"),
        ("cds_evocez", "id", "''"),
    ]
)


def near_miss_ids(spark: SparkSession, location: str) -> DataFrame:
    """Find product and asset ids that are likely case or whitespace variants of another id."""
    return key_audits.near_miss_ids(read_catalog(spark, location))


NEAR_MISS_IDS_SQL = r"""
WITH used AS (
    SELECT 'product' AS kind, prodid AS id, count(*) AS row_count FROM (
        FROM cds_digcontent_links UNION ALL BY NAME FROM cds_stdnez
        UNION ALL BY NAME FROM cds_mspecez UNION ALL BY NAME FROM cds_especez
    ) GROUP BY prodid
    UNION ALL SELECT 'asset', contentguid, count(*) FROM cds_digcontent_links GROUP BY contentguid
), candidate AS (
    FROM used WHERE kind = 'product'
    UNION FROM (SELECT 'asset' AS kind, contentguid AS id FROM cds_digcontent)
          NATURAL LEFT JOIN used
)
SELECT used.kind, used.id, first(other.id ORDER BY other.row_count DESC, other.id) AS likely_id,
       used.row_count
FROM used JOIN candidate other ON used.kind = other.kind
    AND upper(trim(used.id, e' \t\r\n')) = upper(trim(other.id, e' \t\r\n'))
GROUP BY ALL
HAVING likely_id <> used.id AND (used.kind = 'product' OR NOT bool_or(other.id = used.id))
"""


def change_impact(spark: SparkSession, location: str) -> DataFrame:
    """Count the products that would be affected by a change to each shared asset or term."""
    return key_audits.change_impact(read_catalog(spark, location))


CHANGE_IMPACT_SQL = """
SELECT kind, id, count(DISTINCT prodid) AS product_count
FROM (
    SELECT 'asset' AS kind, contentguid AS id, prodid FROM cds_digcontent_links
    UNION ALL SELECT 'main_term', unnest([hdrid, bodyid]), prodid FROM cds_mspecez
    UNION ALL SELECT 'ext_term', unnest([sectid, hdrid, bodyid]), prodid FROM cds_especez
) WHERE id IS NOT NULL GROUP BY ALL HAVING product_count > 1
"""


def content_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the registry, download folder and store to find what to fetch, load or clean up."""
    deliveries_df = read_table(spark, location, DELIVERIES)
    return asset_audits.reconcile_content(read_catalog(spark, location), deliveries_df)


CONTENT_RECONCILIATION_SQL = rf"""
SELECT *, {_PRODUCT_COUNT_SQL} FROM (
    SELECT contentguid, bool_or(place = 1) AS registered, bool_or(place = 2) AS delivered,
           bool_or(place = 3) AS stored
    FROM (
        SELECT contentguid, 1 AS place FROM cds_digcontent WHERE mediatypeid IN (4, 5, 10, 14)
        UNION ALL SELECT nullif(regexp_extract(path,
            '^(?:MARKETING_TEXT|KEY_SELLING_POINTS|WHATS_IN_THE_BOX|PRODUCT_FEATURES)'
            || '/([^/]+)\.xml$',
            1), ''), 2 FROM content_files
        UNION ALL SELECT contentguid, 3 FROM cds_digcontent_data
    ) WHERE contentguid IS NOT NULL GROUP BY contentguid
) finding
"""


def image_attribute_faults(spark: SparkSession, location: str) -> DataFrame:
    """Find image assets whose attributes cause dropped rows, null values or duplicates."""
    return asset_audits.image_attribute_faults(read_catalog(spark, location))


IMAGE_ATTRIBUTE_FAULTS_SQL = f"""
SELECT *, {_PRODUCT_COUNT_SQL} FROM (
    SELECT contentguid, metaatrid, CASE
        WHEN count(stated) = 0 THEN 'missing'
        WHEN count(decoded) = 0 THEN 'unknown_value'
        WHEN metaatrid <> 8 AND bool_or(text IS NOT NULL AND number IS NULL) THEN 'not_integer'
        WHEN bool_or(text IS NULL) THEN 'null_value'
        WHEN count(decoded) > 1 THEN 'several_values'
    END AS fault
    FROM (SELECT DISTINCT contentguid, unnest([3, 4, 7, 8]) AS metaatrid
          FROM cds_digcontent WHERE mediatypeid = 15 AND contentguid IS NOT NULL)
    NATURAL LEFT JOIN (SELECT DISTINCT contentguid, metaatrid, 1 AS stated FROM cds_digcontent_meta)
    NATURAL LEFT JOIN (SELECT *, 1 AS decoded FROM ({ATTRIBUTE_VALUES_SQL}))
    GROUP BY contentguid, metaatrid
) finding WHERE fault IS NOT NULL
"""


def missing_thumbnails(spark: SparkSession, location: str) -> DataFrame:
    """Find the thumbnails that must be generated before an image can appear in its gallery."""
    return asset_audits.find_missing_thumbnails(
        build_image_renditions(read_catalog(spark, location))
    )


MISSING_THUMBNAILS_SQL = f"""
SELECT prodid, imageid, missing_width, source_width, source_url
FROM (
    SELECT prodid, imageid, list(width) AS widths, max(width) AS source_width,
           min(url) FILTER (is_widest) AS source_url, unnest([75, 200]) AS missing_width
    FROM (SELECT *, width = max(width) OVER (PARTITION BY prodid, imageid) AS is_widest
          FROM ({IMAGE_RENDITIONS_SQL}) WHERE imageid IS NOT NULL)
    GROUP BY prodid, imageid
) WHERE NOT list_contains(widths, missing_width)
"""


def unparsable_content(spark: SparkSession, location: str) -> DataFrame:
    """Find stored documents that yield no text because their XML is null or malformed."""
    return asset_audits.unparsable_content(read_catalog(spark, location))


UNPARSABLE_CONTENT_SQL = f"""
SELECT contentguid, mediatypeid, IF(content IS NULL, 'null_content', 'bad_xml') AS problem,
       {_PRODUCT_COUNT_SQL}
FROM cds_digcontent_data finding ANTI JOIN ({XML_NODES_SQL}) USING (contentguid)
WHERE mediatypeid IN (4, 5, 10, 14)
"""


def feature_pairing_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find feature documents where positional pairing can match a name to the wrong text."""
    return asset_audits.audit_feature_pairing(read_catalog(spark, location))


FEATURE_PAIRING_AUDIT_SQL = f"""
WITH item AS (
    SELECT contentguid, item, count(text) FILTER (path = '/body/ul/li/strong') AS names,
           count(text) FILTER (path = '/body/ul/li') AS texts
    FROM (
        SELECT *, count_if(path = '/body/ul/li' AND text IS NULL)
                  OVER (PARTITION BY contentguid ORDER BY n) - 1 AS item
        FROM ({XML_NODES_SQL}) WHERE mediatypeid = 14
    ) WHERE item >= 0 GROUP BY ALL
)
SELECT *, {_PRODUCT_COUNT_SQL} FROM (
    SELECT contentguid, count(*)::INT AS item_count, sum(names)::INT AS name_count,
           sum(texts)::INT AS text_count,
           (min(item) FILTER (names <> 1 OR texts <> 1))::INT AS first_irregular
    FROM item GROUP BY contentguid
) finding WHERE first_irregular IS NOT NULL
"""


def xml_lost_text(spark: SparkSession, location: str) -> DataFrame:
    """Find stored documents whose markup causes text to be omitted from product documents."""
    return asset_audits.find_unrendered_text(read_catalog(spark, location))


XML_LOST_TEXT_SQL = rf"""
SELECT *, {_PRODUCT_COUNT_SQL} FROM (
    SELECT contentguid, mediatypeid, sum(IF(kept, 0, chars))::BIGINT AS total_chars,
           sum(IF(kept, chars, 0))::BIGINT AS kept_chars
    FROM (
        SELECT *, length(regexp_replace(text, '[ \t\r\n]', '', 'g')) AS chars FROM (
            SELECT contentguid, mediatypeid, text, false AS kept FROM ({XML_NODES_SQL})
            UNION ALL SELECT contentguid, mediatypeid, plain, true FROM ({SHOWN_TEXT_SQL})
        )
    ) WHERE mediatypeid IN (4, 5, 10, 14) GROUP BY ALL
) finding WHERE kept_chars < total_chars
"""
