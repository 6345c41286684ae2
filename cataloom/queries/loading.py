"""Queries that ingest delivered files into the content store and the download store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloom.jobs.content_store import ContentStore
from cataloom.jobs.download_store import DownloadStore
from cataloom.operators import deliveries
from cataloom.plans.reshape import create_literal_table
from cataloom.plans.staging import new_shared_path
from cataloom.queries.content import XML_NODES_SQL
from cataloom.sources.catalog import read_catalog, read_table
from cataloom.sources.schemas import DELIVERIES

_STORED_COLUMNS = ("contentguid", "mediatypeid", "content")


def build_store_sql(store_sql: str, query: str) -> str:
    """Build SQL that runs ``query`` with ``store_sql`` substituted for the content table."""
    return f"""
    WITH other_store AS ({store_sql})
    FROM (WITH cds_digcontent_data AS (FROM other_store) FROM ({query}))
    """


def content_manifest(spark: SparkSession, location: str) -> DataFrame:
    """List the XML files expected by the asset registry, with their paths."""
    return deliveries.build_content_manifest(read_catalog(spark, location).assets)


CONTENT_MANIFEST_SQL = """
SELECT DISTINCT contentguid, mediatypeid, directory || '/' || contentguid || '.xml' AS path
FROM cds_digcontent NATURAL JOIN (
    VALUES (4, 'MARKETING_TEXT'), (5, 'KEY_SELLING_POINTS'), (10, 'WHATS_IN_THE_BOX'),
           (14, 'PRODUCT_FEATURES')
) directories(mediatypeid, directory)
"""

# Each delivered file with its decoded text and validation error, if any.
CHECKED_FILES_SQL = rf"""
WITH decoded AS (SELECT *, try(decode(file_bytes)) AS text FROM content_files)
SELECT * EXCLUDE (text),
       regexp_replace(text, '^\x{{FEFF}}?(<\?xml\s[^>]*\?>)?', '') AS content, CASE
    WHEN octet_length(file_bytes) = 0 THEN 'missing_or_empty'
    WHEN text IS NULL THEN 'bad_utf8'
    WHEN delivery_id NOT IN (SELECT contentguid FROM ({
        build_store_sql(
            "SELECT delivery_id AS contentguid, 0 AS mediatypeid, text AS content FROM decoded",
            XML_NODES_SQL,
        )
    })) THEN 'bad_xml'
END AS fault
FROM decoded
"""

NEWEST_PER_PATH_SQL = """
QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, delivery_id DESC) = 1
"""


def content_validate(spark: SparkSession, location: str) -> DataFrame:
    """Validate each expected XML file and return its content or rejection reason."""
    assets = read_catalog(spark, location).assets
    files = deliveries.validate_files(assets, read_table(spark, location, DELIVERIES))
    return files.select(*_STORED_COLUMNS, "reject_reason")


CONTENT_VALIDATE_SQL = f"""
WITH checked AS (
    SELECT contentguid, mediatypeid, content, CASE
        WHEN contentguid IS NULL OR length(contentguid) > 36 THEN 'bad_key'
        WHEN delivery_id IS NULL THEN 'missing_or_empty'
        ELSE fault
    END AS fault
    FROM ({CONTENT_MANIFEST_SQL})
    LEFT JOIN (FROM ({CHECKED_FILES_SQL}) {NEWEST_PER_PATH_SQL}) USING (path)
), judged AS (
    SELECT *, coalesce(fault, IF(
        rank() OVER (PARTITION BY contentguid, fault ORDER BY mediatypeid) > 1, 'repeated_key', NULL
    )) AS reject_reason
    FROM checked
)
SELECT contentguid, mediatypeid, IF(reject_reason IS NULL, content, NULL) AS content, reject_reason
FROM judged
"""


def content_full_load(spark: SparkSession, location: str) -> DataFrame:
    """Load all valid registered files into a new content store and return its rows."""
    return _load_content_store(spark, location).table.read().select(*_STORED_COLUMNS)


CONTENT_FULL_LOAD_SQL = f"""
SELECT contentguid, mediatypeid, content FROM ({CONTENT_VALIDATE_SQL}) WHERE reject_reason IS NULL
"""


def content_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """List the files quarantined by a full load, with delivery IDs for supplier follow-up."""
    rejects = _load_content_store(spark, location).quarantine.read()
    return rejects.select(
        "contentguid", "mediatypeid", "path", "delivery_id", "reject_reason"
    )


CONTENT_QUARANTINE_SQL = f"""
SELECT contentguid, mediatypeid, path, delivery_id, reject_reason
FROM ({CONTENT_VALIDATE_SQL})
LEFT JOIN ({CONTENT_MANIFEST_SQL}) USING (contentguid, mediatypeid)
LEFT JOIN (FROM content_files {NEWEST_PER_PATH_SQL}) USING (path)
WHERE reject_reason IS NOT NULL
"""


def content_append_load(spark: SparkSession, location: str) -> DataFrame:
    """Append new files to a copy of the store; ``origin`` distinguishes existing and new rows."""
    catalog = read_catalog(spark, location).require("assets", "content")
    store = ContentStore(spark, new_shared_path(spark, "store")).adopt(catalog.content)
    store.append_load(catalog.assets, read_table(spark, location, DELIVERIES))
    origin_expr = "IF(delivery_id IS NULL, 'stored', 'loaded') AS origin"
    return store.table.read().selectExpr(*_STORED_COLUMNS, origin_expr)


CONTENT_APPEND_LOAD_SQL = f"""
SELECT contentguid, mediatypeid, content, 'stored' AS origin FROM cds_digcontent_data
UNION ALL
SELECT *, 'loaded' FROM ({CONTENT_FULL_LOAD_SQL}) ANTI JOIN cds_digcontent_data USING (contentguid)
"""


def content_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert new and changed files into a copy of the store and return each row's merge action."""
    catalog = read_catalog(spark, location).require("assets", "content")
    store = ContentStore(spark, new_shared_path(spark, "store")).adopt(catalog.content)
    store.merge(catalog.assets, read_table(spark, location, DELIVERIES))
    merged = store.table.read().join(store.merge_actions.read(), "contentguid", "left")
    return merged.selectExpr(*_STORED_COLUMNS, "coalesce(action, 'kept') AS action")


CONTENT_UPSERT_SQL = f"""
SELECT contentguid, coalesce(incoming.mediatypeid, held.mediatypeid) AS mediatypeid,
       coalesce(incoming.content, held.content) AS content, CASE
    WHEN incoming.contentguid IS NULL THEN 'kept'
    WHEN held.contentguid IS NULL THEN 'inserted'
    WHEN incoming.mediatypeid = held.mediatypeid AND incoming.content = held.content
        THEN 'unchanged'
    ELSE 'updated'
END AS action
FROM cds_digcontent_data held FULL JOIN ({CONTENT_FULL_LOAD_SQL}) incoming USING (contentguid)
"""


def content_store_purge(spark: SparkSession, location: str) -> DataFrame:
    """Purge unreferenced documents from a copy of the store and flag which were deleted."""
    catalog = read_catalog(spark, location).require("content", "links")
    store = ContentStore(spark, new_shared_path(spark, "store")).adopt(catalog.content)
    store.purge(catalog.links)
    remaining = store.table.read().selectExpr("contentguid", "true AS remains")
    return catalog.content.join(remaining, "contentguid", "left").selectExpr(
        "contentguid",
        "mediatypeid",
        "remains IS NULL AS deleted",
        "bigint(octet_length(content)) AS content_bytes",
    )


CONTENT_STORE_PURGE_SQL = """
SELECT contentguid, mediatypeid, count(prodid) = 0 AS deleted, strlen(content) AS content_bytes
FROM cds_digcontent_data LEFT JOIN cds_digcontent_links USING (contentguid) GROUP BY ALL
"""


def content_store_cleanup(spark: SparkSession, location: str) -> DataFrame:
    """Report a store's logical and physical size after a merge, a truncate and two full loads.

    Superseded data is deleted at each stage, so ``held_rows`` never exceeds ``row_count``.
    """
    catalog = read_catalog(spark, location).require("assets", "content")
    files = read_table(spark, location, DELIVERIES)
    store = ContentStore(spark, new_shared_path(spark, "store")).adopt(catalog.content)

    def collect_metrics(stage: str) -> tuple:
        sizes = store.table.read().selectExpr(
            "count(*)", "nvl(sum(octet_length(content)), 0)"
        )
        return stage, *sizes.first(), store.table.held_rows()

    store.merge(catalog.assets, files)
    store.clear_superseded()
    stage_metrics = [collect_metrics("merged")]
    store.empty()
    stage_metrics.append(collect_metrics("emptied"))
    for _ in range(2):
        store.full_load(catalog.assets, files)
    store.clear_superseded()
    stage_metrics.append(collect_metrics("reloaded"))
    schema = "stage string, row_count bigint, content_bytes bigint, held_rows bigint"
    return create_literal_table(spark, stage_metrics, schema)


CONTENT_STORE_CLEANUP_SQL = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS row_count,
           coalesce(sum(strlen(content)), 0)::BIGINT AS content_bytes, count(*) AS held_rows
    FROM ({stage_sql})
    """
    for stage, stage_sql in [
        ("merged", CONTENT_UPSERT_SQL),
        ("emptied", "FROM cds_digcontent_data WHERE false"),
        ("reloaded", CONTENT_FULL_LOAD_SQL),
    ]
)


def content_version_history(spark: SparkSession, location: str) -> DataFrame:
    """Build each delivered file's version history with validity intervals (SCD Type 2)."""
    return deliveries.build_version_history(read_table(spark, location, DELIVERIES))


CONTENT_VERSION_HISTORY_SQL = """
WITH numbered AS (
    SELECT *,
           count_if(differs) OVER (PARTITION BY path ORDER BY modified_at, delivery_id) AS version
    FROM (
        SELECT *, file_bytes IS DISTINCT FROM
                  lag(file_bytes) OVER (PARTITION BY path ORDER BY modified_at, delivery_id) differs
        FROM content_files
    )
)
SELECT path, version::INT AS version, make_timestamp(epoch_us(min(modified_at))) AS valid_from,
       lead(valid_from) OVER (PARTITION BY path ORDER BY version) AS valid_to,
       count(*) AS delivery_count, sha256(min(file_bytes)) AS sha256
FROM numbered GROUP BY path, version
"""


def product_downloads(spark: SparkSession, location: str) -> DataFrame:
    """List each product's data sheets, manuals and guides, with checksums for loaded files."""
    catalog = read_catalog(spark, location).require("assets", "links")
    return _load_download_store(spark, location).of_products(catalog.links)


_DOWNLOADS_SQL = f"""
SELECT contentguid, mediatypeid, url, path, octet_length(file_bytes) AS size_bytes,
       sha256(file_bytes) AS sha256
FROM (
    SELECT contentguid, mediatypeid, min(url) AS url,
           directory || '/' || contentguid || '.pdf' AS path
    FROM cds_digcontent NATURAL JOIN (
        VALUES (11, 'PRODUCT_DATA_SHEET'), (12, 'USER_MANUAL'), (13, 'QUICK_START_GUID')
    ) directories(mediatypeid, directory)
    WHERE contentguid IS NOT NULL GROUP BY ALL
) LEFT JOIN (
    SELECT path, nullif(file_bytes, ''::BLOB) AS file_bytes FROM content_files {NEWEST_PER_PATH_SQL}
) USING (path)
"""

PRODUCT_DOWNLOADS_SQL = f"""
SELECT DISTINCT prodid, contentguid, mediatypeid, url, size_bytes, sha256
FROM ({_DOWNLOADS_SQL}) JOIN cds_digcontent_links USING (contentguid) WHERE prodid IS NOT NULL
"""


def missing_downloads(spark: SparkSession, location: str) -> DataFrame:
    """List the missing data sheets, manuals and guides to refetch, with their URLs and paths."""
    return _load_download_store(spark, location).missing()


MISSING_DOWNLOADS_SQL = f"""
SELECT contentguid, mediatypeid, url, path FROM ({_DOWNLOADS_SQL}) WHERE size_bytes IS NULL
"""


def _load_download_store(spark: SparkSession, location: str) -> DownloadStore:
    store = DownloadStore(spark, new_shared_path(spark, "downloads"))
    store.load(
        read_catalog(spark, location).assets, read_table(spark, location, DELIVERIES)
    )
    return store


def _load_content_store(spark: SparkSession, location: str) -> ContentStore:
    store = ContentStore(spark, new_shared_path(spark, "store"))
    store.full_load(
        read_catalog(spark, location).assets, read_table(spark, location, DELIVERIES)
    )
    return store
