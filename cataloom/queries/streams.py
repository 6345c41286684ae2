"""Queries that run each streaming job until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cataloom.jobs.content_store import ContentStore
from cataloom.jobs.published_documents import PublishedDocuments
from cataloom.plans.staging import new_shared_path
from cataloom.queries.documents import (
    PRODUCT_DOCUMENTS_SQL,
    PRODUCT_IDS_SQL,
    REQUESTED_DOCUMENTS_SQL,
)
from cataloom.queries.json_objects import APPENDED_MEMBERS_SQL, REQUEST_JSON_SQL
from cataloom.queries.loading import (
    CHECKED_FILES_SQL,
    CONTENT_MANIFEST_SQL,
    build_store_sql,
)
from cataloom.sources.catalog import read_catalog, stream_table
from cataloom.sources.schemas import DELIVERIES, REQUESTS
from cataloom.streaming import deliveries, requests

JUDGED_DELIVERIES_SQL = f"""
SELECT *, make_timestamp(epoch_us(modified_at)) AS utc_time, CASE
    WHEN mediatypeid IS NULL THEN 'unlisted'
    WHEN length(contentguid) > 36 THEN 'bad_key'
    ELSE coalesce(fault, 'good')
END AS outcome
FROM ({CHECKED_FILES_SQL}) LEFT JOIN ({CONTENT_MANIFEST_SQL}) USING (path)
"""


def stream_content_load(spark: SparkSession, location: str) -> DataFrame:
    """Stream files into a copy of the content store, keeping the first valid file for each id."""
    catalog = read_catalog(spark, location).require("assets", "content")
    store = ContentStore(spark, new_shared_path(spark, "store")).adopt(catalog.content)
    delivery_stream = stream_table(spark, location, DELIVERIES)
    deliveries.start_content_load(
        delivery_stream, catalog.assets, store
    ).awaitTermination()
    return store.table.read().drop("modified_at", "provisional")


STREAM_CONTENT_LOAD_SQL = f"""
FROM (
    SELECT contentguid, mediatypeid, content, NULL::BIGINT AS delivery_id FROM cds_digcontent_data
    UNION ALL SELECT contentguid, mediatypeid, content, delivery_id
              FROM ({JUDGED_DELIVERIES_SQL}) WHERE outcome = 'good'
) QUALIFY row_number() OVER (PARTITION BY contentguid ORDER BY delivery_id NULLS FIRST) = 1
"""


def stream_document_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Refresh published documents from incoming files and return them with content timestamps."""
    catalog = read_catalog(spark, location).require()
    output_dir = new_shared_path(spark, "refresh")
    store = ContentStore(spark, output_dir).adopt(catalog.content)
    published = PublishedDocuments(spark, output_dir)
    delivery_stream = stream_table(spark, location, DELIVERIES)
    deliveries.start_document_refresh(
        delivery_stream, catalog, store, published
    ).awaitTermination()
    return published.read()


STREAM_DOCUMENT_REFRESH_SQL = f"""
WITH newest AS (
    FROM (
        FROM cds_digcontent_data
        UNION ALL BY NAME FROM ({JUDGED_DELIVERIES_SQL}) WHERE outcome = 'good'
    ) QUALIFY row_number() OVER (
        PARTITION BY contentguid ORDER BY utc_time DESC, delivery_id DESC
    ) = 1
)
FROM ({build_store_sql("FROM newest", PRODUCT_DOCUMENTS_SQL)}) NATURAL LEFT JOIN (
    SELECT prodid, max(utc_time) AS content_as_of
    FROM cds_digcontent_links JOIN newest USING (contentguid) GROUP BY prodid
)
"""


def stream_delivery_quality(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate incoming files by day, directory and outcome to monitor download quality."""
    output_dir = new_shared_path(spark, "quality")
    delivery_stream = stream_table(spark, location, DELIVERIES)
    assets = read_catalog(spark, location).assets
    deliveries.start_delivery_quality(
        delivery_stream, assets, output_dir
    ).awaitTermination()
    return deliveries.get_quality_table(spark, output_dir).read()


STREAM_DELIVERY_QUALITY_SQL = f"""
SELECT utc_time::DATE AS delivery_day, regexp_extract(path, '^([^/]*)/', 1) AS directory, outcome,
       count(*) AS delivery_count, sum(octet_length(file_bytes))::BIGINT AS total_bytes
FROM ({JUDGED_DELIVERIES_SQL}) GROUP BY ALL
"""


def stream_document_responses(spark: SparkSession, location: str) -> DataFrame:
    """Return the status, size and SHA-256 digest of the response to each document request."""
    output_dir = new_shared_path(spark, "responses")
    catalog = read_catalog(spark, location).require()
    request_stream = stream_table(spark, location, REQUESTS)
    requests.start_responses(request_stream, catalog, output_dir).awaitTermination()
    responses = requests.get_response_table(spark, output_dir).read()
    return responses.selectExpr(
        "request_id",
        "prodid",
        "status",
        "bigint(octet_length(response)) AS response_bytes",
        "sha2(response, 256) AS response_sha256",
    )


STREAM_DOCUMENT_RESPONSES_SQL = f"""
SELECT request_id, prodid, status, strlen(response) response_bytes, sha256(response) response_sha256
FROM (
    SELECT *, CASE WHEN prodid IS NULL OR NOT is_object THEN 'rejected'
                   WHEN known THEN 'ok' ELSE 'unknown' END AS status,
           IF(status = 'rejected', NULL, concat(document[:-2], tail, '}}')) AS response
    FROM (SELECT DISTINCT request_id, prodid FROM document_requests)
    NATURAL LEFT JOIN (FROM ({REQUEST_JSON_SQL}) WHERE column_name = 'extra_json')
    NATURAL LEFT JOIN ({APPENDED_MEMBERS_SQL})
    NATURAL LEFT JOIN ({REQUESTED_DOCUMENTS_SQL})
)
"""


def stream_product_demand(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate requests by day and product, including products missing from the catalog."""
    output_dir = new_shared_path(spark, "demand")
    request_stream = stream_table(spark, location, REQUESTS)
    requests.start_product_demand(
        request_stream, read_catalog(spark, location), output_dir
    ).awaitTermination()
    return requests.get_demand_table(spark, output_dir).read()


STREAM_PRODUCT_DEMAND_SQL = f"""
SELECT utc_time::DATE AS request_day, prodid, count(DISTINCT request_id) AS request_count,
       count(DISTINCT caller) AS caller_count, max(utc_time) AS last_requested_at,
       prodid IN ({PRODUCT_IDS_SQL}) AS known
FROM (SELECT *, make_timestamp(epoch_us(requested_at)) AS utc_time FROM document_requests)
WHERE prodid IS NOT NULL GROUP BY request_day, prodid
"""
