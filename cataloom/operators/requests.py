"""Enrich product documents with request payloads and build responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from cataloom.functions.json_text import append_members
from cataloom.operators.documents import build_empty_document
from cataloom.operators.json_tables import parse_objects
from cataloom.operators.layout import DEFAULT_OPTIONS, DocumentOptions
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage


def deduplicate_requests(requests_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and ``columns``, deduplicating requests logged more than once."""
    return requests_df.selectExpr("request_id", *columns).distinct()


def enrich_documents(documents_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Append each product's latest valid ``extra_json`` to its document.

    Returns ``prodid, request_id, document``. Each task reduces requests to the latest per product
    before any shuffle. Older requests are parsed only if the latest is not a valid JSON object.
    """

    def get_latest_per_product(df: DataFrame, column: str) -> DataFrame:
        latest = expr(f"max(struct(requested_at, request_id, {column})) AS last")
        return df.groupBy("prodid").agg(latest).select("prodid", "last.*")

    candidates_df = requests_df.where("prodid IS NOT NULL AND extra_json IS NOT NULL")
    latest_df = stage(
        parse_objects(
            get_latest_per_product(candidates_df, "extra_json"), ["extra_json"]
        )
    )
    fallback_candidates_df = skew_join(
        candidates_df,
        latest_df.where("rejected").select("prodid"),
        "prodid",
        "left_semi",
    )
    fallbacks_df = get_latest_per_product(
        parse_objects(fallback_candidates_df, ["extra_json"]).where("NOT rejected"),
        "members",
    )
    latest_valid_df = (
        latest_df.where("NOT rejected")
        .select(*fallbacks_df.columns)
        .union(fallbacks_df)
    )
    enriched_document = append_members(col("document"), col("members")).alias(
        "document"
    )
    return documents_df.join(latest_valid_df, "prodid", "left").select(
        "prodid", "request_id", enriched_document
    )


def build_responses(
    requests_df: DataFrame,
    documents_df: DataFrame,
    options: DocumentOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Add ``status`` and ``response``, the product's document with ``extra_json`` appended.

    A request with no product id, or whose ``extra_json`` is not a valid JSON object, is
    ``rejected`` and gets a null response. A request for a product missing from ``documents_df``
    is ``unknown`` and uses the empty document.
    """
    # Parse before the join so the large documents are not buffered during Python UDF evaluation.
    parsed_df = parse_objects(requests_df, ["extra_json"])
    lookup_df = documents_df.select("prodid", "document")
    joined_df = skew_join(parsed_df, lookup_df, "prodid", "left", like=requests_df)
    status_sql = """CASE
        WHEN prodid IS NULL OR rejected THEN 'rejected'
        WHEN document IS NULL THEN 'unknown'
        ELSE 'ok'
    END"""
    with_status_df = joined_df.withColumn("status", expr(status_sql))
    document = coalesce(
        "document", lit(build_empty_document(requests_df.sparkSession, options))
    )
    response = when(
        expr("status <> 'rejected'"), append_members(document, col("members"))
    )
    return with_status_df.select(
        *requests_df.columns, "status", response.alias("response")
    )
