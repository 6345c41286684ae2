"""Streaming jobs that respond once per document request and aggregate demand by day and product.

Duplicate requests can arrive arbitrarily late, so deduplication state is kept in tables rather
than the streaming state store, where it could never be evicted. Duplicates share a request day,
so each batch reads only the days it contains, however far apart they are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from cataloom.functions.scalars import utc_date
from cataloom.operators.documents import product_documents
from cataloom.operators.layout import DEFAULT_OPTIONS, DocumentOptions
from cataloom.operators.requests import build_responses, deduplicate_requests
from cataloom.operators.selection import get_product_ids
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage
from cataloom.sources.catalog import Catalog
from cataloom.sources.schemas import TableSchema
from cataloom.sources.tables import Table
from cataloom.streaming.batches import start_foreach_batch

_REQUEST_COLUMNS = {"request_id": "bigint", "request_day": "date"}

RESPONSES = TableSchema(
    "responses",
    _REQUEST_COLUMNS | {"prodid": "string", "status": "string", "response": "string"},
)
SEEN_REQUESTS = TableSchema("seen_requests", _REQUEST_COLUMNS)
SEEN_CALLERS = TableSchema(
    "seen_callers", {"request_day": "date", "prodid": "string", "caller": "string"}
)
DEMAND = TableSchema(
    "product_demand",
    {
        "request_day": "date",
        "prodid": "string",
        "request_count": "bigint",
        "caller_count": "bigint",
        "last_requested_at": "timestamp",
        "known": "boolean",
    },
)


def get_response_table(spark: SparkSession, folder: str) -> Table:
    """Return the table that :func:`start_responses` maintains in ``folder``."""
    return Table(spark, folder, RESPONSES, ["request_id"], day="request_day")


def start_responses(
    requests: DataFrame,
    source: Catalog | Table,
    folder: str,
    interval: str | None = None,
    options: DocumentOptions = DEFAULT_OPTIONS,
) -> StreamingQuery:
    """Write one response per request using :func:`build_responses`.

    If ``source`` is a catalog, its documents are built once when the stream starts. If it is a
    table of published documents, each batch looks them up in the table's current snapshot.
    """
    responses = get_response_table(requests.sparkSession, folder)
    prebuilt_docs = None
    if isinstance(source, Catalog):
        prebuilt_docs = stage(
            product_documents(source, options=options).sortWithinPartitions("prodid")
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_requests, days = _prepare_request_batch(batch_df, "prodid", "extra_json")
        if responses.version():
            processed_ids = responses.read(days=days).select("request_id")
            batch_requests = stage(
                skew_join(batch_requests, processed_ids, "request_id", "left_anti")
            )
        documents = (
            source.read(batch_requests.select("prodid").distinct())
            if prebuilt_docs is None
            else prebuilt_docs
        )
        responses.append(build_responses(batch_requests, documents, options), label)

    return start_foreach_batch(
        requests, write_batch, f"{folder}/response_progress", interval
    )


def get_demand_table(spark: SparkSession, folder: str) -> Table:
    """Return the table that :func:`start_product_demand` maintains in ``folder``."""
    return Table(spark, folder, DEMAND, ["request_day", "prodid"], day="request_day")


def start_product_demand(
    requests: DataFrame, catalog: Catalog, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact request and distinct caller counts by UTC day and product.

    The ``known`` column flags products that exist in the catalog. Counts are updated incrementally
    from each batch's new requests and callers, so no day is ever recomputed.
    """
    spark = requests.sparkSession
    demand = get_demand_table(spark, folder)
    seen_requests = Table(spark, folder, SEEN_REQUESTS, day="request_day")
    seen_callers = Table(spark, folder, SEEN_CALLERS, day="request_day")
    known_products = stage(get_product_ids(catalog)).withColumn("known", lit(True))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_requests, days = _prepare_request_batch(
            batch_df.where("prodid IS NOT NULL"), "prodid", "caller"
        )
        new_requests = _filter_unseen(batch_requests, seen_requests, days)
        callers = new_requests.select(*SEEN_CALLERS.columns).dropna().distinct()
        new_callers = _filter_unseen(callers, seen_callers, days)
        partial_counts = [
            demand.read(new_requests.select(*demand.key).distinct(), days),
            new_requests.selectExpr(
                "*", "1L AS request_count", "requested_at AS last_requested_at"
            ),
            new_callers.selectExpr("*", "1L AS caller_count"),
        ]
        agg_exprs = [
            expr("sum(request_count) AS request_count"),
            expr("coalesce(sum(caller_count), 0) AS caller_count"),
            expr("max(last_requested_at) AS last_requested_at"),
        ]
        counts = stage(union_all(partial_counts).groupBy(*demand.key).agg(*agg_exprs))
        # Write order matters: each table is written before the tables it was derived from, so
        # replaying an interrupted batch produces the same results for the remaining writes.
        demand.upsert(
            skew_join(counts, known_products, "prodid", "left").fillna(
                {"known": False}
            ),
            label,
        )
        seen_callers.append(new_callers, label)
        seen_requests.append(new_requests, label)

    return start_foreach_batch(
        requests, write_batch, f"{folder}/demand_progress", interval
    )


def _prepare_request_batch(
    batch_df: DataFrame, *columns: str
) -> tuple[DataFrame, list[date]]:
    """Return the deduplicated requests with ``request_day`` added, and their distinct days."""
    deduplicated = deduplicate_requests(batch_df, "requested_at", *columns)
    requests = stage(deduplicated.withColumn("request_day", utc_date("requested_at")))
    return requests, [
        day for (day,) in requests.select("request_day").distinct().collect()
    ]


def _filter_unseen(df: DataFrame, seen: Table, days: list[date]) -> DataFrame:
    return stage(
        skew_join(df, seen.read(days=days), list(seen.schema.columns), "left_anti")
    )
