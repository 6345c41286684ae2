"""Streaming jobs that ingest delivered files, refresh documents and aggregate quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number
from pyspark.sql.streaming import StreamingQuery

from cataloom.jobs.content_store import ContentStore
from cataloom.jobs.published_documents import PublishedDocuments
from cataloom.operators.deliveries import (
    build_content_manifest,
    summarize_delivery_outcomes,
    validate_deliveries,
)
from cataloom.plans.staging import stage
from cataloom.sources.catalog import Catalog
from cataloom.sources.schemas import TableSchema
from cataloom.sources.tables import Table
from cataloom.streaming.batches import start_foreach_batch

DELIVERY_QUALITY = TableSchema(
    "delivery_quality",
    {
        "delivery_day": "date",
        "directory": "string",
        "outcome": "string",
        "delivery_count": "bigint",
        "total_bytes": "bigint",
    },
)

# The store keeps the row with the highest precedence for each content ID. Rows without a delivery
# have nulls in these fields, which sort lowest in a struct comparison.
_FIRST_DELIVERY_PRECEDENCE = "struct(provisional IS NOT TRUE, ~delivery_id)"
_LATEST_DELIVERY_PRECEDENCE = "struct(modified_at, delivery_id)"


def start_content_load(
    deliveries: DataFrame,
    assets: DataFrame,
    store: ContentStore,
    interval: str | None = None,
) -> StreamingQuery:
    """Ingest files as they arrive, keeping each ID's existing content or first valid delivery.

    "First" is defined by ``delivery_id``, not read order. Rows written by this stream can therefore
    be replaced by a lower ``delivery_id``; rows from other writers are never replaced.
    """
    manifest = stage(build_content_manifest(assets))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        candidates = batch_df.withColumn("provisional", lit(True))
        _store_batch(candidates, label, manifest, store, _FIRST_DELIVERY_PRECEDENCE)

    return start_foreach_batch(
        deliveries, write_batch, f"{store.folder}/load_progress", interval
    )


def start_document_refresh(
    deliveries: DataFrame,
    catalog: Catalog,
    store: ContentStore,
    published: PublishedDocuments,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid file per ID and rebuild the product documents each batch affects.

    Before the stream starts, documents are published or synchronized with the store if needed.
    """
    published.refresh(catalog, store)
    manifest = stage(build_content_manifest(catalog.assets))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        candidates = batch_df.withColumn("provisional", lit(False))
        _store_batch(candidates, label, manifest, store, _LATEST_DELIVERY_PRECEDENCE)
        published.refresh(catalog, store)

    return start_foreach_batch(
        deliveries, write_batch, f"{published.folder}/refresh_progress", interval
    )


def get_quality_table(spark: SparkSession, folder: str) -> Table:
    """Return the table that :func:`start_delivery_quality` maintains in ``folder``."""
    return Table(
        spark, folder, DELIVERY_QUALITY, ["delivery_day", "directory", "outcome"]
    )


def start_delivery_quality(
    deliveries: DataFrame, assets: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Aggregate delivery counts and bytes by UTC day, directory and outcome.

    The outcome is ``good`` or a rejection reason. Each batch is aggregated independently and merged
    into the running totals. The table grows by a few dozen rows per day.
    """
    table = get_quality_table(deliveries.sparkSession, folder)
    manifest = stage(build_content_manifest(assets))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_counts = stage(summarize_delivery_outcomes(manifest, batch_df))
        combined_counts = batch_counts.unionByName(
            table.read(batch_counts.select(*table.key))
        )
        agg_exprs = [
            F.sum(column).alias(column) for column in ("delivery_count", "total_bytes")
        ]
        table.upsert(combined_counts.groupBy(*table.key).agg(*agg_exprs), label)

    return start_foreach_batch(
        deliveries, write_batch, f"{folder}/quality_progress", interval
    )


def _store_batch(
    batch_df: DataFrame,
    label: str,
    manifest: DataFrame,
    store: ContentStore,
    precedence: str,
) -> None:
    """Quarantine invalid deliveries and upsert the highest-precedence valid delivery per ID.

    An existing row is replaced only by a delivery with strictly higher precedence.
    """
    validated = stage(validate_deliveries(manifest, batch_df).drop("file_bytes"))
    store.quarantine.append(validated.where("reject_reason IS NOT NULL"), label)

    precedence_window = Window.partitionBy("contentguid").orderBy(desc("offered"))
    candidates = (
        validated.where("reject_reason IS NULL")
        .withColumn("offered", expr(precedence))
        .withColumn("place", row_number().over(precedence_window))
        .where("place = 1")
    )
    stored = store.table.read(validated.select("contentguid").distinct())
    stored_precedence = stored.selectExpr("contentguid", f"{precedence} AS held")
    upserts = candidates.join(stored_precedence, "contentguid", "left").where(
        "held IS NULL OR offered > held"
    )
    store.table.upsert(upserts, label)
