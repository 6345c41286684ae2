"""Change data capture: diff two full catalog snapshots into a change feed, and apply such a feed.

The feed records each changed row's absolute count in the new catalog rather than a delta, so
applying it is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, struct

from cataloom.functions.json_text import json_value
from cataloom.plans.concurrency import map_concurrently
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import bloom_filter_join
from cataloom.plans.staging import staging_scope
from cataloom.sources.catalog import Catalog, read_catalog, write_catalog
from cataloom.sources.schemas import CATALOG_TABLES, TableSchema
from cataloom.sources.tables import Table

CHANGE_FEED = TableSchema(
    "change_feed",
    {
        "table_name": "string",
        "row_json": "string",
        "old_count": "bigint",
        "new_count": "bigint",
    },
)

# Rows are replicated in batches of this size, so no single array has to hold every copy.
_COPIES_AT_ONCE = 10_000


def compute_row_changes(before: Catalog, after: Catalog) -> DataFrame:
    """Return a ``CHANGE_FEED`` record for each row whose count differs between the two catalogs.

    Comparison is exact and null-safe. No key is assumed, so an update appears as two records.
    ``row_json`` has the row's columns in alphabetical order.
    """

    def diff_table(table: str, schema: TableSchema) -> DataFrame:
        old_df = before[table].withColumn("is_new", lit(False))
        new_df = after[table].withColumn("is_new", lit(True))
        return (
            old_df.unionByName(new_df)
            .groupBy(*schema.columns)
            .agg(
                expr("count_if(NOT is_new) old_count"),
                expr("count_if(is_new) new_count"),
            )
            .where("old_count <> new_count")
            .withColumn("table_name", lit(schema.name))
            .withColumn("row_json", json_value(struct(*sorted(schema.columns))))
            .select(*CHANGE_FEED.columns)
        )

    before.require()
    after.require()
    return union_all(
        diff_table(table, schema) for table, schema in CATALOG_TABLES.items()
    )


def write_change_feed(before: Catalog, after: Catalog, folder: str) -> Table:
    """Overwrite ``CHANGE_FEED`` in ``folder`` with the result of :func:`compute_row_changes`."""
    feed = Table(before.spark, folder, CHANGE_FEED, partition_by=["table_name"])
    feed.replace(compute_row_changes(before, after))
    return feed


def apply_change_feed(feed: DataFrame, location: str) -> Catalog:
    """Update the catalog at ``location`` using only a change feed.

    All tables referenced by the feed are replaced atomically, in a single new version.
    """
    spark = feed.sparkSession
    catalog = read_catalog(spark, location).require()
    table_names = [schema.name for schema in CATALOG_TABLES.values()]
    feed_tables = (
        feed.select("table_name")
        .where(col("table_name").isin(table_names))
        .distinct()
        .collect()
    )
    changed_tables = [
        table
        for table, schema in CATALOG_TABLES.items()
        if (schema.name,) in feed_tables
    ]
    if not changed_tables:
        return catalog
    with staging_scope(spark):
        updated_dfs = map_concurrently(
            spark,
            lambda table: _apply_table_changes(
                catalog[table], feed, CATALOG_TABLES[table]
            ),
            changed_tables,
        )
        return write_catalog(
            catalog.replace(**dict(zip(changed_tables, updated_dfs))),
            location,
            *changed_tables,
        )


def _apply_table_changes(
    df: DataFrame, feed: DataFrame, schema: TableSchema
) -> DataFrame:
    changes = feed.where(col("table_name") == schema.name).select(
        from_json("row_json", schema.ddl, {"mode": "FAILFAST"}).alias("row"),
        "new_count",
    )
    # Use a struct as the join key so that the comparison is null-safe.
    unchanged = bloom_filter_join(
        df.select(struct("*").alias("row")), changes, "row", "left_anti"
    )
    batch_end_expr = f"least(first + {_COPIES_AT_ONCE - 1}, new_count)"
    replicated = (
        changes.where("new_count > 0")
        .selectExpr("*", f"explode(sequence(1, new_count, {_COPIES_AT_ONCE})) AS first")
        .selectExpr("*", f"explode(sequence(first, {batch_end_expr}))")
    )
    return unchanged.select("row.*").union(replicated.select("row.*"))
