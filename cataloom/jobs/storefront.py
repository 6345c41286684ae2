"""Writes the listing feed and the search index that shops consume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cataloom.operators.storefront import LISTING_COLUMNS, listing_feed, search_index
from cataloom.plans.staging import staging_scope
from cataloom.sources.catalog import Catalog
from cataloom.sources.delimited import MALFORMED_COLUMN, read_delimited, write_delimited
from cataloom.sources.outbox import Outbox
from cataloom.sources.schemas import TableSchema
from cataloom.sources.tables import Table

SEARCH_INDEX = TableSchema(
    "search_index",
    {
        "term": "string",
        "prodid": "string",
        "term_count": "bigint",
        "product_count": "bigint",
    },
)


def write_listing_feed(
    catalog: Catalog, folder: str, columns: Mapping[str, str] = LISTING_COLUMNS
) -> DataFrame:
    """Replace the listing feed in ``folder`` with new delimited files, and read them back."""
    spark = catalog.spark
    outbox = Outbox(catalog.spark, folder)
    with staging_scope(spark), outbox.new_release() as path:
        feed = listing_feed(catalog, columns)
        write_delimited(feed, path)
    schema = TableSchema("listing_feed", dict(feed.dtypes))
    return read_delimited(spark, outbox.current_files(), schema).drop(MALFORMED_COLUMN)


def write_search_index(catalog: Catalog, folder: str) -> Table:
    """Overwrite the ``SEARCH_INDEX`` table in ``folder``.

    Files are sorted by term, so a term lookup can skip nearly all Parquet pages.
    """
    table = Table(catalog.spark, folder, SEARCH_INDEX)
    with staging_scope(catalog.spark):
        table.replace(search_index(catalog).sortWithinPartitions("term"))
    return table
