"""Filter a catalog to selected products before any other processing."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cataloom.operators.content import join_matching_links
from cataloom.operators.specs import EXT_ROLES, MAIN_ROLES, get_referenced_term_ids
from cataloom.plans.concurrency import map_concurrently
from cataloom.plans.reshape import create_literal_table, union_all
from cataloom.plans.sizing import input_bytes, will_broadcast
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage_if_large
from cataloom.sources.catalog import PRODUCT_TABLES, Catalog

# A single id, an iterable of ids, or a DataFrame with a prodid column.
ProductIds = str | Iterable[str] | DataFrame

ASSET_TABLES = ("assets", "attributes", "content")

# Maps each product table to (foreign key columns, referenced tables, referenced key).
_REFERENCES = {
    "links": (["contentguid"], ASSET_TABLES, "contentguid"),
    "main_lines": (MAIN_ROLES, ["main_terms"], "id"),
    "ext_lines": (EXT_ROLES, ["ext_terms"], "id"),
}

# A selection is considered small if it keeps less than this fraction of the links.
_SMALL_SELECTION_FRACTION = 0.25

# Longer id lists are joined as a table rather than inlined in the plan as an IN filter.
_LONGEST_FILTER = 1_000


def get_product_ids(catalog: Catalog) -> DataFrame:
    """Return the distinct ``prodid`` values in the links, descriptions and specification lines."""
    catalog.require(*PRODUCT_TABLES)
    ids_df = union_all(catalog[table].selectExpr("prodid") for table in PRODUCT_TABLES)
    return ids_df.where("prodid IS NOT NULL").distinct()


def find_linked_products(catalog: Catalog, assets_df: DataFrame) -> DataFrame:
    """Return the ``prodid`` of every link to a ``contentguid`` in ``assets_df``."""
    return join_matching_links(
        catalog, assets_df.selectExpr("contentguid"), "left_semi"
    ).select("prodid")


class ProductSelection:
    """A set of product ids to filter by. Ids match exactly; nulls and duplicates are ignored."""

    def __init__(self, spark: SparkSession, ids: ProductIds):
        if isinstance(ids, DataFrame):
            self._listed = None
            self.ids = stage_if_large(ids.selectExpr("prodid").dropna().distinct())
        else:
            unique_ids = sorted({ids} if isinstance(ids, str) else set(ids) - {None})
            self._listed = unique_ids if len(unique_ids) <= _LONGEST_FILTER else None
            self.ids = create_literal_table(
                spark, [(prodid,) for prodid in unique_ids], "prodid string"
            )

    def filtered(self, catalog: Catalog) -> Catalog | None:
        """Filter the catalog to a short list of products using predicate pushdown.

        Returns ``None`` if the ids were given as a DataFrame, or if there are too many product or
        referenced ids to inline. One small job finds the referenced assets and terms. Nothing is
        staged, and scans of tables sorted by id skip nearly all pages.
        """
        if self._listed is None:
            return None
        filtered_tables = {
            table: self._wanted(catalog.require()[table]) for table in PRODUCT_TABLES
        }
        references_df = union_all(
            filtered_tables[table].selectExpr(
                f"'{table}' AS table", f"explode(array({', '.join(id_columns)})) AS id"
            )
            for table, (id_columns, _, _) in _REFERENCES.items()
        )
        reference_rows = (
            references_df.distinct().orderBy("id").take(_LONGEST_FILTER + 1)
        )
        if len(reference_rows) > _LONGEST_FILTER:
            return None
        for table, (_, targets, key) in _REFERENCES.items():
            ids = [
                row.id
                for row in reference_rows
                if row.table == table and row.id is not None
            ]
            is_referenced = col(key).isin(ids)
            filtered_tables |= {
                target: catalog[target].where(is_referenced) for target in targets
            }
        return catalog.replace(**filtered_tables)

    def apply(
        self,
        catalog: Catalog,
        tables: Collection[str] = (*PRODUCT_TABLES, *ASSET_TABLES),
    ) -> Catalog:
        """Return a catalog with ``tables``, which must include links, filtered to these products.

        A short id list is pushed down to the scans as a filter. If only a small fraction of the
        links remains, the asset tables are filtered too, and the results are staged so Spark has
        accurate size estimates. For a large fraction, that would cost more than it saves.
        """
        catalog.require(*tables)
        links_df = stage_if_large(self._wanted(catalog.links))
        other_tables = [
            table for table in PRODUCT_TABLES if table in tables and table != "links"
        ]
        filtered_tables = {
            table: self._wanted(catalog[table]) for table in other_tables
        }

        is_small = self._listed is not None or input_bytes(
            links_df
        ) < _SMALL_SELECTION_FRACTION * input_bytes(catalog.links)
        if is_small:
            asset_tables = [table for table in ASSET_TABLES if table in tables]
            filtered_tables |= {
                table: _filter_linked_rows(catalog[table], links_df)
                for table in asset_tables
            }
        if is_small or not will_broadcast(self.ids):
            filtered_tables = dict(
                zip(
                    filtered_tables,
                    map_concurrently(
                        catalog.spark, stage_if_large, filtered_tables.values()
                    ),
                )
            )
        return catalog.replace(links=links_df, **filtered_tables)

    def _wanted(self, df: DataFrame) -> DataFrame:
        if self._listed is None:
            return skew_join(df, self.ids, "prodid", "left_semi", like=df)
        return df.where(col("prodid").isin(self._listed))


def select_products(catalog: Catalog, ids: ProductIds) -> Catalog:
    """Return a self-contained catalog of these products and only the assets and terms they use."""
    selected_catalog = ProductSelection(catalog.spark, ids).apply(
        catalog.require(), PRODUCT_TABLES
    )
    filtered_tables = {
        table: _filter_linked_rows(catalog[table], selected_catalog.links)
        for table in ASSET_TABLES
    }
    filtered_tables["attributes"] = stage_if_large(filtered_tables["attributes"])
    referenced_ids_by_table = {
        "attribute_values": filtered_tables["attributes"]
        .select("metavalueid")
        .distinct(),
        "main_terms": get_referenced_term_ids(selected_catalog.main_lines, MAIN_ROLES),
        "ext_terms": get_referenced_term_ids(selected_catalog.ext_lines, EXT_ROLES),
    }
    for table, ids_df in referenced_ids_by_table.items():
        filtered_tables[table] = skew_join(
            catalog[table], ids_df, ids_df.columns, "left_semi"
        )
    return selected_catalog.replace(**filtered_tables)


def _filter_linked_rows(df: DataFrame, links_df: DataFrame) -> DataFrame:
    linked_ids_df = links_df.select("contentguid").distinct()
    return skew_join(df, linked_ids_df, "contentguid", "left_semi", like=df)
