"""Reports on document completeness, document size and the impact of content changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length, struct

from cataloom.codes import (
    BOX_CONTENTS,
    KEY_SELLING_POINTS,
    MARKETING_TEXT,
    PRODUCT_FEATURES,
)
from cataloom.operators import layout
from cataloom.operators.content import (
    TEXT_TABLES,
    parse_content,
    join_product_links,
    build_product_texts,
)
from cataloom.operators.images import count_gallery_images, build_image_renditions
from cataloom.operators.requests import deduplicate_requests
from cataloom.operators.selection import (
    ProductSelection,
    get_product_ids,
    find_linked_products,
)
from cataloom.operators.specs import ext_spec_rows, main_spec_rows
from cataloom.plans.reshape import union_all
from cataloom.sources.catalog import Catalog

_TEXT_COUNT_COLUMNS = {
    MARKETING_TEXT: "marketing_count",
    KEY_SELLING_POINTS: "selling_point_count",
    BOX_CONTENTS: "box_count",
    PRODUCT_FEATURES: "feature_count",
}
_PERCENTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}

# Accuracy for percentile_approx; the maximum relative rank error is 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def compute_completeness(catalog: Catalog, requests: DataFrame) -> DataFrame:
    """Return ``has_description``, the item count of each section and ``request_count`` for each
    product. Items are counted without building the section arrays or documents.
    """
    catalog.require()
    text_counts = parse_content(catalog.content).selectExpr(
        "contentguid",
        *(
            f"IF(mediatypeid = {code}, greatest(array_size(names), array_size(texts)), 0) AS {name}"
            for code, name in _TEXT_COUNT_COLUMNS.items()
        ),
    )
    partial_counts = union_all(
        [
            get_product_ids(catalog).selectExpr("prodid", "true AS known"),
            catalog.descriptions.dropna().selectExpr("prodid", "true AS described"),
            count_gallery_images(build_image_renditions(catalog)).drop("imageid"),
            join_product_links(catalog, text_counts).drop("contentguid"),
            main_spec_rows(catalog).selectExpr("prodid", "1 AS main_spec_count"),
            ext_spec_rows(catalog).selectExpr("prodid", "1 AS ext_spec_count"),
            deduplicate_requests(requests, "prodid").selectExpr(
                "prodid", "1 AS request_count"
            ),
        ]
    )
    count_columns = [
        column for column in partial_counts.columns if column.endswith("_count")
    ]
    totals = partial_counts.groupBy("prodid").agg(
        expr("count(known) > 0 AS known"),
        expr("count(described) > 0 AS has_description"),
        *(expr(f"coalesce(sum({column}), 0) AS {column}") for column in count_columns),
    )
    return totals.where("known").drop("known")


def compute_size_percentiles(members: DataFrame) -> DataFrame:
    """Compute byte size statistics per top-level member, and for the full text as ``document``.

    ``document_count`` and ``max_bytes`` are exact; percentiles are approximated with mergeable
    sketches.
    """
    sizes = members.select(
        *(expr(f"octet_length(`{key}`) AS `{key}`") for key in layout.MEMBERS),
        octet_length(layout.render_document()).alias("document"),
    )
    quantiles = f"array{tuple(_PERCENTILES.values())}"
    size_stats = (
        sizes.unpivot([], None, "section", "bytes")
        .dropna()
        .groupBy("section")
        .agg(
            expr("count(*) AS document_count"),
            expr(
                f"percentile_approx(bytes, {quantiles}, {_PERCENTILE_ACCURACY}) AS ranks"
            ),
            expr("bigint(max(bytes)) AS max_bytes"),
        )
    )
    percentiles = [
        f"bigint(ranks[{i}]) AS {name}" for i, name in enumerate(_PERCENTILES)
    ]
    return size_stats.selectExpr("section", "document_count", *percentiles, "max_bytes")


def diff_sections(catalog: Catalog, revisions: DataFrame) -> DataFrame:
    """Return ``prodid, section, old_value, new_value`` for each member ``revisions`` would change.

    ``revisions`` are rows to upsert into the content store, one per ``contentguid``. Only products
    linked to a revision are compared, and only their text members are built.
    """
    affected = ProductSelection(catalog.spark, find_linked_products(catalog, revisions))
    old_catalog = affected.apply(catalog, TEXT_TABLES)
    unchanged_content = old_catalog.content.join(revisions, "contentguid", "left_anti")
    new_catalog = old_catalog.replace(content=union_all([unchanged_content, revisions]))
    keys = list(layout.TEXT_MEMBERS)

    def with_members(products: DataFrame, snapshot: Catalog, name: str) -> DataFrame:
        texts = products.join(
            build_product_texts(snapshot, layout.DEFAULT_OPTIONS.media_types),
            "prodid",
            "left",
        )
        members = layout.render_document_members(texts, keys=keys)
        return members.select(*products.columns, struct(*keys).alias(name))

    comparison = with_members(
        with_members(affected.ids, old_catalog, "old"), new_catalog, "new"
    )
    stack_args = ", ".join(f"'{key}', old.`{key}`, new.`{key}`" for key in keys)
    return comparison.selectExpr(
        "prodid", f"stack({len(keys)}, {stack_args}) AS (section, old_value, new_value)"
    ).where("old_value <> new_value")
