"""Groups products into families based on shared images."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cataloom.operators.images import get_image_assets
from cataloom.plans.graphs import connected_components
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage, stage_if_large
from cataloom.sources.catalog import Catalog

# An image shared by more products than this is a placeholder and does not imply they are related.
PLACEHOLDER_PRODUCT_THRESHOLD = 100


def find_product_families(
    catalog: Catalog, placeholder_products: int = PLACEHOLDER_PRODUCT_THRESHOLD
) -> DataFrame:
    """Return ``prodid, family_id, family_size`` for every product with an image.

    A family is a connected component of products linked by shared images, identified by its
    smallest product id. Each image adds edges from its products to a single anchor product, rather
    than between every pair.
    """
    catalog.require("assets", "links")
    images = get_image_assets(catalog).select("contentguid").distinct()
    image_links = skew_join(catalog.links.dropna(), images, "contentguid", "left_semi")
    distinct_links = stage_if_large(image_links.distinct())
    anchors = (
        distinct_links.groupBy("contentguid")
        .agg(expr("min(prodid) AS anchor"), expr("count(*) AS products"))
        .where(f"products BETWEEN 2 AND {placeholder_products}")
    )
    edges = skew_join(distinct_links, anchors, "contentguid").selectExpr(
        "prodid AS a", "anchor AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "prodid")
    members = stage(
        distinct_links.selectExpr("prodid")
        .distinct()
        .join(components, "prodid", "left")
        .selectExpr("prodid", "coalesce(component, prodid) AS component")
    )
    families = members.groupBy("component").agg(
        expr("min(prodid) AS family_id"), expr("count(*) AS family_size")
    )
    return skew_join(members, families, "component").drop("component")
