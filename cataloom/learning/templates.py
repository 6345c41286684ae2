"""Clusters products by their populated extended attributes to derive specification templates.

K-means is sensitive to initialization, so Spark first runs a few iterations with several times the
requested number of clusters. The resulting centers are then merged using Ward linkage.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cataloom.operators.spec_insights import select_product_lines
from cataloom.plans.staging import stage
from cataloom.sources.catalog import Catalog

# Feature hashing bounds the size of the cluster centers and approximately preserves distances
# between attribute sets, regardless of how many attributes the catalog has.
_NUM_FEATURES = 2**13
_FINE_CLUSTERS_PER_TEMPLATE = 5
_NUM_ITERATIONS = 3
_SETS_PER_PARTITION = 20_000


def cluster_by_template(catalog: Catalog, num_templates: int = 20) -> DataFrame:
    """Return ``prodid, attribute_count, cluster`` for every product with at least one attribute.

    Cluster IDs range from 0 to ``num_templates - 1``. Products with the same attribute set are
    assigned to the same cluster, and the result is deterministic for a given catalog.
    """
    attribute_expr = (
        "IF(head IS NULL OR name IS NULL, NULL, xxhash64(head, name)) AS attribute"
    )
    products = stage(
        select_product_lines(catalog, attribute_expr)
        .dropna()
        .groupBy("prodid")
        .agg(
            expr(
                "CAST(sort_array(collect_set(attribute)) AS array<string>) AS attributes"
            )
        )
    )
    attribute_sets = stage(
        products.groupBy("attributes").agg(expr("double(count(*)) AS weight"))
    )
    set_count = attribute_sets.count()
    if set_count < 2:
        return products.selectExpr(
            "prodid", "size(attributes) AS attribute_count", "0 AS cluster"
        )

    # K-means samples by row position, so fix the partitioning and sort order for reproducibility.
    partitioned = attribute_sets.repartition(
        set_count // _SETS_PER_PARTITION + 2, "attributes"
    )
    hashing_tf = HashingTF(
        inputCol="attributes", outputCol="features", numFeatures=_NUM_FEATURES
    )
    train_df = hashing_tf.transform(partitioned.sortWithinPartitions("attributes"))
    num_fine_clusters = num_templates * _FINE_CLUSTERS_PER_TEMPLATE
    kmeans = KMeans(
        k=num_fine_clusters,
        maxIter=_NUM_ITERATIONS,
        weightCol="weight",
        solver="row",
        seed=0,
    )
    model = kmeans.fit(train_df)

    centers = np.array(model.clusterCenters())
    weights = np.zeros(len(centers))
    for cluster_id, weight in (
        model.transform(train_df).groupBy("prediction").sum("weight").collect()
    ):
        weights[cluster_id] = weight
    merged_labels_sql = ", ".join(
        map(str, _merge_centers(centers, weights, num_templates))
    )
    return model.transform(hashing_tf.transform(products)).selectExpr(
        "prodid",
        "size(attributes) AS attribute_count",
        f"array({merged_labels_sql})[prediction] AS cluster",
    )


def _merge_centers(
    centers: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return each center's label after agglomerative clustering with weighted Ward linkage."""
    weights = np.maximum(weights, 1e-9)
    centers = centers[:, centers.any(axis=0)]
    labels = np.arange(len(centers))
    while len(active_labels := np.unique(labels)) > num_clusters:
        means = centers[active_labels]
        sizes = weights[active_labels]
        sq_norms = (means**2).sum(axis=1)
        sq_distances = sq_norms[:, None] + sq_norms - 2 * means @ means.T
        cost = sq_distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        np.fill_diagonal(cost, np.inf)
        pair = active_labels[list(np.unravel_index(cost.argmin(), cost.shape))]
        centers[pair[0]] = np.average(centers[pair], axis=0, weights=weights[pair])
        weights[pair[0]] = weights[pair].sum()
        labels[labels == pair[1]] = pair[0]
    return np.unique(labels, return_inverse=True)[1]
