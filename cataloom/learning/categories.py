"""Predicts product categories from descriptions and extended specifications.

The model is multinomial naive Bayes, stored as a sparse table of the features (``clue``) seen in
each category and scored with a join. It therefore scales to any number of products, features and
categories, and each feature has its own weight. Weights are fixed-point integers scaled by 1e6, so
their sums do not depend on aggregation order.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from cataloom.operators.specs import (
    SPEC_TABLES,
    ext_spec_rows,
    get_product_categories,
    get_standard_description,
)
from cataloom.plans.reshape import union_all
from cataloom.plans.sizing import will_broadcast
from cataloom.plans.skew import colocate, skew_join
from cataloom.plans.staging import stage
from cataloom.sources.catalog import Catalog
from cataloom.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

# Features are sparse per category, so the usual Laplace smoothing of 1 would dominate small ones.
_SMOOTHING = 0.01


@dataclass(frozen=True)
class CategoryModel:
    """Naive Bayes parameters in log space, stored as two tables.

    ``categories`` holds each ``category``'s ``prior`` and its score for an unseen feature
    (``per_clue``). ``weights`` holds the extra score for each ``clue`` seen in a ``category``.
    """

    categories: DataFrame
    weights: DataFrame

    def save(self, folder: str) -> None:
        """Save the model as a new version in ``folder``."""
        with VersionedFolder(self.weights.sparkSession, folder).new_version() as path:
            self.categories.write.parquet(f"{path}/categories")
            self.weights.write.parquet(f"{path}/weights")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CategoryModel:
        """Load the latest model version from ``folder``."""
        path = VersionedFolder(spark, folder).latest_path()
        return cls(
            spark.read.parquet(f"{path}/categories"),
            spark.read.parquet(f"{path}/weights"),
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Return ``prodid, predicted_category``: the most likely category with a matching feature.

        Products with no known features get the most common category, or null if the model is empty.
        """
        # If the weights can be broadcast, shuffle by product once, before the join fans out rows.
        partitioned = (
            colocate(features, ["prodid"]) if will_broadcast(self.weights) else features
        )
        matches = skew_join(partitioned, self.weights, "clue")
        known_features = skew_join(
            features, self.weights.select("clue").distinct(), "clue", "left_semi"
        )
        weight_sums = matches.groupBy("prodid", "category").agg(
            expr("sum(weight) AS evidence")
        )
        top_categories = (
            skew_join(weight_sums, self.categories, "category")
            .join(known_features.groupBy("prodid").count(), "prodid")
            .groupBy("prodid")
            .agg(
                expr(
                    "max(struct(prior + count * per_clue + evidence, category)) AS best"
                )
            )
        )
        default_category = self.categories.agg(
            expr("max(struct(prior, category)).category")
        ).first()[0]
        products = (
            features.select("prodid").distinct().join(top_categories, "prodid", "left")
        )
        return products.select(
            "prodid",
            coalesce("best.category", lit(default_category)).alias(
                "predicted_category"
            ),
        )


@dataclass(frozen=True)
class CategoryReport:
    """Predictions (``prodid, known_category, predicted_category``) and held-out accuracy."""

    predictions: DataFrame
    accuracy: float | None


def extract_product_features(catalog: Catalog) -> DataFrame:
    """Return ``prodid, clue``: 64-bit hashes of description tokens and populated attributes."""
    token_expr = r"explode_outer(regexp_extract_all(lower(description), r'[\p{L}\p{M}]+', 0)) AS word"
    tokens = get_standard_description(catalog).dropna().selectExpr("prodid", token_expr)
    feature_dfs = [
        tokens.selectExpr("prodid", "xxhash64(word) AS clue"),
        ext_spec_rows(catalog).selectExpr("prodid", "xxhash64(0, head, name) AS clue"),
    ]
    return union_all(feature_dfs).distinct()


def train(features: DataFrame, labels: DataFrame) -> CategoryModel:
    """Fit a model on the ``features`` of the products in ``labels`` (``prodid, category``)."""
    counts = stage(
        skew_join(features, labels, "prodid").groupBy("category", "clue").count()
    )
    smoothing_mass = _SMOOTHING * counts.select("clue").distinct().count()
    priors = labels.groupBy("category").agg(_log_fixed_point(count("*")).alias("prior"))
    categories = (
        counts.groupBy("category")
        .agg(
            _log_fixed_point(_SMOOTHING / (F.sum("count") + smoothing_mass)).alias(
                "per_clue"
            )
        )
        .join(priors, "category")
    )
    weight = _log_fixed_point(1 + col("count") / _SMOOTHING).alias("weight")
    return CategoryModel(categories, counts.select("clue", "category", weight))


def score_catalog(catalog: Catalog, model_folder: str) -> DataFrame:
    """Return ``prodid, predicted_category`` for all products, using the latest saved model."""
    return CategoryModel.load(catalog.spark, model_folder).predict(
        stage(extract_product_features(catalog))
    )


def propose_categories(
    catalog: Catalog, model_folder: str, held_out: Column | None = None
) -> CategoryReport:
    """Train and save a model, then predict categories for held-out and uncategorized products.

    ``held_out`` is a predicate on ``prodid``; by default, it selects ids that end in 0 or 5.
    """
    catalog.require("descriptions", *SPEC_TABLES)
    held_out = expr("right(prodid, 1) IN ('0', '5')") if held_out is None else held_out
    features = stage(extract_product_features(catalog))
    categories = stage(get_product_categories(catalog))
    training_labels = categories.where(~held_out)
    train(features, training_labels).save(model_folder)

    scoring_features = stage(
        skew_join(features, training_labels, "prodid", "left_anti")
    )
    predicted = CategoryModel.load(catalog.spark, model_folder).predict(
        scoring_features
    )
    predictions = stage(
        predicted.join(categories, "prodid", "left").selectExpr(
            "prodid", "category AS known_category", "predicted_category"
        )
    )
    accuracy = predictions.selectExpr(
        "avg(double(known_category = predicted_category))"
    ).first()[0]
    log.info("Accuracy on held-out products: %s", accuracy)
    return CategoryReport(predictions, accuracy)


def _log_fixed_point(value: Column) -> Column:
    return F.round(F.log(value) * 1e6).cast("long")
