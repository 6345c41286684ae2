"""Tests for model accuracy on held-out data, reproducibility and small training sets."""

from itertools import product
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from cataloom import read_catalog
from cataloom.codes import CATEGORY_NAME
from cataloom.learning import suggestions as suggesting
from cataloom.learning.categories import propose_categories, score_catalog
from cataloom.learning.suggestions import suggest_values
from cataloom.learning.templates import cluster_by_template
from cataloom.operators.specs import ext_spec_rows, get_product_categories
from tests.support import (
    assert_rows,
    collect_rows,
    session_settings,
    count_shuffled_rows,
)


@pytest.fixture
def sample(spark, sample_catalogs):
    return read_catalog(spark, str(sample_catalogs / "sf0.01"))


def test_predicts_categories_for_held_out_products(sample, tmp_path):
    report = propose_categories(sample, str(tmp_path))
    predictions = report.predictions.toPandas().set_index("prodid")
    holdout = predictions.dropna()
    assert holdout.index.str[-1].isin(["0", "5"]).all()
    is_correct = holdout.known_category == holdout.predicted_category
    assert report.accuracy == pytest.approx(is_correct.mean())
    assert report.accuracy > 0.9

    saved_model_predictions = dict(score_catalog(sample, str(tmp_path)).collect())
    assert (
        predictions.predicted_category.to_dict().items()
        <= saved_model_predictions.items()
    )


def test_held_out_labels_do_not_leak_into_training(catalog_of, tmp_path):
    catalog = catalog_of(
        descriptions=[
            ("P1", "kettle"),
            ("P2", "spoon"),
            ("P5", "Kettle"),
            ("P6", "spoon"),
            ("P7", None),
        ],
        main_lines=[
            ("P1", "c", "k", 1),
            ("P2", "c", "s", 1),
            ("P2", "c", "x", 0),
            ("P5", "c", "x", 1),
        ],
        main_terms=[
            ("c", "Category"),
            ("k", "Kettles"),
            ("s", "Spoons"),
            ("x", "Wrong"),
        ],
    )
    report = propose_categories(catalog, str(tmp_path))
    assert_rows(
        report.predictions, [("P5", "Wrong", "Kettles"), ("P6", None, "Spoons")]
    )


def test_predictions_are_null_without_training_data(catalog_of, tmp_path):
    report = propose_categories(catalog_of(descriptions=[("P1", "")]), str(tmp_path))
    assert_rows(report.predictions, [("P1", None, None)])
    assert report.accuracy is None


def test_template_clustering_explains_most_variance_and_is_deterministic(spark, sample):
    clusters_df = cluster_by_template(sample)
    spec_rows = ext_spec_rows(sample).toPandas().dropna(subset=["head", "name"])
    features = pd.crosstab(
        spec_rows.prodid, spec_rows["head"] + "/" + spec_rows["name"]
    ).clip(upper=1)
    assignments = clusters_df.toPandas().set_index("prodid").sort_index()

    assert assignments.attribute_count.to_dict() == features.sum(axis=1).to_dict()
    assert set(assignments.cluster) <= set(range(20))
    assert (
        assignments.cluster.groupby(features.apply(tuple, axis=1)).nunique().max() == 1
    )
    within_cluster_sse = (
        np.square(features - features.groupby(assignments.cluster).transform("mean"))
        .sum()
        .sum()
    )
    assert within_cluster_sse < 0.35 * np.square(features - features.mean()).sum().sum()

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = cluster_by_template(
            sample.replace(ext_lines=sample.ext_lines.repartition(5))
        )
        assert collect_rows(rerun_df) == collect_rows(clusters_df)


@pytest.mark.parametrize(("names", "clusters"), [("", 0), ("aa", 1), ("aab", 2)])
def test_template_clustering_handles_very_few_products(catalog_of, names, clusters):
    catalog = catalog_of(
        ext_lines=[(f"P{n}", "a", name, "a") for n, name in enumerate(names)]
        + [("Q", "a", "n", "a")],
        ext_terms=[("a", "A"), ("b", "B"), ("n", None)],
    )
    assignments = cluster_by_template(catalog).collect()
    assert (len(assignments), len({row.cluster for row in assignments})) == (
        len(names),
        clusters,
    )


def test_suggestions_outperform_category_mode_baseline_on_masked_values(sample):
    is_masked = expr("pmod(xxhash64(prodid, hdrid), 40) = 0")
    key_columns = ["prodid", "head", "name"]
    ground_truth = ext_spec_rows(
        sample.replace(ext_lines=sample.ext_lines.where(is_masked))
    ).toPandas()
    training_catalog = sample.replace(ext_lines=sample.ext_lines.where(~is_masked))
    suggestions = suggest_values(training_catalog).toPandas()
    assert not suggestions.duplicated(key_columns).any()
    assert suggestions.confidence.between(0, 1).all()

    categories = get_product_categories(sample).toPandas()
    training_specs = (
        ext_spec_rows(training_catalog).toPandas().dropna().merge(categories)
    )
    category_modes = training_specs.groupby(["category", "head", "name"]).lines.agg(
        lambda values: values.mode()[0]
    )
    evaluation = suggestions.merge(ground_truth.drop_duplicates(key_columns)).merge(
        categories
    )
    evaluation = evaluation.merge(category_modes.rename("usual_value").reset_index())
    is_correct = evaluation.suggested_value == evaluation.lines

    assert len(evaluation) > 300
    assert is_correct.mean() > (evaluation.usual_value == evaluation.lines).mean() + 0.2
    assert is_correct[evaluation.confidence > 0.8].mean() > 0.9
    assert is_correct.mean() == pytest.approx(evaluation.confidence.mean(), abs=0.1)


def test_suggestions_shuffle_only_values_from_peers_of_incomplete_products(
    catalog_of, large_plans, monkeypatch
):
    def stage_if_large_spy(df, stage_if_large=suggesting.stage_if_large):
        if "voters" in df.columns:
            shuffled_row_counts.append(count_shuffled_rows(df, ["lines"]))
        return stage_if_large(df)

    shuffled_row_counts = []
    colours = ["Red", "Blue", "Green"]
    terms = [
        (text, text) for text in (CATEGORY_NAME, "Kettle", "Body", "Colour", *colours)
    ]
    catalog = catalog_of(
        content=[(f"text{n}", 4, "<body>Boils water</body>") for n in range(100)],
        links=[(f"P{n}", f"text{n // 3}") for n in range(300)],
        main_lines=[(f"P{n}", CATEGORY_NAME, "Kettle", 1) for n in range(300)],
        ext_lines=[
            *((f"P{n}", "Body", "Colour", colours[n // 3 % 3]) for n in range(1, 300)),
            ("P0", "Body", "Body", "Kettle"),
        ],
        main_terms=terms,
        ext_terms=terms,
    )
    monkeypatch.setattr(suggesting, "stage_if_large", stage_if_large_spy)
    expected = ("P0", "Body", "Colour", "Red", "similar_products", 0.75)
    assert_rows(suggest_values(catalog), [expected])
    assert 0 < sum(shuffled_row_counts) < 10


def test_rare_attributes_separate_clusters_despite_many_common_attributes(catalog_of):
    lines = [
        (f"common{n}", "0", str(name), "0") for n in range(4) for name in range(8200)
    ]
    lines += [
        (f"group{group}-{n}", "0", str(9000 + 50 * group + name), "0")
        for group in range(3)
        for n in range(2)
        for name in range(50)
    ]
    catalog = catalog_of(
        ext_lines=lines, ext_terms=[(str(n), str(n)) for n in range(9200)]
    )
    assignments = {
        row.prodid: row.cluster for row in cluster_by_template(catalog).collect()
    }
    assert len(set(assignments.values())) == 4


def test_classifier_distinguishes_thousands_of_categories(catalog_of, tmp_path):
    words = ["".join(letters) for letters in product(ascii_lowercase[:17], repeat=3)]
    products = [(f"{word}-{digit}", word) for word in words for digit in "01"]
    catalog = catalog_of(
        descriptions=products,
        main_lines=[(prodid, "name", word, 1) for prodid, word in products],
        main_terms=[("name", "Category"), *((word, word) for word in words)],
    )
    assert propose_categories(catalog, str(tmp_path)).accuracy == 1


def test_suggestions_match_values_of_any_length_in_text(catalog_of):
    finishes = [
        "Brushed Dark Stainless Steel Trim",
        "Brushed Dark Stainless Iron",
        "Teal",
    ]
    product_finishes = [(f"P{n}", finishes[n % 3]) for n in range(33)]
    catalog = catalog_of(
        descriptions=[
            (prodid, f"Comes in {finish.lower()}!")
            for prodid, finish in product_finishes
        ],
        main_lines=[(prodid, "c", "k", 1) for prodid, _ in product_finishes],
        main_terms=[("c", "Category"), ("k", "Kettles")],
        ext_lines=[
            (prodid, "Body", "Finish", finish)
            for prodid, finish in product_finishes[3:]
        ]
        + [(prodid, "Body", "Body", "Body") for prodid, _ in product_finishes],
        ext_terms=[(text, text) for text in ("Body", "Finish", *finishes)],
    )
    assert_rows(
        suggest_values(catalog).select("prodid", "suggested_value", "evidence"),
        [(prodid, finish, "text") for prodid, finish in product_finishes[:3]],
    )
