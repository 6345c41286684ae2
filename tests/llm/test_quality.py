"""Tests that the factorisation machine matches its definition and is accurate on held-out labels."""

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import regex
from xxhash import xxh32_intdigest

from cataloom.llm import quality, queries
from cataloom.llm.corpus import in_fold
from cataloom.llm.quality import QualityModel, SparseRows, fit_quality_model, logits
from tests.llm.brute_force import lowercase_ascii, split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 30))
    rows = SparseRows(
        rng.permutation(30)[:12], rng.normal(size=12), np.array([1, 7, 4])
    )
    for row_index, score in enumerate(logits(parameters, rows)[0]):
        features, values, _ = rows.take(np.array([row_index]))
        terms = parameters.T[features] * values[:, None]
        interaction_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        assert score == pytest.approx(terms[:, 0].sum() + interaction_sum)


def compute_reference_features(text):
    """Return a text's feature values keyed by feature index, computed one word at a time."""
    words = split_words(text)
    word_hashes = [
        xxh32_intdigest(lowercase_ascii(word).encode()) % 2**16 for word in words
    ]
    word_count = max(len(words), 1)
    bigrams = list(pairwise(word_hashes))
    term_frequencies = {
        feature: n / word_count for feature, n in Counter(word_hashes).items()
    }
    statistics = [
        *(
            sum(bool(regex.search(s, word)) for word in words) / word_count
            for s in quality._WORD_SHAPE_PATTERNS
        ),
        math.log2(1 + len(words)) / 16,
        len(text.encode()) / word_count / 24,
        text.count("\n") / word_count,
        len(term_frequencies) / word_count,
        (len(bigrams) - len(set(bigrams))) / word_count,
        math.hypot(*term_frequencies.values()),
    ]
    features = {
        feature: math.sqrt(frequency) for feature, frequency in term_frequencies.items()
    }
    for index, value in enumerate(statistics):
        offset = 2**16 + 2**10 + 17 * index
        features |= {offset: min(value, 1), offset + 1 + min(int(16 * value), 15): 1}
    return features


def test_score_matches_reference_factorisation_machine(spark, sample_texts):
    parameters = np.random.default_rng(1).normal(0, 0.2, (5, quality._NUM_FEATURES))
    texts = [
        *EDGE_CASE_TEXTS,
        *[text for text in sample_texts.values() if len(text) < 1200][:40],
    ]
    actual = collect_by_id(QualityModel(parameters).score(make_corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        terms = [
            parameters[:, f] * value
            for f, value in compute_reference_features(text or "").items()
        ]
        logit = sum(terms)[0] + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        assert actual[doc_id].score == pytest.approx(
            1 / (1 + math.exp(-logit)), rel=1e-4
        )


@pytest.mark.parametrize("examples", [1, 100, 50_000])
def test_training_samples_every_example_equally_often(examples):
    batches = quality.iter_shuffled_batches(examples, np.random.default_rng(0))
    sample_counts = np.bincount(np.concatenate(list(batches)))
    assert (
        len(sample_counts) == examples
        and sample_counts.min() == sample_counts.max() > 1
    )


def test_predicts_held_out_labels_without_leakage(
    spark, sample_corpus, sample_table, tmp_path
):
    scores = collect_by_id(queries.quality_scores(spark, sample_corpus))
    assert len(scores) == len(sample_table("documents"))
    held_out = [row for row in sample_table("labels") if scores[row["doc_id"]].held_out]
    for label in (0, 1):
        predictions = [
            scores[row["doc_id"]].predicted
            for row in held_out
            if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    labels_df = queries.read_table(spark, sample_corpus, "labels")
    flipped_df = labels_df.withColumn(
        "quality", (in_fold(5, 0) != (labels_df.quality == 1)).cast("int")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_table(spark, sample_corpus, "documents")
    docs.drop("lang", "source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == scores


def test_learns_word_metadata_interaction(spark):
    docs = spark.range(200).selectExpr(
        "id AS doc_id",
        "IF(id % 2 = 0, 'heads', 'tails') AS text",
        "IF(id % 4 < 2, 'x', NULL) AS site",
    )
    labels_df = docs.selectExpr(
        "doc_id", "int((text = 'heads') = (site IS NULL)) AS quality"
    )
    model = fit_quality_model(
        docs, labels_df.where("doc_id < 100"), ["site"], max_examples=60
    )
    assert collect_rows(model.keep_good(docs, 0.5).select("doc_id")) == collect_rows(
        labels_df.where("quality = 1").select("doc_id")
    )


def test_scores_untruncated_texts_and_edge_case_rows(spark):
    # The uppercase texts are synthetic low-quality examples.
    texts = [
        (
            make_random_text(n, 60).upper().replace(" ", "!! ")
            if n % 2
            else make_random_text(n, 60)
        )
        for n in range(60)
    ]
    docs = make_corpus(spark, [*texts, (0, texts[0]), (None, None)])
    labels_df = docs.selectExpr(
        "doc_id", "IF(doc_id < 50, 1 - doc_id % 2, NULL) AS quality"
    )
    model = fit_quality_model(docs, labels_df)

    text_with_spam_suffix = " ".join([texts[0], *[texts[1]] * 3000])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, texts[58]),
        (None, texts[58]),
        (20, text_with_spam_suffix),
    ]
    edge_case_df = with_conflicting_columns(make_corpus(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    scored_rows = model.score(edge_case_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    filtered_df = model.keep_good(edge_case_df)
    assert filtered_df.schema == edge_case_df.schema
    assert_rows(
        filtered_df.where("doc_id IS NULL OR doc_id = 20").select("text"),
        [(texts[58],)] * 2,
    )


def test_empty_training_set_yields_scores_of_one_half(spark):
    docs = make_corpus(spark, ["a", None])
    model = fit_quality_model(docs.limit(0), docs.selectExpr("doc_id", "1 AS quality"))
    assert_rows(model.score(docs).select("score"), [(0.5,), (0.5,)])
    assert_rows(model.score(docs.limit(0)), [])
