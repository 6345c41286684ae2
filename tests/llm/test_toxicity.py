"""Tests for detecting toxic sentences from document-level labels. All insults are made up."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh32_intdigest

from cataloom.llm import queries
from cataloom.llm.corpus import in_fold
from cataloom.llm.examples import sample_labelled_docs
from cataloom.llm.toxicity import (
    FEATURES,
    STEM_LENGTHS,
    Sentences,
    ToxicityModel,
    fit_toxicity_model,
)
from tests.llm.brute_force import split_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows

INSULTS = ["you utter snorkwit", "what a Grumblefop", "snorkwits, all of them"]


def make_sentences(seed, count):
    return [
        make_random_text(1000 * seed + n, 8, vocabulary=300) + "." for n in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = []
    for doc_id in range(200):
        sentences = make_sentences(doc_id, 3 + doc_id % 20)
        if doc_id % 4 == 0:
            sentences.insert(
                doc_id % 3, f"{make_random_text(doc_id, 3, 300)} {INSULTS[doc_id % 3]}!"
            )
        texts.append(" ".join(sentences))
    docs = make_corpus(
        spark, [*texts, (0, texts[0]), (None, "unlabelled"), (204, None)]
    )
    return fit_toxicity_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    )


@pytest.fixture(scope="module")
def random_weights():
    return np.append(np.random.default_rng(0).random(FEATURES) / 8, -6)


def test_document_score_is_noisy_or_of_sentence_scores(spark, random_weights):
    def compute_reference_score(text):
        non_toxic_prob = 1
        for sentence in re.split(r"\n|(?<=[.!?])\s|(?<=[.!?]\")\s", text or ""):
            logit = random_weights[-1] if split_words(sentence) else -math.inf
            for word in split_words(sentence):
                token = word.lower().strip('.,!?"')
                for seed, feature in enumerate(
                    [token, *(token[:n] for n in STEM_LENGTHS)]
                ):
                    logit += random_weights[
                        xxh32_intdigest(feature.encode(), seed) % FEATURES
                    ]
            non_toxic_prob /= 1 + math.exp(logit)
        return 1 - non_toxic_prob

    rng = random.Random(0)
    fragments = [
        "Über",
        "ordinarily",
        "a",
        "3.5",
        "end.",
        "so?",
        '"said."',
        "and,",
        "\n",
        "\n\n",
        "\t",
    ]
    texts = [None, "", *(" ".join(rng.choices(fragments, k=n)) for n in range(80))]
    actual = collect_by_id(
        ToxicityModel(random_weights).score(make_corpus(spark, texts))
    )
    assert [actual[n].score for n in range(len(texts))] == pytest.approx(
        [*map(compute_reference_score, texts)]
    )


def test_gradient_matches_finite_differences(random_weights):
    sentences = Sentences.of(
        pa.array(["one two. three\nfour one", "two two five", "", "six. seven"])
    )
    labels = np.array([1, 0, 0, 0.5])
    gradient = np.zeros(FEATURES + 1)
    sentences.add_gradient(random_weights, labels, gradient)

    def log_loss(weights):
        probs = sentences.noisy_or(sentences.logits(weights)).clip(1e-300)
        return -(labels * np.log(probs) + (1 - labels) * np.log1p(-probs)).sum()

    step = 1e-6 * np.random.default_rng(1).normal(size=len(gradient))
    central_difference = (
        log_loss(random_weights + step) - log_loss(random_weights - step)
    ) / 2
    assert central_difference == pytest.approx(gradient @ step, rel=1e-4)


def test_locates_toxic_sentences_in_long_documents(spark, model):
    non_toxic_text = " ".join(make_sentences(900, 30_000))
    insult = "É\U0001f600 w7 you utter SNORKWITTED one!"
    texts = [
        non_toxic_text[:3000],
        f"{non_toxic_text}\n {insult} w1 w2.\nwhat a grumblefop\nw3",
    ]
    docs = make_corpus(spark, texts)
    assert_rows(
        model.score(docs).selectExpr("doc_id", "score >= 0.5"), [(0, False), (1, True)]
    )
    toxic_sentences = model.offending_sentences(docs).collect()
    assert [row.sentence for row in toxic_sentences] == [insult, "what a grumblefop"]
    assert all(texts[1][row.start : row.end] == row.sentence for row in toxic_sentences)


def test_reports_highest_scoring_sentence_when_only_document_exceeds_threshold(spark):
    weights = np.append(np.full(FEATURES, 0.01), -1)
    (row,) = (
        ToxicityModel(weights).score(make_corpus(spark, ["a. b c. d e. f"])).collect()
    )
    assert row.score > 0.5 and [(span.start, span.end) for span in row.offending] == [
        (3, 7)
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, INSULTS[0]),
        (None, INSULTS[0]),
        (8, "w1"),
        (8, "w1"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows)).selectExpr(
        "*", "'old' score", "1 _verdict"
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(rows)
    assert all(
        (row.score >= 0.5) == bool(row.offending) == (row.doc_id is None)
        for row in scored
    )
    assert [row.score for row in scored if row.doc_id in (0, 1, 2)] == [0, 0, 0]
    non_toxic_docs = model.keep_harmless(docs)
    assert non_toxic_docs.columns == docs.columns
    assert_rows(non_toxic_docs, map(tuple, docs.where("doc_id IS NOT NULL").collect()))


def test_handles_empty_training_and_scoring_inputs(spark):
    docs = make_corpus(spark, ["a", None])
    model = fit_toxicity_model(docs.limit(0), docs.selectExpr("doc_id", "1 AS toxic"))
    assert model.keep_harmless(docs).count() == 2
    assert_rows(model.offending_sentences(docs.limit(0)), [])


def test_sample_respects_row_and_byte_limits(spark):
    docs = make_corpus(spark, ["x" * 1000 if n % 2 else "x" * 10 for n in range(100)])
    labels = docs.selectExpr("doc_id", "IF(doc_id < 80, 1, NULL) AS toxic")
    assert (
        sample_labelled_docs(
            docs, labels, "toxic", max_examples=30, max_bytes=10**6
        ).count()
        == 30
    )
    sample = sample_labelled_docs(
        docs, labels, "toxic", max_examples=1000, max_bytes=999
    )
    assert_rows(sample.select("doc_id"), [(n,) for n in range(0, 80, 2)])


def test_predicts_held_out_labels(spark, sample_catalogs):
    location = str(sample_catalogs / "sf0.1")
    labels = queries.read_table(spark, location, "labels")
    held_out = (
        queries.toxicity_scores(spark, location)
        .where("held_out")
        .join(labels, "doc_id")
    )
    positive_rate_by_label = dict(held_out.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_held_out_labels_and_extra_columns_do_not_leak_into_training(
    spark, sample_corpus, tmp_path
):
    labels = queries.read_table(spark, sample_corpus, "labels")
    flipped_labels = labels.withColumn(
        "toxic", (in_fold(5, 0) != (labels.toxic == 1)).cast("int")
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents = queries.read_table(spark, sample_corpus, "documents")
    documents.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores = collect_by_id(queries.toxicity_scores(spark, sample_corpus))
    assert len(scores) == documents.count()
    assert collect_by_id(queries.toxicity_scores(spark, str(tmp_path))) == scores
