"""Tests for source mixing: target weights, Poisson sampling and partition-independent ordering."""

import math
import statistics
import struct
from collections import Counter

import pytest
from pyspark.sql.functions import expr
from xxhash import xxh64_intdigest

from cataloom.llm import queries
from cataloom.llm.mixing import mix_sources, compute_repetition_rates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, session_settings


@pytest.fixture
def docs(spark):
    """Return a skewed corpus: 16,000 web documents, 3,000 books and 1,000 with a null source."""
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "string(id) AS text", source_expr
    )


def test_source_proportions_match_target_weights(docs):
    mixed_df = mix_sources(docs, {"web": 2, "books": 5, None: 3, "absent": 9}, epochs=2)
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"web": 8_000, "books": 20_000, None: 12_000}, rel=0.04
    )


@pytest.mark.parametrize("rate", [0.3, 2.5])
def test_copy_counts_follow_poisson_distribution(docs, rate):
    mixed_rows = (
        mix_sources(docs, temperature=1, epochs=rate).select("doc_id", "copy").collect()
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert set(mixed_rows) == {
        (n, copy_index)
        for n, total in copy_counts.items()
        for copy_index in range(total)
    }
    histogram = Counter(copy_counts[n] for n in range(20_000))
    for k in range(8):
        expected = 20_000 * math.exp(-rate) * rate**k / math.factorial(k)
        assert abs(histogram[k] - expected) < 4 * math.sqrt(expected) + 1


def test_large_rate_preserves_poisson_mean_and_variance(docs):
    mixed_df = mix_sources(docs.where("doc_id < 200"), epochs=1000)
    copy_counts = [row["count"] for row in mixed_df.groupBy("doc_id").count().collect()]
    assert statistics.mean(copy_counts) == pytest.approx(1000, rel=0.01)
    assert statistics.variance(copy_counts) == pytest.approx(1000, rel=0.35)
    contiguity_df = mixed_df.groupBy("doc_id").agg(
        expr("count(DISTINCT copy) = max(copy) + 1 AS whole")
    )
    assert contiguity_df.where(
        "NOT whole"
    ).isEmpty() and mixed_df.distinct().count() == sum(copy_counts)
    assert "Exchange hashpartitioning(draw" in get_physical_plan(mixed_df)


def test_order_is_random_and_depends_only_on_seed(spark, docs):
    baseline = mix_sources(docs).collect()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert mix_sources(docs.repartition(5)).collect() == baseline
    assert mix_sources(docs, seed=1).collect() != baseline
    assert baseline == sorted(baseline, key=lambda row: row.shuffle_key)
    assert (
        abs(
            statistics.correlation(
                range(len(baseline)), [row.doc_id for row in baseline]
            )
        )
        < 0.03
    )


def test_repetition_rates_support_custom_sizes_and_omitted_sources(docs):
    size = expr("CASE source WHEN 'web' THEN 1 WHEN 'books' THEN 8 END")
    assert_rows(
        compute_repetition_rates(docs, {"web": 1, None: 1}, size=size),
        [
            ("web", 16_000, 16_000, 1, 2.5),
            ("books", 3_000, 24_000, 0, 0),
            (None, 1_000, 0, 0, 0),
        ],
    )


def test_preserves_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (20, make_random_text(1, 50_000)),
        (21, "x"),
        (21, "x"),
    ]
    edge_case_df = with_conflicting_columns(make_corpus(spark, rows)).selectExpr(
        "*", "string(NULL) AS source"
    )
    mixed_df = mix_sources(edge_case_df.selectExpr("*", "'old' AS copy"), epochs=20)
    added_columns = ["target_weight", "repetition_rate", "copy", "shuffle_key"]
    assert mixed_df.columns == edge_case_df.columns + added_columns
    assert {row[: len(edge_case_df.columns)] for row in mixed_df.collect()} == set(
        edge_case_df.collect()
    )
    assert_rows(
        mixed_df.where("doc_id = 21").groupBy("copy").count().drop("copy").distinct(),
        [(2,)],
    )


def test_handles_empty_input_and_zero_weight_and_rejects_negative_weight(docs):
    assert_rows(mix_sources(docs.limit(0)), [])
    assert_rows(mix_sources(docs, {"web": 0}), [])
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})


def test_query_preserves_texts_and_approximate_row_count(
    spark, sample_corpus, sample_texts
):
    mixed_rows = queries.mixed_sources(spark, sample_corpus).collect()
    assert len(mixed_rows) == pytest.approx(len(sample_texts), rel=0.12)
    assert all(row.text == sample_texts[row.doc_id] for row in mixed_rows)


def test_query_matches_poisson_inverse_cdf_sampling(spark, sample_corpus, sample_table):
    rows, expected = sample_table("documents"), []
    source_counts = Counter(row["source"] for row in rows)
    for row in rows:
        rate = (
            len(rows)
            / sum(map(math.sqrt, source_counts.values()))
            / math.sqrt(source_counts[row["source"]])
        )
        row_hash = 42
        text_hash = xxh64_intdigest((row["text"] or "").encode(), 42)
        for fmt, value in [("<i", 0), ("<q", row["doc_id"]), ("<Q", text_hash)]:
            row_hash = xxh64_intdigest(struct.pack(fmt, value), row_hash)
        remainder, copy_index = row_hash / 2**64, 0
        while (
            remainder := remainder
            - math.exp(-rate) * rate**copy_index / math.factorial(copy_index)
        ) >= 0:
            expected.append((row["doc_id"], copy_index))
            copy_index += 1
    assert_rows(
        queries.mixed_sources(spark, sample_corpus).select("doc_id", "copy"), expected
    )
