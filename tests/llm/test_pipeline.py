"""Tests that each pipeline stage removes exactly the expected rows from its input."""

from collections import Counter

import pytest

import corpus_pipeline
from cataloom.llm import queries
from cataloom.plans.staging import stage
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def test_chained_stages_match_reference_results(spark, sample_corpus, sample_table):
    stage_dfs = [queries.read_table(spark, sample_corpus, "documents")]
    for _, transform in corpus_pipeline.STAGES:
        stage_dfs.append(stage(transform(spark, stage_dfs[-1], sample_corpus)))
    *filtered_dfs, mixed_df = stage_dfs
    assert all(df.dtypes == stage_dfs[0].dtypes for df in filtered_dfs)
    raw, high_quality, exact_deduped, near_deduped, decontaminated = (
        {doc_id: row.text for doc_id, row in collect_by_id(df).items()}
        for df in filtered_dfs
    )
    assert (
        len(raw)
        > len(high_quality)
        > len(exact_deduped)
        > len(near_deduped)
        > len(decontaminated)
        > len(raw) / 2
    )

    scores = collect_by_id(queries.quality_scores(spark, sample_corpus))
    assert high_quality.keys() == {
        doc_id for doc_id, row in scores.items() if row.predicted
    }
    min_id_by_text = {
        brute_force.normalise_whitespace(high_quality[n]): n
        for n in sorted(high_quality, reverse=True)
    }
    assert exact_deduped.keys() == set(min_id_by_text.values())
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in exact_deduped.items()
    }
    assert near_deduped.keys() == set(
        brute_force.find_connected_components(fingerprints).values()
    )
    benchmark_items = [
        (row["item_id"], row["text"]) for row in sample_table("benchmark")
    ]
    hits = brute_force.find_benchmark_hits(near_deduped, benchmark_items)
    assert decontaminated == {
        doc_id: raw[doc_id] for doc_id, (_, hit, _) in hits.items() if not hit
    }

    assert {row.doc_id for row in mixed_df.collect()} < decontaminated.keys()
    assert mixed_df.count() == pytest.approx(len(decontaminated), rel=0.15)
    assert collect_rows(corpus_pipeline.run(spark, sample_corpus)) == collect_rows(
        mixed_df
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, sample_corpus, sample_table, name
):
    transform = dict(corpus_pipeline.STAGES)[name]
    long_text = make_random_text(1, 100_000)
    benchmark_text = sample_table("benchmark")[0]["text"]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, long_text),
    ]
    rows += [
        (None, benchmark_text),
        *[(20, row["text"]) for row in sample_table("documents")[:4]] * 2,
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows)).selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    result_df = transform(spark, docs, sample_corpus)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    result_rows = result_df.collect()
    assert {row[: len(docs.columns)] for row in result_rows} <= set(docs.collect())
    assert_rows(transform(spark, docs.limit(0), sample_corpus), [])

    actual, rows = Counter(row[:2] for row in result_rows), sorted(
        rows, key=lambda row: row[0] is None
    )
    if name == "source_mixing":
        copy_counts = Counter((row.doc_id, row.text, row.copy) for row in result_rows)
        assert copy_counts and all(
            n == rows.count(key[:2]) for key, n in copy_counts.items()
        )
        return
    texts = dict(enumerate(text for _, text in rows))
    if name == "quality_classifier":
        scored_rows = queries.quality_model(spark, sample_corpus).score(docs).collect()
        expected = [row[:2] for row in scored_rows if row.score >= 0.3]
    elif name == "exact_dedup":
        expected = {
            brute_force.normalise_whitespace(row[1]): row for row in reversed(rows)
        }.values()
    elif name == "simhash_near_dedup":
        components = brute_force.find_connected_components(
            {n: brute_force.simhash(t) for n, t in texts.items()}
        )
        expected = [
            row for n, row in enumerate(rows) if row[0] == rows[components[n]][0]
        ]
    else:
        benchmark_items = [
            (row["item_id"], row["text"]) for row in sample_table("benchmark")
        ]
        hits = brute_force.find_benchmark_hits(texts, benchmark_items)
        expected = [row for n, row in enumerate(rows) if not hits[n][1]]
    assert actual == Counter(expected) and 0 < len(result_rows) < len(rows)
