"""Tests that decontamination finds all benchmark n-grams and leaves other content unchanged."""

import pytest

from cataloom.llm import queries
from cataloom.llm.decontamination import (
    find_benchmark_overlap,
    drop_contaminated,
    remove_contaminated_spans,
)
from tests.llm.brute_force import to_rows, find_benchmark_hits, sha256
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


def test_contamination_query_matches_brute_force(
    spark, sample_corpus, sample_texts, sample_table
):
    items = [(row["item_id"], row["text"]) for row in sample_table("benchmark")]
    expected = [
        (
            doc_id,
            word_count,
            len(positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(positions),
        )
        for doc_id, (word_count, positions, item_ids) in find_benchmark_hits(
            sample_texts, items
        ).items()
    ]
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_contamination(spark, sample_corpus), expected)


@pytest.mark.parametrize("broadcast_hashes", [2, 1000])
def test_overlap_is_exact_below_and_above_broadcast_limit(
    spark, large_plans, broadcast_hashes
):
    passage = make_random_text(1, 14)
    items = [
        (2, passage),
        (10, passage.upper()),
        (3, "two words"),
        (4, "école"),
        (5, "k"),
        (None, "end"),
        (6, None),
        (7, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        passage.replace(" ", ",\n_"),
        " ".join(passage.split()[:9]),
        "two",
        f"{make_random_text(2, 20_000)} {passage} {passage}",
        *[f"{n} {passage}" for n in range(20)],
    ]
    docs = with_conflicting_columns(make_corpus(spark, texts))
    overlap = find_benchmark_overlap(
        docs, benchmark(spark, items), 10, broadcast_hashes
    )
    assert_rows(overlap, to_rows(find_benchmark_hits(dict(enumerate(texts)), items)))


def test_removes_contaminated_documents_or_spans(spark):
    contaminated_text = '"Keep THIS, Red-green blue! And\nthis.'
    rows = [(1, contaminated_text), (1, "red green"), (None, "RED green blue")]
    docs = with_conflicting_columns(
        make_corpus(spark, [*rows, (2, None), (2, None), (None, "")])
    )
    items = benchmark(spark, ["red green blue"])
    assert collect_rows(drop_contaminated(docs, items)) == collect_rows(
        docs.where("text IS NULL OR text NOT LIKE '%blue%'")
    )
    cleaned = remove_contaminated_spans(docs, items)
    assert cleaned.columns == docs.columns
    assert_rows(
        cleaned.select("doc_id", "text"),
        [(1, '"Keep THIS, And\nthis.'), (1, "red green"), *[(None, ""), (2, None)] * 2],
    )


def test_handles_empty_corpus_or_benchmark(spark):
    docs = make_corpus(spark, [(1, "a b"), (1, "a b")])
    assert_rows(find_benchmark_overlap(docs, benchmark(spark, [])), [(1, 2, (), ())])
    assert_rows(
        find_benchmark_overlap(make_corpus(spark, []), benchmark(spark, ["a"])), []
    )
    assert_rows(
        remove_contaminated_spans(make_corpus(spark, []), benchmark(spark, ["a"])), []
    )


def test_removes_span_near_end_of_long_text(spark):
    long_text = make_random_text(1, 100_000)
    passage = make_random_text(2, 12)
    docs = make_corpus(spark, [f"{long_text} {passage} end"])
    cleaned = remove_contaminated_spans(docs, benchmark(spark, [passage]))
    assert_rows(cleaned, [(0, f"{long_text} end")])
