"""Tests that the sparse suffix array finds the same repeated bytes as a brute-force window count."""

import random
import re
from collections import defaultdict

import pytest

from cataloom.llm import queries
from cataloom.llm.suffix_array import remove_repeats, find_repeat_groups
from tests.llm.brute_force import (
    to_rows,
    find_maximal_repeats,
    sha256,
    remove_repeated_bytes,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def make_overlapping_texts(seed, text_count, length):
    """Build texts from random substrings of one passage so that repeats overlap and nest."""
    rng = random.Random(seed)
    passage = make_random_text(seed, length // 2)
    spans = (sorted(rng.sample(range(len(passage)), 2)) for _ in range(3 * text_count))
    substrings = [passage[start:stop] for start, stop in spans]
    return [rng.choice("|é").join(substrings[n::text_count]) for n in range(text_count)]


def assert_matches_brute_force(spark, texts, min_length, **options):
    docs = with_conflicting_columns(make_corpus(spark, texts))
    expected = remove_repeated_bytes(dict(enumerate(texts)), min_length)
    assert_rows(remove_repeats(docs, min_length, **options), to_rows(expected))


def collect_repeat_groups(spark, texts, *args):
    groups = defaultdict(list)
    for row in find_repeat_groups(
        with_conflicting_columns(make_corpus(spark, texts)), *args
    ).collect():
        groups[row.repeat_id].append((row.doc_id, row.start, row.length))
    return sorted(map(sorted, groups.values()))


def test_query_matches_brute_force(spark, sample_corpus, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(removed_spans),
            sha256(deduped_bytes),
        )
        for doc_id, (size, removed_spans, deduped_bytes) in remove_repeated_bytes(
            sample_texts, 400
        ).items()
    ]
    assert any(0 < removed_count < size for _, size, removed_count, *_ in expected)
    assert_rows(queries.repeated_bytes(spark, sample_corpus), expected)


def test_repeats_at_threshold_within_documents_and_inside_multibyte_characters(spark):
    at_threshold = make_random_text(1, 100)[:400]
    below_threshold = make_random_text(2, 100)[:399]
    unsplit = make_random_text(3, 100)[:500]
    long_text = make_random_text(4, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            at_threshold,
            f"<{at_threshold}>",
            f"({below_threshold})",
            f"[{below_threshold}]",
        ],
        *[unsplit, unsplit[:250], unsplit[250:]],
        *["a" * 400, "b" * 401, "de " * 30_000, f"x{below_threshold[:200] * 3}y"],
        *[make_random_text(5, 90) + "é", make_random_text(5, 90) + "è"],
        *[long_text, long_text[65_300:65_800]],
    ]
    assert_matches_brute_force(spark, texts, 400)


def test_very_long_texts_with_thousands_of_separate_repeats(spark):
    passages = [make_random_text(seed, 80) for seed in range(10_000)]
    result_df = remove_repeats(
        make_corpus(spark, ["|".join(passages), "#".join(passages)])
    )
    assert_rows(
        result_df.selectExpr("doc_id", "size(removed)", "kept"),
        [(0, 10_000, b"|" * 9_999), (1, 10_000, b"#" * 9_999)],
    )


@pytest.mark.parametrize("min_length", [1, 30, 100])
def test_nested_and_overlapping_repeats(spark, min_length):
    texts = [
        text
        for seed in range(40)
        for text in make_overlapping_texts(seed, 2, max(min_length, 10))
    ]
    assert_matches_brute_force(spark, texts, min_length)


def test_splitting_skewed_anchors_preserves_repeats(spark, large_plans):
    boilerplate = make_random_text(9, 16)
    texts = [
        f"{make_random_text(n, 20)} {boilerplate} {make_random_text(100 + n % 9, 20)}"
        for n in range(12)
    ]
    assert_matches_brute_force(
        spark, [*texts, *make_overlapping_texts(7, 5, 100)], 100, max_anchor_segments=2
    )


def test_repeated_passage_forms_one_group_regardless_of_length(spark):
    passage = make_random_text(1, 1000)[:5000]
    long_text = make_random_text(2, 12_000)
    texts = [f"a{passage}b", f"cc{passage}d", *[(2, long_text)] * 2, *EDGE_CASE_TEXTS]
    assert collect_repeat_groups(spark, texts) == [
        [(0, 1, 5000), (1, 2, 5000)],
        [(2, 0, len(long_text))],
    ]


def test_splitting_skewed_groups_preserves_repeats(spark):
    texts = [
        f"{n % 3}shared start {make_random_text(n, 12, vocabulary=2)}"
        for n in range(25)
    ]
    assert collect_repeat_groups(spark, texts, 12, 8) == find_maximal_repeats(
        dict(enumerate(texts)), 12
    )


def test_groups_contain_all_occurrences_of_maximal_repeats(spark):
    texts = [
        *make_overlapping_texts(3, 12, 100),
        "ab" * 80,
        *make_overlapping_texts(4, 3, 1000),
    ]
    groups = collect_repeat_groups(spark, texts, 100)
    encoded_texts = [text.encode() for text in texts]
    assert groups == find_maximal_repeats(dict(enumerate(texts)), 100)
    assert max(map(len, groups)) > 5
    for occurrences in groups:
        doc_id, start, length = occurrences[0]
        pattern = re.compile(
            b"(?=%s)" % re.escape(encoded_texts[doc_id][start : start + length])
        )
        expected = [
            (n, match.start(), length)
            for n, t in enumerate(encoded_texts)
            for match in pattern.finditer(t)
        ]
        assert sorted(occurrences) == expected and len(expected) > 1 and length >= 100


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [(1, "abcd"), (1, "abcd"), (1, "efgh"), (None, "xabc"), (None, "ijkl")]
    assert_rows(
        remove_repeats(make_corpus(spark, rows), 3).select("doc_id", "kept"),
        [(1, b""), (1, b""), (1, b"efgh"), (None, b"x"), (None, b"ijkl")],
    )
    assert_rows(remove_repeats(make_corpus(spark, [])), [])
    assert collect_repeat_groups(spark, []) == []
