"""Tests reduced-neighborhood search against brute-force string comparison. All misspellings are synthetic."""

import random
from itertools import product

import pytest

from cataloom.llm.spelling import (
    generate_candidate_pairs,
    extract_alphabetic_words,
    find_spelling_variants,
)
from cataloom.plans.reshape import create_literal_table
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, with_conflicting_columns
from tests.support import assert_rows


def make_word_table(spark, words):
    words_df = create_literal_table(spark, [(word,) for word in words], "word string")
    return with_conflicting_columns(words_df).selectExpr(
        "*", "0 AS n", "'x' AS form", "'y' AS other"
    )


def test_resolves_variants_to_root_and_breaks_ties_lexicographically(spark):
    counts = {
        "catalogue": 2000,
        "cataloge": 200,
        "catalog": 20,
        "katalog": 2,
        "cataloger": 20,
    }
    counts |= {
        "élégantz": 30,
        "élégantà": 30,
        "élégant": 3,
        "élégants": 4,
        "cataloque": 1,
    }
    words = [word for word, n in counts.items() for _ in range(n)] + [
        None,
        "",
        "catalo",
    ] * 5
    assert_rows(
        find_spelling_variants(make_word_table(spark, words)),
        [
            ("catalogue", None, "catalogue", 2000, 1, None),
            ("cataloge", "catalogue", "catalogue", 200, 3, 2000),
            ("catalog", "cataloge", "catalogue", 20, 2, 200),
            ("cataloger", "cataloge", "catalogue", 20, 1, 200),
            ("katalog", "catalog", "catalogue", 2, 1, 20),
            ("élégantz", None, "élégantz", 30, 3, None),
            ("élégantà", None, "élégantà", 30, 3, None),
            ("élégant", "élégantz", "élégantz", 3, 3, 30),
            ("élégants", None, "élégants", 4, 3, None),
        ],
    )


@pytest.mark.parametrize(("symbols", "filter_bits"), [(1, 1), (4, 1 << 20)])
def test_dense_vocabulary_matches_brute_force(spark, large_plans, symbols, filter_bits):
    rng = random.Random(symbols)
    letters = "aabcé\U0001f600"
    words = ["".join(rng.choices(letters, k=rng.randint(1, 8))) for _ in range(6000)]
    expected = brute_force.spelling_variants(words, 1, 1, 2)
    assert sum(form not in (None, root) for _, form, root, *_ in expected) > 100
    words_df = make_word_table(spark, words)
    assert_rows(
        find_spelling_variants(words_df, 1, 1, 2, symbols, filter_bits), expected
    )


def test_finds_variants_of_very_long_word(spark):
    word = "".join(random.Random(0).choices("abcdef", k=150_000))
    variants = [
        word[1:],
        word + "a",
        word[:70_000] + "z" + word[70_001:],
        "zz" + word[2:],
    ]
    words = [word] * 20 + variants * 2
    assert_rows(
        find_spelling_variants(make_word_table(spark, words)),
        brute_force.spelling_variants(words),
    )


def test_shared_reduced_form_does_not_generate_all_pairs(spark):
    words = [("".join(letters), 1) for letters in product("ab", repeat=12)]
    vocabulary_df = create_literal_table(spark, words, "word string, n long")
    assert generate_candidate_pairs(vocabulary_df, symbols=1).count() == len(words) * (
        2 * 64 - 1
    )


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:3]),
        (None, "ÉCOLE, Straße×2 naïve_Word İx"),
        *[(7, "Abc")] * 2,
    ]
    assert_rows(
        extract_alphabetic_words(with_conflicting_columns(make_corpus(spark, rows)), 2),
        [
            (None, "École"),
            (None, "straße×"),
            (None, "naïve"),
            (None, "word"),
            *[(7, "abc")] * 2,
        ],
    )


def test_handles_empty_input_and_rejects_min_ratio_that_allows_cycles(spark):
    assert_rows(
        find_spelling_variants(extract_alphabetic_words(make_corpus(spark, []))), []
    )
    with pytest.raises(ValueError, match="exceed 1"):
        find_spelling_variants(make_word_table(spark, []), min_ratio=1)
