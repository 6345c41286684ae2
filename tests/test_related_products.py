"""Test similar products and product families against brute-force reference implementations."""

from collections import defaultdict
from itertools import combinations
from random import Random

import pytest

from cataloom import read_catalog
from cataloom.operators import replacements
from cataloom.operators.families import find_product_families
from cataloom.operators.replacements import find_replacement_products
from cataloom.operators.similarity import (
    generate_candidate_pairs,
    get_distinct_line_sets,
    similar_products,
)
from cataloom.queries.insights import withdrawn_product_replacements
from cataloom.queries.specs import EXT_SPEC_ROWS_SQL
from tests.support import to_next_catalog, assert_rows, collect_rows, run_sql


def read_spec_line_sets(location):
    line_sets = defaultdict(set)
    for prodid, *line in collect_rows(run_sql(location, EXT_SPEC_ROWS_SQL)):
        if None not in line:
            line_sets[prodid].add(tuple(line))
    return line_sets


def brute_force_similar_pairs(location, threshold=0.8):
    line_sets = read_spec_line_sets(location)
    scored_pairs = [
        (a, b, len(line_sets[a] & line_sets[b]) / len(line_sets[a] | line_sets[b]))
        for a, b in combinations(sorted(line_sets, key=str.encode), 2)
    ]
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def brute_force_families(location, placeholder_products):
    products_by_image = defaultdict(set)
    image_links_sql = (
        "FROM cds_digcontent_links NATURAL JOIN cds_digcontent WHERE mediatypeid = 15"
    )
    for prodid, guid, *_ in collect_rows(run_sql(location, image_links_sql)):
        if prodid is not None:
            products_by_image[guid].add(prodid)
    families = {
        prodid: {prodid}
        for products in products_by_image.values()
        for prodid in products
    }
    for products in products_by_image.values():
        if len(products) <= placeholder_products:
            merged_family = set().union(*(families[prodid] for prodid in products))
            families.update(dict.fromkeys(merged_family, merged_family))
    return [
        (prodid, min(members), len(members)) for prodid, members in families.items()
    ]


@pytest.fixture
def near_copies(location_of):
    """Write spec line sets of various sizes, each with increasingly divergent near-duplicates."""
    rng = Random(3)
    lines = [("no lines", "S", None, "0"), (None, "S", "H", "0")]
    for size in (1, 2, 4, 5, 9, 20, 36, 85, 100, 101, 120, 300):
        base = rng.sample(range(600), size)
        for variant in range(14):
            num_removed = rng.randint(0, 1 + variant * size // 70) if variant > 2 else 0
            added = rng.sample(range(900), rng.randint(0, num_removed))
            lines += [
                (f"P{size}-{variant}", "S", "H", str(n))
                for n in base[num_removed:] + added
            ]
    terms = [("S", "Section"), ("H", "Name")]
    terms += [(str(n), str(n % 890) if n else None) for n in range(900)]
    return location_of(ext_lines=lines + lines[::9], ext_terms=terms)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_similar_products_match_brute_force(spark, near_copies, threshold):
    expected = brute_force_similar_pairs(near_copies, threshold)
    assert len(expected) > 50
    assert_rows(similar_products(read_catalog(spark, near_copies), threshold), expected)


def test_similar_products_with_large_catalog_plans(spark, near_copies, large_plans):
    assert_rows(
        similar_products(read_catalog(spark, near_copies)),
        brute_force_similar_pairs(near_copies),
    )


def test_similar_products_on_sample_catalog(spark, sample_catalogs):
    location = str(sample_catalogs / "sf0.01")
    assert_rows(
        similar_products(read_catalog(spark, location)),
        brute_force_similar_pairs(location),
    )


def test_candidate_pair_count_is_bounded_without_rare_lines(spark, location_of):
    rng = Random(5)
    product_values = [[rng.randrange(3) for _ in range(30)] for _ in range(600)]
    product_values += [
        [(values[0] + 1) % 3, *values[1:]] for values in product_values[:50]
    ]
    location = location_of(
        ext_lines=[
            (f"P{index}", "0", str(name), str(value))
            for index, values in enumerate(product_values)
            for name, value in enumerate(values)
        ],
        ext_terms=[(str(n), str(n)) for n in range(30)],
    )
    catalog = read_catalog(spark, location)
    expected = brute_force_similar_pairs(location)
    assert_rows(similar_products(catalog), expected)
    sets_df = get_distinct_line_sets(catalog)
    assert (
        len(expected)
        <= generate_candidate_pairs(sets_df, sets_df, 0.8).count()
        < 2 * len(expected)
    )


def assert_best_replacements(spark, location, listed_suffixes):
    before = read_catalog(spark, location)
    line_sets = read_spec_line_sets(location)
    listed = {prodid for prodid in line_sets if prodid.endswith(listed_suffixes)}
    after = before.replace(
        ext_lines=before.ext_lines.where(before.ext_lines.prodid.isin(listed))
    )

    def find_best_replacement(prodid):
        lines = line_sets[prodid]
        neg_score, best_id = min(
            (-len(lines & line_sets[b]) / len(lines | line_sets[b]), b) for b in listed
        )
        return (
            (prodid, best_id, -neg_score) if neg_score <= -0.5 else (prodid, None, None)
        )

    withdrawn = {row.prodid for row in before.ext_lines.collect()} - listed - {None}
    assert_rows(
        find_replacement_products(before, after), map(find_best_replacement, withdrawn)
    )


def test_replacement_is_most_similar_listed_product(spark, near_copies):
    assert_best_replacements(spark, near_copies, ("-0", "-9", "-13"))


def test_replacements_with_large_catalog_plans(spark, near_copies, large_plans):
    assert_best_replacements(spark, near_copies, ("-5", "-8", "-9", "-12", "-13"))


def test_sets_with_many_signatures_use_block_search(spark, location_of, monkeypatch):
    rng, lines = Random(8), []
    for family, size in enumerate([1, 2, 3, 30] * 3 + [1500] * 10):
        for member in range(3):
            keep_prob = [1, 0.98, 0.93, 0.85, 0.3][family % 5]
            values = [
                family if rng.random() < keep_prob else 30 + member for _ in range(size)
            ]
            lines += [
                (f"P{family}-{member}", "0", str(n), str(v))
                for n, v in enumerate(values)
            ]
    location = location_of(
        ext_lines=lines, ext_terms=[(str(n), str(n)) for n in range(1500)]
    )
    monkeypatch.setattr(
        replacements, "bounded_pairs", lambda *_: pytest.fail("joined signatures")
    )
    assert_best_replacements(spark, location, ("-0", "-1"))


def test_replacements_are_independent_of_block_count(spark, near_copies, monkeypatch):
    monkeypatch.setattr(replacements, "_MAX_SIGNATURES", 0)
    monkeypatch.setattr(
        "cataloom.operators.block_search._block_count", lambda sets_df: 3
    )
    assert_best_replacements(spark, near_copies, ("-0", "-9", "-13"))


def test_staged_rows_and_verified_pairs_are_bounded_for_large_family(
    spark, location_of, monkeypatch
):
    def spy_with_similarity(
        pairs_df, sets_df, with_similarity=replacements.with_similarity
    ):
        verified_counts.append(pairs_df.count())
        return with_similarity(pairs_df, sets_df)

    def spy_stage(df, stage=replacements.stage):
        staged_counts.append((staged_df := stage(df)).count())
        return staged_df

    rng = Random(6)
    lines = []
    verified_counts = []
    staged_counts = []
    for index in range(2000):
        values = dict.fromkeys(range(30), 0) | {30: index}
        values |= {name: rng.randint(1, 4) for name in rng.sample(range(30), 2)}
        lines += [
            (f"P{index}", "0", str(name), str(value)) for name, value in values.items()
        ]
    location = location_of(
        ext_lines=lines, ext_terms=[(str(n), str(n)) for n in range(2000)]
    )
    monkeypatch.setattr(replacements, "with_similarity", spy_with_similarity)
    monkeypatch.setattr(replacements, "stage", spy_stage)
    assert_best_replacements(spark, location, tuple("123456789"))
    assert sum(verified_counts) < 5 * 200
    assert max(staged_counts) <= len(lines)


def test_replacements_compare_term_text_and_can_match_on_one_line(spark, location_of):
    location = location_of(
        ext_lines=[
            ("gone", "a", "a", "a"),
            ("odd", "a", "a", "b"),
            ("linked", "a", "a", "a"),
        ],
        ext_terms=[("a", "Same"), ("b", "Odd")],
        **to_next_catalog(
            links=[("linked", None)],
            ext_lines=[("new", "b", "b", "b"), ("new", "b", "b", "a")],
            ext_terms=[("b", "Same"), ("a", "Extra")],
        ),
    )
    replacements_df = withdrawn_product_replacements(spark, location)
    assert_rows(replacements_df, [("gone", "new", 0.5), ("odd", None, None)])


def test_families_merge_transitively_but_not_via_placeholder_images(spark, location_of):
    chain = Random(4).sample([f"P{index}" for index in range(500)], 500)
    links = [
        (prodid, f"step{n + offset}")
        for n, prodid in enumerate(chain)
        for offset in (0, 1)
    ]
    links += [(f"A{n}", "shared by 100") for n in range(100)] * 2 + [
        (None, "shared by 100")
    ]
    links += [(f"B{n}", "shared by 101") for n in range(101)]
    assets = [(guid, 15, None) for _, guid in links] + [("manual", 12, None)]
    location = location_of(
        assets=assets, links=[*links, ("B1", "manual"), ("C", "manual")]
    )
    expected = brute_force_families(location, 100)
    assert {size for *_, size in expected} == {500, 100, 1}
    assert_rows(find_product_families(read_catalog(spark, location)), expected)


def test_families_with_large_catalog_plans(spark, rough_location, large_plans):
    families_df = find_product_families(
        read_catalog(spark, rough_location), placeholder_products=10
    )
    assert_rows(families_df, brute_force_families(rough_location, 10))
