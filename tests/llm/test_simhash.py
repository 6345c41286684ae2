"""Tests that SimHash groups match the connected components of an all-pairs fingerprint comparison."""

import random
from collections import Counter

import pytest

from cataloom.llm import queries
from cataloom.llm.simhash import (
    drop_near_duplicates,
    build_index_entries,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from cataloom.plans.reshape import create_literal_table
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows


def flip_bits(fingerprint, bits):
    unsigned = fingerprint % 2**64 ^ sum(1 << bit for bit in bits)
    return unsigned - (unsigned >> 63 << 64)


def cluster_fingerprints(spark, fingerprints, **options):
    df = create_literal_table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(df, **options).collect()
    groups = {value: {value} for value in fingerprints}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {value: min(group) for value, group in groups.items()}, len(edges)


def test_query_matches_brute_force(spark, sample_corpus, sample_texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in sample_texts.items()
    }
    groups = brute_force.find_connected_components(fingerprints)
    group_sizes = Counter(groups.values())
    assert len(group_sizes) < len(set(fingerprints.values())) < len(fingerprints)
    assert_rows(
        queries.near_duplicates(spark, sample_corpus),
        [
            (n, f"{fingerprints[n]:016x}", groups[n], group_sizes[groups[n]])
            for n in fingerprints
        ],
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 6, 7])
def test_links_fingerprints_up_to_max_hamming_distance(spark, max_distance):
    rng, fingerprints = random.Random(max_distance), set()
    for distance in [max_distance, max_distance + 1] * 150:
        base = rng.randrange(-(2**63), 2**63)
        # Flip each bit in a different byte to minimise the number of matching bytes.
        bits = [8 * byte + rng.randrange(8) for byte in rng.sample(range(8), distance)]
        fingerprints |= {
            base,
            flip_bits(base, bits),
            flip_bits(base, range(56, 56 + distance)),
        }
    groups, _ = cluster_fingerprints(spark, fingerprints, max_distance=max_distance)
    assert groups == brute_force.find_connected_components(
        {value: value for value in fingerprints}, max_distance
    )


def test_tiling_skewed_shard_preserves_components(spark, large_plans):
    rng = random.Random(1)
    fingerprints = {flip_bits(-77, rng.sample(range(32, 64), 6)) for _ in range(300)}
    expected = brute_force.find_connected_components(
        {value: value for value in fingerprints}
    )
    assert 20 < len(set(expected.values())) < 280
    assert cluster_fingerprints(spark, fingerprints, tile_size=40)[0] == expected


def test_shuffle_rows_scale_linearly_under_skew(spark):
    row_counts = []
    for fingerprint_count in (10_000, 20_000):
        skewed_df = spark.range(fingerprint_count).selectExpr(
            "shiftleft(xxhash64(id), 16) AS fingerprint"
        )
        tile_sizes_df = (
            build_index_entries(skewed_df, tile_size=200).groupBy("tile").count()
        )
        row_count, max_tile_size = tile_sizes_df.selectExpr(
            "sum(count)", "max(count)"
        ).first()
        assert max_tile_size < 300
        row_counts.append(row_count)
    assert row_counts[1] < 2.1 * row_counts[0] < 2.1 * 25 * 10_000


def test_dense_group_yields_spanning_edges_instead_of_all_pairs(spark):
    fingerprints = {flip_bits(5, {a, b}) for a in range(64) for b in range(64)}
    groups, edge_count = cluster_fingerprints(spark, fingerprints)
    assert len(set(groups.values())) == 1
    assert edge_count < 15 * len(fingerprints)


def test_fingerprints_match_brute_force_for_edge_case_and_long_texts(spark):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "a b c d e", "A B C D E", make_random_text(1, 60_000)]
        )
    )
    actual = collect_by_id(
        find_near_duplicate_groups(
            with_conflicting_columns(make_corpus(spark, texts.values()))
        )
    )
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    assert {n: row.fingerprint % 2**64 for n, row in actual.items()} == fingerprints
    assert {
        n: row.component_id for n, row in actual.items()
    } == brute_force.find_connected_components(fingerprints)
    assert [actual[n].component_id for n in range(3)] == [0, 0, 0]


def test_dedup_keeps_one_doc_id_per_group_and_preserves_columns(spark):
    text = make_random_text(2, 3000)
    rows = [
        (7, text),
        (3, text + " more"),
        (None, text),
        (9, "x"),
        (9, "x"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_rows(deduped_df) == collect_rows(
        docs.where("doc_id IN (3, 9) OR text = 'alone'")
    )


def test_empty_input_yields_no_groups(spark):
    assert_rows(find_near_duplicate_groups(make_corpus(spark, [])), [])
