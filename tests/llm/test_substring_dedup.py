"""Tests that level-wise doubling removes the same words as a brute-force scan of all windows."""

import numpy as np
import pytest

from cataloom.llm import queries
from cataloom.llm.substring_dedup import (
    Level,
    estimate_longest_repeat_length,
    remove_repeated_windows,
)
from tests.llm.brute_force import to_rows, sha256, remove_repeated_words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


def assert_matches_brute_force(spark, texts, window_words, **options):
    docs = with_conflicting_columns(make_corpus(spark, texts))
    expected = remove_repeated_words(dict(enumerate(texts)), window_words)
    assert_rows(
        remove_repeated_windows(docs, window_words, **options), to_rows(expected)
    )


def test_query_matches_brute_force(spark, sample_corpus, sample_texts):
    expected = [
        (doc_id, word_count, removed_count, sha256(deduped_text))
        for doc_id, (word_count, removed_count, deduped_text) in remove_repeated_words(
            sample_texts, 20
        ).items()
    ]
    assert any(
        0 < removed_count < word_count for _, word_count, removed_count, _ in expected
    )
    result_df = queries.repeated_words(spark, sample_corpus)
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert_rows(result_df, expected)


def test_threshold_windows_in_edge_case_long_and_highly_duplicated_texts(spark):
    at_threshold = make_random_text(1, 20)
    below_threshold = make_random_text(2, 19)
    shared = make_random_text(3, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            f"a {at_threshold} b",
            "\t" + at_threshold.replace(" ", " \n"),
            at_threshold.upper(),
        ],
        *[f"c {below_threshold} d", f"e {below_threshold} f", below_threshold, "d"],
        *["la " * 20, "di " * 21, "da " * 5000],
        f"{make_random_text(4, 100_000)} {shared}",
        *[f"{make_random_text(10 + n, 30)} {shared}" for n in range(100)],
    ]
    assert_matches_brute_force(spark, texts, 20)


@pytest.mark.parametrize("window_words", [1, 9, 13, 21])
def test_handles_frequent_half_window_matches_at_any_window_length(spark, window_words):
    texts = [
        make_random_text(seed, 7 * seed % 150, vocabulary=2) for seed in range(120)
    ]
    assert_matches_brute_force(spark, texts, window_words)


@pytest.mark.parametrize("max_fan_out", [4, 12], ids=["three hops", "two hops"])
def test_multi_hop_shuffle_matches_brute_force(spark, monkeypatch, max_fan_out):
    monkeypatch.setattr("cataloom.llm.substring_dedup._KEYS_PER_BUCKET", 150)
    texts = [
        make_random_text(seed, 7 * seed % 150, vocabulary=3) for seed in range(120)
    ]
    assert_matches_brute_force(spark, texts, 9, max_fan_out=max_fan_out)


def test_packet_count_per_hop_scales_linearly_with_corpus_size():
    hashes = np.sort(
        np.random.default_rng(0).integers(2**64, size=20_000, dtype=np.uint64)
    )
    for block_count in (10, 100, 1000):
        level, packet_count = Level.of(5, False, block_count, max_fan_out=10), 0
        hashes_by_sender = dict.fromkeys(range(block_count), hashes)
        for hop in range(1, level.hops + 1):
            packet_tables = [
                level.packets(sender, hop, keys, keys)
                for sender, keys in hashes_by_sender.items()
            ]
            rows = [row for table in packet_tables for row in table.to_pylist()]
            hashes_by_sender = {
                row["receiver"]: np.frombuffer(row["entries"], "u8") for row in rows
            }
            packet_count += len(rows)
            assert len(hashes_by_sender) == block_count
        assert packet_count == level.hops * 10 * block_count


def test_longest_repeat_handles_edge_cases_long_duplicates_and_empty_input(spark):
    rows = [*EDGE_CASE_TEXTS, *[(None, make_random_text(1, 100_000))] * 2]
    assert (
        estimate_longest_repeat_length(
            with_conflicting_columns(make_corpus(spark, rows)), 40_000
        )
        == 80_000
    )
    assert estimate_longest_repeat_length(make_corpus(spark, [])) == 0
    with pytest.raises(ValueError, match="at least one word"):
        estimate_longest_repeat_length(make_corpus(spark, []), 0)


def test_doubling_stops_when_no_candidates_remain(spark):
    assert (
        estimate_longest_repeat_length(
            make_corpus(spark, [make_random_text(1, 200), make_random_text(1, 79)])
        )
        == 40
    )
    assert (
        estimate_longest_repeat_length(
            make_corpus(spark, [make_random_text(1, 200), make_random_text(1, 4)])
        )
        == 0
    )
    assert_matches_brute_force(
        spark, [make_random_text(1, 200), make_random_text(1, 4)], 20
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    rows = [
        (None, "a b x"),
        (5, "a b z"),
        (5, "a b y"),
        (7, "c d"),
        (7, "c d"),
        (None, None),
    ]
    assert_rows(
        remove_repeated_windows(make_corpus(spark, rows), 2).select("doc_id", "text"),
        [(None, "x"), (5, "z"), (5, "a b y"), (7, "c d"), (7, ""), (None, "")],
    )
    assert_rows(remove_repeated_windows(make_corpus(spark, [])), [])
