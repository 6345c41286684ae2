"""Tests for change data capture between two catalogs: changed rows and affected products."""

import pytest

from cataloom import CatalogError, read_catalog
from cataloom.jobs import change_capture
from cataloom.jobs.change_capture import (
    apply_change_feed,
    compute_row_changes,
    write_change_feed,
)
from cataloom.operators.changes import find_changed_products
from cataloom.sources.catalog import read_next_catalog, write_catalog
from cataloom.sources.schemas import CATALOG_TABLES
from tests.support import (
    assert_rows,
    collect_rows,
    count_shuffled_rows,
    stopped_before_finishing,
)

UNCHANGED = {
    "links": [
        ("by asset", "moved"),
        ("by attribute", "resized"),
        ("by value", "coded"),
        ("by content", "revised"),
        ("same", "same"),
        (None, "moved"),
    ],
    "attributes": [("coded", 3, "renamed"), ("same", 3, "same")],
    "descriptions": [("same", "Kettle"), ("same", None), ("by copy", "Spoon")],
    "main_lines": [
        ("by main name", "renamed", "same", 1),
        ("same", "same", "only in ext", 1),
    ],
    "ext_lines": [("by ext value", "same", "same", "only in ext")],
}
BEFORE = {
    "assets": [("moved", 15, "old")],
    "attributes": [("resized", 3, "old")],
    "attribute_values": [("renamed", "75"), (None, "old")],
    "content": [("revised", 4, "old")],
    "descriptions": [("withdrawn", "Fork")],
    "main_lines": [("by null", "a", None, 1)],
    "main_terms": [("renamed", "old")],
}
AFTER = {
    "assets": [("moved", 15, "new")],
    "attributes": [("resized", 3, "new")],
    "attribute_values": [("renamed", "200"), (None, "new")],
    "content": [("revised", 4, "new")],
    "descriptions": [("by copy", "Spoon"), ("by copy", "Spoon")],
    "links": [("added", None)],
    "main_lines": [("by null", None, "a", 1)],
    "main_terms": [("renamed", "new")],
    "ext_terms": [("only in ext", "new")],
}


def test_finds_changed_products_ignoring_row_order(catalog_of):
    def make_snapshot(extra_rows, step):
        rows = {
            table: UNCHANGED.get(table, []) + extra_rows.get(table, [])
            for table in UNCHANGED | extra_rows
        }
        return catalog_of(**{table: rows[table][::step] for table in rows})

    causes = [
        "asset",
        "attribute",
        "value",
        "content",
        "copy",
        "null",
        "main name",
        "ext value",
    ]
    expected = ["added", "withdrawn", *(f"by {cause}" for cause in causes)]
    actual = find_changed_products(make_snapshot(BEFORE, 1), make_snapshot(AFTER, -1))
    assert_rows(actual, [(prodid,) for prodid in expected])


def test_change_feed_counts_duplicates_and_distinguishes_null_from_empty(
    spark, catalog_of, tmp_path
):
    before = catalog_of(
        main_lines=[("P", "h", None, 1)], descriptions=[("P", "é"), ("Q", "same")]
    )
    after = catalog_of(
        main_lines=[("P", "h", "", 1)], descriptions=[*[("P", "é")] * 3, ("Q", "same")]
    )
    assert_rows(
        compute_row_changes(before, after),
        [
            (
                "cds_mspecez",
                '{"bodyid":null,"displayorder":1,"hdrid":"h","prodid":"P"}',
                1,
                0,
            ),
            (
                "cds_mspecez",
                '{"bodyid":"","displayorder":1,"hdrid":"h","prodid":"P"}',
                0,
                1,
            ),
            ("cds_stdnez", '{"description":"é","prodid":"P"}', 1, 3),
        ],
    )
    with pytest.raises(CatalogError, match="next_catalog is missing"):
        compute_row_changes(before, read_next_catalog(spark, str(tmp_path)))


def test_apply_change_feed_is_atomic_and_idempotent(spark, rough_location, tmp_path):
    before = read_catalog(spark, rough_location)
    after = read_next_catalog(spark, rough_location)
    feed = write_change_feed(before, after, str(tmp_path)).read()
    target_dir = f"{tmp_path}/stored"
    write_catalog(before, target_dir)
    with stopped_before_finishing("stored"):
        apply_change_feed(feed, target_dir)
    assert collect_rows(read_catalog(spark, target_dir).links) == collect_rows(
        before.links
    )
    expected = {table: collect_rows(after[table]) for table in CATALOG_TABLES}
    for _ in range(2):
        apply_change_feed(feed, target_dir)
        updated = read_catalog(spark, target_dir)
        assert {
            table: collect_rows(updated[table]) for table in CATALOG_TABLES
        } == expected


def test_apply_change_feed_does_not_shuffle_unchanged_rows(
    catalog_of, large_plans, monkeypatch, tmp_path
):
    def write_catalog_spy(catalog, *args):
        shuffled_counts.append(count_shuffled_rows(catalog.links, ["row"]))
        return write_catalog(catalog, *args)

    shared_rows = [("gone", None), *((f"P{n}", "asset") for n in range(1000))]
    shuffled_counts = []
    before = catalog_of(links=[*shared_rows, (None, "gone")])
    after = catalog_of(links=[*shared_rows, shared_rows[1]])
    feed = write_change_feed(before, after, str(tmp_path)).read()
    target_dir = f"{tmp_path}/stored"
    write_catalog(before, target_dir)
    monkeypatch.setattr(change_capture, "write_catalog", write_catalog_spy)
    assert_rows(
        apply_change_feed(feed, target_dir).links, [*shared_rows, shared_rows[1]]
    )
    assert 0 < sum(shuffled_counts) < 10
