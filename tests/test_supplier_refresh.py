"""Test that refreshing from the supplier catalog writes only the documents that changed."""

import pytest

from cataloom import Catalog, CatalogError, PublishedDocuments, product_documents
from cataloom.operators.changes import find_changed_products
from tests.support import assert_rows, collect_rows, stopped_before_finishing


def test_refresh_is_restartable_and_idempotent(spark, catalog_of, tmp_path):
    before = catalog_of(
        content=[("shared", 4, "<body>old</body>")],
        links=[("text", "shared"), ("only linked", None)],
        descriptions=[
            ("gone", "Kettle"),
            ("only linked", "Spoon"),
            ("untouched", "Fork"),
        ],
        main_lines=[("renumbered", "a", "a", 1), ("doubled", "c", "c", 1)],
        main_terms=[("a", "Same"), ("c", "Line")],
    )
    after = catalog_of(
        content=[("shared", 4, "<body>new</body>")],
        links=[("text", "shared"), ("only linked", None), ("added", "shared")],
        descriptions=[("untouched", "Fork")],
        main_lines=[("renumbered", "b", "b", 1), *[("doubled", "c", "c", 1)] * 2],
        main_terms=[("b", "Same"), ("c", "Line")],
    )
    published = PublishedDocuments(spark, str(tmp_path))
    published.rebuild(before)
    first_version = published.table.version()
    with stopped_before_finishing("documents"):
        published.follow_catalog(before, after)
    published.follow_catalog(before, after)

    changes = dict.fromkeys(["text", "only linked", "doubled"], "changed")
    changes |= {"added": "new", "gone": "withdrawn"}
    assert_rows(published.changes(first_version), changes.items())
    assert_rows(
        published.table.changed_keys(first_version), [(prodid,) for prodid in changes]
    )
    rebuilt_df = product_documents(after).drop("known")
    assert collect_rows(published.read().drop("content_as_of")) == collect_rows(
        rebuilt_df
    )

    last_version = published.table.version()
    published.follow_catalog(before, after)
    assert (
        published.table.version() == last_version
        and published.changes(last_version).isEmpty()
    )


def test_change_detection_ignores_unpublished_assets_and_attributes(
    catalog_of, large_plans
):
    def build_catalog(text):
        return catalog_of(
            assets=[
                ("manual", 12, text),
                ("retyped", 15 if text == "old" else 12, "url"),
            ],
            attributes=[("converted", 6, text), ("resized", 3, text)],
            links=[
                (guid, guid) for guid in ("manual", "retyped", "converted", "resized")
            ],
            ext_lines=[("reworded", "a", "a", "b"), ("same", "a", "a", "a")],
            ext_terms=[("a", "Same"), ("b", text)],
        )

    changed_df = find_changed_products(build_catalog("old"), build_catalog("new"))
    assert_rows(changed_df, [("retyped",), ("resized",), ("reworded",)])


def test_invalid_catalog_schema_fails_before_writing(spark, catalog_of, tmp_path):
    published = PublishedDocuments(spark, str(tmp_path / "published"))
    invalid_catalog = Catalog(spark, lambda name: spark.range(1))
    for catalogs in [(catalog_of(), invalid_catalog), (invalid_catalog, catalog_of())]:
        with pytest.raises(CatalogError, match="has no column"):
            published.follow_catalog(*catalogs)
    assert not (tmp_path / "published").exists()
