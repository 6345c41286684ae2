"""Tests that jobs are idempotent and safe to rerun after an interruption."""

import json
from pathlib import Path
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest

from cataloom import (
    ContentStore,
    DocumentOptions,
    PublishedDocuments,
    product_documents,
    read_catalog,
)
from cataloom.jobs.catalog_maintenance import compact_vocabularies, extract_products
from cataloom.operators.specs import ext_spec_rows, main_spec_rows
from cataloom.plans.reshape import create_literal_table
from cataloom.sources.catalog import read_table
from cataloom.sources.schemas import DELIVERIES
from cataloom.sources.tables import Table
from tests.support import assert_rows, at, collect_rows, stopped_before_finishing


def body(text):
    return f"<body>{text}</body>"


@pytest.fixture
def catalog(catalog_of):
    guids = ["same", "revised", "broken", "new"]
    return catalog_of(
        assets=[(guid, 4, None) for guid in guids],
        links=[(guid.upper(), guid) for guid in guids] + [(None, "unused")],
        content=[
            (guid, 4, body("old")) for guid in ["same", "revised", "broken", "unused"]
        ],
    )


@pytest.fixture
def files(spark):
    # The third file's XML is deliberately truncated.
    xml_by_guid = {
        "same": body("old"),
        "revised": body("new"),
        "broken": "<body",
        "new": body("new"),
    }
    rows = [
        (1, f"MARKETING_TEXT/{guid}.xml", at(1), xml.encode())
        for guid, xml in xml_by_guid.items()
    ]
    return create_literal_table(spark, rows, DELIVERIES.ddl)


@pytest.fixture
def store(spark, catalog, tmp_path):
    return ContentStore(spark, str(tmp_path / "store")).adopt(catalog.content)


def assert_stored(store, **texts):
    stored_df = store.table.read().select("contentguid", "content")
    assert_rows(stored_df, [(guid, body(text)) for guid, text in texts.items()])


@pytest.mark.parametrize(
    ("load", "expected"),
    [
        (ContentStore.full_load, {"same": "old", "revised": "new", "new": "new"}),
        (
            ContentStore.append_load,
            {
                "same": "old",
                "revised": "old",
                "broken": "old",
                "unused": "old",
                "new": "new",
            },
        ),
        (
            ContentStore.merge,
            {
                "same": "old",
                "revised": "new",
                "broken": "old",
                "unused": "old",
                "new": "new",
            },
        ),
    ],
)
def test_load_is_atomic_and_idempotent(store, catalog, files, load, expected):
    with stopped_before_finishing("content"):
        load(store, catalog.assets, files)
    assert_stored(store, same="old", revised="old", broken="old", unused="old")
    for _ in range(2):
        load(store, catalog.assets, files)
        assert_stored(store, **expected)
    rejected_df = store.quarantine.read().where("reject_reason <> 'already_stored'")
    assert_rows(
        rejected_df.select("path", "reject_reason"),
        [("MARKETING_TEXT/broken.xml", "bad_xml")],
    )


def test_append_load_quarantines_existing_ids(store, catalog, files):
    store.append_load(catalog.assets, files)
    quarantined_df = store.quarantine.read().where("reject_reason = 'already_stored'")
    assert_rows(quarantined_df.select("contentguid"), [("same",), ("revised",)])


def test_purge_is_atomic_and_idempotent(store, catalog):
    with stopped_before_finishing("content"):
        store.purge(catalog.links)
    assert store.table.read().count() == 4
    for _ in range(2):
        store.adopt(catalog.content).purge(catalog.links)
        assert_stored(store, same="old", revised="old", broken="old")


def read_ids_from_files(store_dir):
    files = Path(store_dir).glob("content/*/rows/**/*.parquet")
    return sorted(
        guid
        for file in files
        for guid in pq.read_table(file)["contentguid"].to_pylist()
    )


def test_cleanup_removes_purged_and_superseded_xml_from_data_files(
    store, catalog, files
):
    cleanup = store.purge(catalog.links)
    assert sum(cleanup.freed.values()) > 0 and cleanup.left == {}
    assert read_ids_from_files(store.folder) == ["broken", "revised", "same"]

    store.merge(catalog.assets, files)
    with stopped_before_finishing("content"):
        store.clear_superseded()
    for _ in range(2):
        assert store.clear_superseded().left == {}
        assert_stored(store, same="old", revised="new", broken="old", new="new")
        assert read_ids_from_files(store.folder) == ["broken", "new", "revised", "same"]

    assert store.empty().left == {}
    empty_version = store.table.version()
    store.empty()
    assert_stored(store)
    assert (read_ids_from_files(store.folder), store.table.version()) == (
        [],
        empty_version,
    )


def test_purge_reports_but_does_not_delete_directories_from_other_runs(
    spark, store, catalog, tmp_path
):
    copied_store = ContentStore(
        spark, str(copytree(store.folder, tmp_path / "inherited"))
    )
    (superseded_dir,) = copied_store.purge(catalog.links).left
    assert Path(superseded_dir, "rows").exists() and copied_store.table.held_rows() == 7
    active_files_df = spark.read.parquet(*copied_store.table.read().inputFiles())
    assert_rows(
        active_files_df.select("contentguid"), [("same",), ("revised",), ("broken",)]
    )


def test_removing_reported_directories_leaves_only_current_rows(
    spark, store, catalog, files, tmp_path
):
    store.merge(catalog.assets, files)
    copied_store = ContentStore(
        spark, str(copytree(store.folder, tmp_path / "inherited"))
    )
    unmanaged_dir = Path(copied_store.folder, "content", "v00000000.full")
    unmanaged_dir.mkdir()
    cleanup = copied_store.clear_superseded()
    assert cleanup.freed == {} and str(unmanaged_dir) not in cleanup.left
    assert str(cleanup).startswith(
        f"Nothing was freed. {sum(cleanup.left.values())} bytes"
    )

    ignore_superseded = ignore_patterns(
        *(Path(directory).name for directory in cleanup.left)
    )
    copytree(copied_store.folder, tmp_path / "tidied", ignore=ignore_superseded)
    cleaned_store = ContentStore(spark, str(tmp_path / "tidied"))
    assert_stored(
        cleaned_store, same="old", revised="new", broken="old", unused="old", new="new"
    )
    assert cleaned_store.table.held_rows() == 5


def test_refresh_after_interruption_rebuilds_exactly_the_changed_products(
    spark, store, catalog, files, tmp_path
):
    published = PublishedDocuments(spark, str(tmp_path / "published"))
    published.refresh(catalog, store)
    first_version = published.table.version()
    store.merge(catalog.assets, files)
    with stopped_before_finishing("documents"):
        published.refresh(catalog, store)

    store.merge(catalog.assets, files)
    published.refresh(catalog, store)
    assert_rows(published.table.changed_keys(first_version), [("REVISED",), ("NEW",)])
    expected_df = product_documents(catalog.replace(content=store.table.read())).drop(
        "known"
    )
    assert collect_rows(published.read().drop("content_as_of")) == collect_rows(
        expected_df
    )

    last_version = published.table.version()
    published.refresh(catalog, store)
    assert published.table.version() == last_version


@pytest.mark.parametrize(
    "options",
    [
        DocumentOptions(
            omit_empty=True, selling_points=True, plain_text=True, pairing="cycle"
        ),
        DocumentOptions(features_from="P0"),
    ],
    ids=["spliced", "shared features"],
)
def test_refresh_respects_document_options(spark, rough_location, tmp_path, options):
    catalog = read_catalog(spark, rough_location)
    store = ContentStore(spark, str(tmp_path)).adopt(catalog.content)
    published = PublishedDocuments(spark, str(tmp_path), options)
    published.rebuild(catalog, store)
    store.merge(catalog.assets, read_table(spark, rough_location, DELIVERIES))
    store.table.delete(catalog.content.where("endswith(contentguid, '0')"))
    published.refresh(catalog, store)
    expected_df = product_documents(
        catalog.replace(content=store.table.read()), options=options
    )
    assert collect_rows(published.read().drop("content_as_of")) == collect_rows(
        expected_df.drop("known")
    )


def test_refresh_with_changed_options_rebuilds_all_documents(
    spark, store, catalog, tmp_path
):
    PublishedDocuments(spark, str(tmp_path)).refresh(catalog, store)
    published = PublishedDocuments(
        spark, str(tmp_path), DocumentOptions(omit_empty=True)
    )
    published.refresh(catalog, store)
    member_counts = [
        len(json.loads(row.document)) for row in published.read().collect()
    ]
    assert sorted(member_counts) == [0, 2, 2, 2]


def test_follow_catalog_upserts_and_deletes_products(
    spark, store, catalog, catalog_of, tmp_path
):
    published = PublishedDocuments(spark, str(tmp_path / "published"))
    published.rebuild(catalog, store)
    first_version = published.table.version()
    updated_catalog = catalog.replace(
        links=catalog.links.where("prodid <> 'BROKEN'"),
        descriptions=catalog_of(
            descriptions=[("SAME", "Kettle"), ("ADDED", "Spoon")]
        ).descriptions,
    )
    with stopped_before_finishing("documents"):
        published.follow_catalog(catalog, updated_catalog, store)
    published.follow_catalog(catalog, updated_catalog, store)

    assert_rows(
        published.table.changed_keys(first_version),
        [("SAME",), ("ADDED",), ("BROKEN",)],
    )
    expected_df = product_documents(updated_catalog).drop("known")
    assert collect_rows(published.read().drop("content_as_of")) == collect_rows(
        expected_df
    )


def test_rebuild_reflects_changes_to_non_content_tables(
    spark, store, catalog, tmp_path
):
    published = PublishedDocuments(spark, str(tmp_path / "published"))
    published.rebuild(catalog, store)
    published.rebuild(
        catalog.replace(links=catalog.links.where("prodid = 'SAME'")), store
    )
    assert_rows(published.table.read().select("prodid"), [("SAME",)])


def test_extracted_catalog_produces_identical_documents(
    spark, rough_location, tmp_path
):
    source = read_catalog(spark, rough_location)
    product_ids = ["P0", "P1 ", "P7", "nowhere"]
    extract_products(source, product_ids, str(tmp_path))
    extract = read_catalog(spark, str(tmp_path))
    assert collect_rows(product_documents(extract, product_ids)) == collect_rows(
        product_documents(source, product_ids)
    )


def test_vocabulary_compaction_preserves_spec_rows(spark, rough_location, tmp_path):
    source = read_catalog(spark, rough_location)
    compact_vocabularies(source, str(tmp_path))
    compacted = read_catalog(spark, str(tmp_path))
    assert compacted.ext_terms.count() < source.ext_terms.count()
    assert compacted.ext_lines.count() == source.ext_lines.count()
    for decode in (main_spec_rows, ext_spec_rows):
        assert collect_rows(decode(compacted)) == collect_rows(decode(source))


def test_in_place_compaction_preserves_other_tables(spark, location_of):
    location = location_of(
        descriptions=[("P", "Kettle")],
        main_lines=[("P", "a", "b", 1)],
        main_terms=[("a", "Same"), ("b", "Same"), ("c", "Unused")],
    )
    compact_vocabularies(read_catalog(spark, location), location)
    compacted = read_catalog(spark, location)
    assert_rows(compacted.main_terms, [("a", "Same")])
    assert_rows(compacted.main_lines, [("P", "a", "a", 1)])
    assert_rows(compacted.descriptions, [("P", "Kettle")])
