"""Tests for byte-exact, deduplicated download storage and reporting of missing files."""

from hashlib import sha256

import pytest

from cataloom import DownloadStore
from cataloom.operators.downloads import download_files, build_download_manifest
from cataloom.plans.reshape import create_literal_table
from cataloom.sources.schemas import DELIVERIES
from tests.support import assert_rows, at, get_physical_plan, stopped_before_finishing

MANUAL = bytes(range(256)) * 4000


@pytest.fixture
def catalog(catalog_of):
    assets = [
        ("m", 12, None),
        ("m", 12, "https://b.example"),
        ("m", 12, "https://a.example"),
    ]
    assets += [("m", 11, None), ("emptied", 13, None), ("un.linked", 12, None)]
    return catalog_of(
        assets=[*assets, (None, 12, None), ("text", 4, None)],
        links=[(f"P{n}", "m") for n in range(20)] * 2
        + [(None, "m"), ("P0", "M"), ("P0", "text")],
    )


@pytest.fixture
def deliveries(spark):
    rows = [
        (1, "USER_MANUAL/m.pdf", at(2), b"tied in time"),
        (2, "USER_MANUAL/m.pdf", at(2), MANUAL),
        (3, "USER_MANUAL/m.pdf", at(1), b"late but older"),
        (4, "QUICK_START_GUID/emptied.pdf", at(1), b"replaced by an empty file"),
        (5, "QUICK_START_GUID/emptied.pdf", at(2), b""),
        (6, "USER_MANUAL/un.linked.pdf", at(1), b"\xff"),
        (7, "PRODUCT_DATA_SHEET/M.pdf", at(1), b"another id"),
        (8, "PRODUCT_DATA_SHEET/m.PDF", at(1), b"another ending"),
    ]
    return create_literal_table(spark, rows, DELIVERIES.ddl)


def assert_loaded(store, extension=".pdf"):
    stored_files = store.files.read().select("contentguid", "mediatypeid", "file_bytes")
    assert_rows(stored_files, [("m", 12, MANUAL), ("un.linked", 12, b"\xff")])
    assert_rows(
        store.missing().select("path"),
        [
            (f"PRODUCT_DATA_SHEET/m{extension}",),
            (f"QUICK_START_GUID/emptied{extension}",),
        ],
    )


def test_interrupted_load_can_be_retried(
    spark, large_plans, catalog, deliveries, tmp_path
):
    store = DownloadStore(spark, str(tmp_path))
    with stopped_before_finishing("downloads"):
        store.load(catalog.assets, deliveries)
    assert store.of_products(catalog.links).isEmpty()
    store.load(catalog.assets, deliveries)
    assert len(store.clear_superseded().freed) == 2
    assert_loaded(store)

    manual = ("m", 12, "https://a.example", len(MANUAL), sha256(MANUAL).hexdigest())
    downloads = [manual, ("m", 11, None, None, None)]
    expected = [(f"P{n}", *download) for n in range(20) for download in downloads]
    assert_rows(store.of_products(catalog.links), expected)


def test_file_contents_are_not_shuffled(catalog, deliveries):
    files = download_files(build_download_manifest(catalog.assets), deliveries)
    assert "Exchange hashpartitioning" not in get_physical_plan(files)


@pytest.mark.parametrize("list_files", [False, True])
def test_load_folder_handles_missing_files_and_directories(
    spark, catalog, tmp_path, list_files
):
    files = {
        "USER_MANUAL/m": MANUAL,
        "USER_MANUAL/un.linked": b"\xff",
        "USER_MANUAL/other": b"x",
    }
    for path, data in (files | {"QUICK_START_GUID/emptied": b""}).items():
        file = tmp_path / "delivered" / f"{path}.epub"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(data)
    store = DownloadStore(spark, str(tmp_path), ".epub")
    store.load_folder(catalog.assets, str(tmp_path / "delivered"), list_files)
    assert_loaded(store, ".epub")
    store.load_folder(catalog.assets, str(tmp_path / "nothing"), list_files)
    assert (store.files.read().count(), store.missing().count()) == (0, 4)
