"""Test that catalog deduplication shuffles only candidate duplicate rows."""

from cataloom import read_catalog
from cataloom.jobs import catalog_maintenance
from tests.support import assert_rows, count_shuffled_rows


def test_deduplication_shuffles_only_candidate_duplicates(
    spark, catalog_of, large_plans, monkeypatch, tmp_path
):
    def spy_write_catalog(
        catalog, target, write_catalog=catalog_maintenance.write_catalog
    ):
        shuffled_counts.append(count_shuffled_rows(catalog.links, ["contentguid"]))
        return write_catalog(catalog, target)

    links = [(f"P{n}", f"asset{n}") for n in range(1000)]
    shuffled_counts = []
    links += [
        ("P1", "asset1"),
        ("same hash", None),
        (None, "same hash"),
        *[(None, None)] * 3,
    ]
    monkeypatch.setattr(catalog_maintenance, "write_catalog", spy_write_catalog)
    catalog_maintenance.deduplicate_catalog(catalog_of(links=links), str(tmp_path))
    assert_rows(read_catalog(spark, str(tmp_path)).links, set(links))
    assert 0 < sum(shuffled_counts) < 10
