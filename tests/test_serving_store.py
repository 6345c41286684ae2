"""Test serving store lookups, atomic publishing and bounded read I/O as the store grows."""

import json

import pytest

from cataloom import DocumentOptions, ServingStore, product_documents, read_catalog
from tests.support import assert_rows, collect_rows, stopped_before_finishing


def make_documents(spark, count, num_hashes):
    """Build documents of `num_hashes` concatenated MD5 hashes each, so they resist compression."""
    document_expr = f"array_join(transform(sequence(1, {num_hashes}), n -> md5(id || '-' || n)), '')"
    return spark.range(count).selectExpr(
        "'P' || id AS prodid", f"{document_expr} AS document"
    )


def call_product_document(spark, prodid):
    return spark.sql("SELECT product_document(?)", [prodid]).first()[0]


def get_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def test_new_session_serves_all_products_and_unknown_ids(
    spark, rough_location, tmp_path
):
    catalog = read_catalog(spark, rough_location)
    published = ServingStore(spark, str(tmp_path)).publish(catalog)
    session = spark.newSession()
    assert ServingStore(session, str(tmp_path)).register_sql() == published

    documents = collect_rows(product_documents(catalog).drop("known"))
    served_df = session.sql(
        "SELECT prodid, product_document(prodid) FROM product_documents"
    )
    assert collect_rows(served_df) == documents and published.products == len(documents)
    for row in product_documents(
        catalog, ["P1", "P1 ", 'P"\\\n', "", "p2", "it's"]
    ).collect():
        assert session.sql("FROM product_lookup(?)", [row.prodid]).collect() == [row]
        assert call_product_document(session, row.prodid) == row.document
    assert len(json.loads(call_product_document(session, None))) == 7


@pytest.mark.parametrize(
    ("hashes", "sizes", "layout"),
    [(60, [1_000, 10_000], {}), (20, [1_000, 10_000, 100_000], {"pages_per_file": 20})],
    ids=["one file", "many files"],
)
def test_bytes_read_per_lookup_stay_bounded_as_store_grows(
    spark, tmp_path, hashes, sizes, layout
):
    store = ServingStore(spark, str(tmp_path), **layout)
    bytes_read = []
    for size in sizes:
        store.publish_documents(make_documents(spark, size, hashes))
        session = spark.newSession()
        # Hadoop does not count the bytes of vectored reads.
        session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
        ServingStore(session, str(tmp_path)).register_sql()
        bytes_before = get_bytes_read(spark)
        for prodid in ("P7", "P500"):
            assert len(call_product_document(session, prodid)) == 32 * hashes
            assert session.sql("FROM product_lookup(?)", [prodid]).first().known
        bytes_read.append((get_bytes_read(spark) - bytes_before) / 4)
    assert (
        32 * hashes
        < max(bytes_read)
        < min(2 * bytes_read[0], 32 * hashes * sizes[-1] / 10)
    ), bytes_read


def test_uncommitted_version_is_never_served(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    with stopped_before_finishing("serving"):
        store.publish_documents(make_documents(spark, 3, 1))
    with pytest.raises(FileNotFoundError, match="no finished output"):
        store.register_sql()

    store.publish_documents(make_documents(spark, 3, 2))
    with stopped_before_finishing("serving"):
        store.publish_documents(make_documents(spark, 3, 3))
    assert len(store.free_replaced().freed) == 1
    store.register_sql()
    assert len(call_product_document(spark, "P1")) == 64


def test_empty_store_returns_configured_empty_document(spark, tmp_path):
    store = ServingStore(spark, str(tmp_path))
    store.publish_documents(
        make_documents(spark, 0, 1), DocumentOptions(omit_empty=True)
    )
    assert store.register_sql("bare").products == 0
    assert_rows(spark.sql("FROM bare_lookup('P1')"), [("P1", False, "{}")])
    with pytest.raises(ValueError, match="plain SQL name"):
        store.register_sql("a b")
