"""Test that streams match batch results regardless of micro-batching, input order or restarts."""

import re
from random import Random

import pytest

from cataloom import ContentStore, PublishedDocuments, read_catalog
from cataloom.operators.deliveries import (
    build_content_manifest,
    summarize_delivery_outcomes,
)
from cataloom.plans.skew import skew_join
from cataloom.queries import streams
from cataloom.sources.catalog import read_table, stream_table
from cataloom.sources.download_folder import stream_download_folder
from cataloom.sources.tables import Table
from cataloom.streaming import deliveries, requests
from tests.rough_catalog import generate_dirty_tables
from tests.support import (
    SCHEMAS,
    assert_matches_sql,
    assert_rows,
    at,
    stopped_before_finishing,
    write_rows,
)


@pytest.fixture
def catalog(spark, rough_location):
    return read_catalog(spark, rough_location)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, tmp_path):
    """Stream a randomly ordered log in three batches, interrupting the second batch once."""

    def run_stream(log_name, start_query, stop_at):
        schema = SCHEMAS[log_name]
        rows = generate_dirty_tables(seed=1)[log_name]
        Random(2).shuffle(rows)

        def write_batch(batch_id):
            path = tmp_path / f"{schema.name}.parquet" / f"{batch_id}.parquet"
            write_rows(path, schema, rows[batch_id::3])

        def process_available():
            stream_df = stream_table(spark, str(tmp_path), schema, batch_bytes=1)
            start_query(stream_df).awaitTermination()

        write_batch(0)
        process_available()
        write_batch(1)
        with stopped_before_finishing(stop_at):
            process_available()
        write_batch(2)
        process_available()

    return run_stream


def test_content_load(spark, catalog, folder, feed, rough_location):
    store = ContentStore(spark, folder).adopt(catalog.content)

    def start_query(stream_df):
        return deliveries.start_content_load(stream_df, catalog.assets, store)

    feed("deliveries", start_query, "content")
    stored_df = store.table.read().drop("modified_at", "provisional")
    assert_matches_sql(stored_df, rough_location, streams.STREAM_CONTENT_LOAD_SQL)
    assert_matches_sql(
        store.quarantine.read().selectExpr(
            "delivery_id", "path", "reject_reason AS outcome"
        ),
        rough_location,
        f"SELECT delivery_id, path, outcome FROM ({streams.JUDGED_DELIVERIES_SQL}) "
        "WHERE outcome <> 'good'",
    )


@pytest.mark.parametrize("load", ["full_load", "append_load", "merge"])
def test_content_load_never_overwrites_batch_loaded_rows(
    spark, location_of, folder, load
):
    def make_delivery(seq, guid):
        return (
            seq,
            f"MARKETING_TEXT/{guid}.xml",
            at(seq),
            f"<body>{seq}</body>".encode(),
        )

    assets = [("a", 4, None), ("b", 4, None)]
    schema = SCHEMAS["deliveries"]
    location = location_of(
        assets=assets, deliveries=[make_delivery(8, "a"), make_delivery(9, "a")]
    )
    store = ContentStore(spark, folder)
    assets_df = read_catalog(spark, location).assets
    getattr(store, load)(assets_df, read_table(spark, location, schema))
    for seq in (6, 2):
        batch_rows = [make_delivery(seq, "a"), make_delivery(seq + 1, "b")]
        write_rows(f"{folder}/{schema.name}.parquet/{seq}.parquet", schema, batch_rows)
        stream_df = stream_table(spark, folder, schema)
        deliveries.start_content_load(stream_df, assets_df, store).awaitTermination()
    stored_df = store.table.read().select("contentguid", "content")
    assert_rows(stored_df, [("a", "<body>9</body>"), ("b", "<body>3</body>")])


def test_content_load_from_download_folder(spark, catalog_of, folder, tmp_path):
    assets_df = catalog_of(assets=[("early", 4, None), ("late", 10, None)]).assets
    store = ContentStore(spark, folder)
    download_dir = tmp_path / "downloads"
    for path in ("MARKETING_TEXT/early.xml", "WHATS_IN_THE_BOX/late.xml"):
        (download_dir / path).parent.mkdir(parents=True)
        (download_dir / path).write_text("<body/>")
        stream_df = stream_download_folder(spark, str(download_dir))
        deliveries.start_content_load(stream_df, assets_df, store).awaitTermination()
    stored_df = store.table.read().select("contentguid", "mediatypeid", "content")
    assert_rows(stored_df, [("early", 4, "<body/>"), ("late", 10, "<body/>")])


def test_document_refresh(spark, catalog, folder, feed, rough_location):
    store = ContentStore(spark, folder).adopt(catalog.content)
    published = PublishedDocuments(spark, folder)

    def start_query(stream_df):
        return deliveries.start_document_refresh(stream_df, catalog, store, published)

    feed("deliveries", start_query, "documents")
    assert_matches_sql(
        published.read(), rough_location, streams.STREAM_DOCUMENT_REFRESH_SQL
    )


def test_delivery_quality(spark, catalog, folder, feed, rough_location):
    def start_query(stream_df):
        return deliveries.start_delivery_quality(stream_df, catalog.assets, folder)

    feed("deliveries", start_query, "delivery_quality")
    counts_df = deliveries.get_quality_table(spark, folder).read()
    assert_matches_sql(counts_df, rough_location, streams.STREAM_DELIVERY_QUALITY_SQL)


def test_skewed_path_is_aggregated_before_manifest_join(spark, catalog_of, monkeypatch):
    def spy_skew_join(df, *args):
        join_input_counts.append(df.count())
        return skew_join(df, *args)

    join_input_counts = []
    monkeypatch.setattr("cataloom.operators.deliveries.skew_join", spy_skew_join)
    log_df = spark.range(30_000).selectExpr(
        "'MARKETING_TEXT/a.xml' AS path",
        "timestamp_seconds(id) AS modified_at",
        "binary('<body/>') AS file_bytes",
    )
    counts_df = summarize_delivery_outcomes(
        build_content_manifest(catalog_of(assets=[("a", 4, None)]).assets), log_df
    )
    assert_rows(
        counts_df.drop("delivery_day"), [("MARKETING_TEXT", "good", 30_000, 210_000)]
    )
    assert join_input_counts == [1]


def test_responses_from_published_documents(
    spark, catalog, folder, feed, rough_location
):
    published = PublishedDocuments(spark, folder)
    published.rebuild(catalog, ContentStore(spark, folder).adopt(catalog.content))

    def start_query(stream_df):
        return requests.start_responses(stream_df, published.table, folder)

    feed("requests", start_query, "responses")
    digests_df = (
        requests.get_response_table(spark, folder)
        .read()
        .selectExpr(
            "* EXCEPT (request_day, response)",
            "octet_length(response) AS response_bytes",
            "sha2(response, 256) AS response_sha256",
        )
    )
    assert_matches_sql(
        digests_df, rough_location, streams.STREAM_DOCUMENT_RESPONSES_SQL
    )


@pytest.mark.parametrize("stop_at", ["product_demand", "seen_callers", "seen_requests"])
def test_product_demand(spark, catalog, folder, feed, rough_location, stop_at):
    feed(
        "requests",
        lambda df: requests.start_product_demand(df, catalog, folder),
        stop_at,
    )
    counts_df = requests.get_demand_table(spark, folder).read()
    assert_matches_sql(counts_df, rough_location, streams.STREAM_PRODUCT_DEMAND_SQL)


def test_batch_with_late_request_reads_only_its_day_partitions(
    spark, catalog, folder, monkeypatch
):
    schema = SCHEMAS["requests"]

    def process_batch(batch_id, *days):
        rows = [
            (100 * batch_id + day, at(24 * (day - 1)), "shop", "P0", None, None)
            for day in days
        ]
        write_rows(f"{folder}/{schema.name}.parquet/{batch_id}.parquet", schema, rows)
        stream_df = stream_table(spark, folder, schema)
        requests.start_product_demand(stream_df, catalog, folder).awaitTermination()

    def spy_read(table, *args, read=Table.read, **kwargs):
        df = read(table, *args, **kwargs)
        files_read.extend(file for file in df.inputFiles() if folder in file)
        return df

    process_batch(1, *range(1, 11))
    process_batch(2, *range(10, 21))
    files_read = []
    with monkeypatch.context() as patch:
        patch.setattr(Table, "read", spy_read)
        process_batch(3, 1, 20)
    assert {re.search(r"day=2025-03-(\d+)", file)[1] for file in files_read} == {
        "01",
        "20",
    }
    counts_df = requests.get_demand_table(spark, folder).read()
    assert_rows(
        counts_df.selectExpr("day(request_day)", "request_count", "caller_count"),
        [(day, 2 if day in (1, 10, 20) else 1, 1) for day in range(1, 21)],
    )
