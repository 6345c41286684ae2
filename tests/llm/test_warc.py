"""Tests for byte-exact WARC round trips and random access to individual records."""

import base64
import gzip
import hashlib
import json

import pytest

from cataloom.llm import queries, warc
from cataloom.plans.reshape import create_literal_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows


def make_pages(spark, rows):
    return create_literal_table(
        spark, rows, "page_id long, url string, html string"
    ).repartition(2)


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:test:{record_id}>\r\n"
    return (
        f"{header}content-length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def expected_records(pages):
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    response_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    for page_id, payload in payloads.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if response_id_by_payload[payload] == page_id:
            yield page_id, len(payload), digest, "response", None
        else:
            yield page_id, len(payload), digest, "revisit", response_id_by_payload[
                payload
            ]


def test_archived_pages_returns_every_sample_page(spark, sample_corpus, sample_table):
    pages = [(row["page_id"], row["html"]) for row in sample_table("pages")]
    result = queries.archived_pages(spark, sample_corpus)
    assert dict(result.dtypes)["payload_bytes"] == "bigint"
    assert_rows(result, expected_records(pages))


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, large_plans, tmp_path
):
    pages = list(enumerate([*EDGE_CASE_TEXTS, *["<p>same</p>"] * 30], start=-2))
    pages_df = make_pages(spark, [(page_id, None, html) for page_id, html in pages])
    with_conflicting_columns(pages_df).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(queries.archived_pages(spark, str(tmp_path)), expected_records(pages))


def test_round_trip_preserves_pages(spark, tmp_path):
    # The second page is crafted to look like a boundary between two records.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_page = make_random_text(1, 500_000)
    rows = [
        (1, "http://a.example/é\r\nWARC-Type: revisit", EDGE_CASE_TEXTS[-1]),
        (2, None, fake_boundary),
        *[(3, "http://c.example/", long_page)] * 2,
        (None, "http://d.example/", fake_boundary),
    ]
    monolithic_dir = f"{tmp_path}/whole files"
    seekable_dir = f"{tmp_path}/by récord 100%"
    warc.write_archives(make_pages(spark, rows), monolithic_dir)
    assert (
        warc.normalise_archives(spark, monolithic_dir, seekable_dir)
        .where("error <> ''")
        .isEmpty()
    )
    records = warc.read_records(warc.read_index(spark, seekable_dir))
    assert_rows(
        records.select(
            warc.extract_page_id(records.headers["warc-record-id"]),
            records.headers["warc-target-uri"],
            records.payload.cast("string"),
        ),
        [
            (1, "http://a.example/é%0D%0AWARC-Type: revisit", EDGE_CASE_TEXTS[-1]),
            (2, "about:blank", fake_boundary),
            *rows[2:],
        ],
    )


def test_header_size_is_unbounded_unless_limit_is_set(spark, tmp_path):
    rows = [(1, "http://a.example/" + "x" * (21 << 20), "first"), (2, None, "second")]
    make_pages(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    expected = expected_records([(1, "first"), (2, "second")])
    assert_rows(queries.archived_pages(spark, str(tmp_path)), expected)

    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        gzip.compress(make_warc_record(1, b"") + make_warc_record("x" * 200, b""))
    )
    report = warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out", 1, 200)
    assert_rows(
        report.select("records", "error"), [(1, "A record's header does not end.")]
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [
        (n, "http://a.example/", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    warc.write_archives(make_pages(spark, rows), f"{tmp_path}/in", min_revisit_bytes=3)
    warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    revisits = warc.read_index(spark, f"{tmp_path}/out").where(
        "record_type = 'revisit'"
    )
    assert_rows(revisits.select("record_id"), [("<urn:page:2>",)])
    assert_rows(warc.read_records(revisits).select("payload"), [(b"",)])


def test_each_record_is_one_gzip_member_at_its_indexed_offset(spark, tmp_path):
    blocks = [b"", bytes(range(256)) * 9000, gzip.compress(b"nested"), b"\r\n\r\n"]
    records = [
        make_warc_record(record_id, block) for record_id, block in enumerate(blocks)
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    archive = (tmp_path / "out/crawl.warc.gz").read_bytes()
    index = list(
        map(json.loads, (tmp_path / "out/crawl.warc.gz.idx").read_text().splitlines())
    )
    assert gzip.decompress(archive) == b"".join(records)
    assert [
        gzip.decompress(archive[e["offset"] :][: e["length"]]) for e in index
    ] == records
    assert [entry["record_id"] for entry in index] == [
        f"<urn:test:{n}>" for n in range(4)
    ]
    result = warc.read_records(warc.read_index(spark, f"{tmp_path}/out"))
    assert_rows(result.select("payload"), [(block,) for block in blocks])
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_recovers_records_preceding_archive_corruption(spark, tmp_path):
    # These archives are intentionally corrupt.
    first = make_warc_record(1, b"first")
    second = make_warc_record(2, make_random_text(1, 5000).encode())
    corrupt_archives = {
        "cut": gzip.compress(first + second)[:-2000],
        "short": gzip.compress(first + second[:-9]),
        "junk": gzip.compress(first + b"not a record\r\n"),
        "unsized": gzip.compress(first + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"),
    }
    (tmp_path / "in").mkdir()
    for name, content in corrupt_archives.items():
        (tmp_path / f"in/{name}.warc.gz").write_bytes(content)
    report = warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows(
        report.selectExpr("records", "error IS NOT NULL"),
        [(1, True)] * len(corrupt_archives),
    )
    for name in corrupt_archives:
        assert gzip.decompress((tmp_path / f"out/{name}.warc.gz").read_bytes()) == first


def test_empty_input_produces_no_records(spark, tmp_path):
    make_pages(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert_rows(queries.archived_pages(spark, str(tmp_path)), [])


def test_archives_with_same_name_do_not_overwrite_each_other(spark, tmp_path):
    names = ["day=1/a.warc.gz", "day=1/a.txt.gz", "day=2/a.warc.gz"]
    for name in names:
        file = tmp_path / "crawl" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        record = f"WARC/1.1\r\nContent-Length: {len(name)}\r\n\r\n{name}\r\n\r\n"
        file.write_bytes(gzip.compress(record.encode()))
    warc.normalise_archives(spark, str(tmp_path / "crawl"), str(tmp_path / "seekable"))
    records = warc.read_records(
        warc.read_index(spark, str(tmp_path / "seekable"))
    ).collect()
    assert sorted(bytes(row.payload).decode() for row in records) == sorted(names)
