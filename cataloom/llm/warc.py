"""Writes web pages as WARC archives and indexes archives for random access to records.

An archive compressed as a single gzip stream is not splittable: one task must read it in order.
:func:`normalise_archives` decompresses such a file once, writes each record as its own gzip member,
and stores the member offsets in a sidecar index. Any number of tasks can then read the archive in
parallel or fetch individual records from it.

Tasks stream archives through PyArrow's file systems, so archives can be of any size and stored on
a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import io
import json
import math
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha1,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_hexdigest

from cataloom.llm.corpus import text_or_empty
from cataloom.plans.bloom import BloomFilter
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import short_lived_shuffles, stage
from cataloom.sources import filesystem

INDEX_SUFFIX = ".idx"

_UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_GZIP_FORMAT = 16 + zlib.MAX_WBITS

_INDEX_SCHEMA = (
    "offset long, length long, record_id string, record_type string, url string"
)
_REPORT_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "error": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a decompressed archive is not a sequence of complete WARC records."""


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = _UNKNOWN_TIME,
) -> None:
    """Write one record per row of ``page_id, url, html``, as whole-file gzip, to a new folder.

    The payload is the HTML in UTF-8, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id is the response, and the
    others are revisit records that refer to it and contain only HTTP headers. A page without an id
    is always a response, with the record id ``urn:page:unknown``. Duplicate rows produce duplicate
    records. A null URL becomes ``about:blank``, and line breaks in a URL are percent-encoded.
    """
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").alias("html")
    ).selectExpr("*", "sha2(html, 256) AS content", "xxhash64(html) AS quick_hash")
    with short_lived_shuffles(pages.sparkSession):
        originals = stage(
            payloads.where(octet_length("html") >= min_revisit_bytes)
            .groupBy("content", "quick_hash")
            .agg(F.max("page_id").alias("original_id"), count("*").alias("pages"))
            .where("pages > 1")
        )
        # Prefilter with a Bloom filter so that only candidate duplicates are joined.
        duplicate_filter = BloomFilter.of_values(originals, "quick_hash")
        unique, candidates = duplicate_filter.split(payloads, "quick_hash")
        matched = skew_join(
            candidates, originals.select("content", "original_id"), "content", "left"
        )
        records = union_all([unique, matched]).select(_format_record(captured_at))
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(folder, compression="gzip", lineSep=_RECORD_END.decode())


def normalise_archives(
    spark: SparkSession,
    source: str,
    target: str,
    level: int = 6,
    max_header_bytes: float = math.inf,
) -> DataFrame:
    """Rewrite each ``*.gz`` archive in ``source`` into the new folder ``target``, with an index.

    Record bytes and order are preserved. The index is a JSON Lines file named after its archive
    plus :data:`INDEX_SUFFIX`. Both files are renamed into place only once complete, so tasks can
    safely fail or run twice, and ``_SUCCESS`` marks the finished folder. A ``*.warc.gz`` file
    directly in ``source`` keeps its name. Any other file, such as one in a partition directory,
    gets a hash of its path appended to avoid name collisions.

    Returns ``archive, records, error`` for each file. A truncated or corrupt file keeps the
    complete records before the corruption and reports an ``error``. Header size is unlimited by
    default; to protect tasks from malicious archives, set ``max_header_bytes`` so that larger
    headers are treated as corrupt.
    """
    if filesystem.exists(spark, target):
        raise FileExistsError(f"{target} exists already.")
    files = spark.read.load(source, "binaryFile", pathGlobFilter="*.gz")
    fs, path = filesystem.resolve(spark, target)
    fs.mkdirs(path)
    copy = partial(_normalise_archive, level=level, max_header_bytes=max_header_bytes)
    rewrite = partial(
        _normalise_files, _qualify_uri(spark, source), _qualify_uri(spark, target), copy
    )
    file_metadata = files.select("_metadata.file_path", "_metadata.file_name")
    report = stage(file_metadata.mapInArrow(rewrite, from_arrow_schema(_REPORT_SCHEMA)))
    filesystem.create_marker(spark, f"{target}/_SUCCESS")
    return report


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``archive, offset, length, record_id, record_type, url`` for each normalised record."""
    entries = spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    archive = regexp_replace("_metadata.file_path", f"{re.escape(INDEX_SUFFIX)}$", "")
    return entries.select(archive.alias("archive"), "*")


def read_records(index: DataFrame) -> DataFrame:
    """Read ``archive, offset, headers, http_headers, payload`` for any rows of :func:`read_index`.

    Header names are lowercased, and a duplicate header keeps its last value. The payload is the
    body for an HTTP message, and the record's whole block otherwise.
    """
    locations = index.select("archive", "offset", "length").sortWithinPartitions(
        "archive", "offset"
    )
    return locations.mapInArrow(_read_members, from_arrow_schema(_RECORD_SCHEMA))


def payload_digest(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1 digest of a payload, as used in WARC headers."""
    # Ten hex digits map to eight base-32 digits, which conv writes using 0-9 and A-V.
    groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = transform(groups, lambda group: lpad(conv(group, 16, 32), 8, "0"))
    alphabet = string.ascii_uppercase
    return translate(
        array_join(digits, ""), string.digits + alphabet[:22], alphabet + "234567"
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a :func:`write_archives` record id, or null for any other id."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _format_record(captured_at: datetime) -> Column:
    """Format a page as a WARC record, without the terminating blank lines."""

    def format_header(name: str, *value: Column) -> Column:
        return concat(lit(f"{name}: "), *value)

    def format_record_id(id_col: str) -> Column:
        return expr(f"concat('<urn:page:', coalesce(string({id_col}), 'unknown'), '>')")

    is_revisit = col("page_id") < col("original_id")
    http_header = concat(
        lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        format_header("Content-Length", octet_length("html"), lit("\r\n\r\n")),
    )
    block = when(is_revisit, http_header).otherwise(concat(http_header, "html"))
    url = expr(
        r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')"
    )
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    return concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        format_header("WARC-Type", when(is_revisit, "revisit").otherwise("response")),
        format_header("WARC-Record-ID", format_record_id("page_id")),
        format_header(
            "WARC-Date", lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
        ),
        format_header("WARC-Target-URI", url),
        format_header("WARC-Payload-Digest", lit("sha1:"), payload_digest(col("html"))),
        when(is_revisit, format_header("WARC-Profile", lit(profile))),
        when(
            is_revisit, format_header("WARC-Refers-To", format_record_id("original_id"))
        ),
        format_header("Content-Type", lit("application/http; msgtype=response")),
        format_header("Content-Length", octet_length(block)),
        lit(""),
        block,
    )


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    fs, path = filesystem.resolve(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString()


def _build_archive_name(source: str, path: str, name: str) -> str:
    folder, file = (unquote(urlsplit(uri).path) for uri in (source, path))
    if file.rpartition("/")[0] == folder and name.endswith(".warc.gz"):
        return name
    stem = re.sub(r"(\.txt|\.warc)?\.gz$", "", name)
    return f"{stem}-{xxh3_64_hexdigest(file.removeprefix(folder).encode())}.warc.gz"


def _normalise_files(
    source: str, target: str, copy: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        archive = f"{target}/{_build_archive_name(source, file['file_path'], file['file_name'])}"
        with (
            _open_input(file["file_path"]) as compressed,
            _open_atomic_output(archive + INDEX_SUFFIX) as index,
            _open_atomic_output(archive) as members,
        ):
            num_records, error = copy(gzip.GzipFile(fileobj=compressed), members, index)
        yield pa.record_batch([[archive], [num_records], [error]], _REPORT_SCHEMA)


def _normalise_archive(
    inflated: BinaryIO,
    members: BinaryIO,
    index: BinaryIO,
    level: int,
    max_header_bytes: float,
) -> tuple[int, str | None]:
    """Write each record as an indexed gzip member, and return the record count and any error.

    Compressed records are buffered in memory one at a time.
    """
    num_records = offset = 0
    try:
        while raw_header := _read_next_header(inflated, max_header_bytes):
            headers = _parse_headers(raw_header)
            member = _compress_record(
                raw_header, headers.get("content-length", ""), inflated, level
            )
            entry = {
                "offset": offset,
                "length": len(member),
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "url": headers.get("warc-target-uri"),
            }
            members.write(member)
            index.write(json.dumps(entry).encode() + b"\n")
            num_records, offset = num_records + 1, offset + len(member)
    except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        return num_records, str(error)
    return num_records, None


def _read_next_header(inflated: BinaryIO, max_bytes: float) -> bytes:
    """Read the next record's header and trailing blank line. Return empty bytes at EOF."""
    while (line := inflated.readline(_CHUNK_BYTES)) in (b"\r\n", b"\n"):
        continue
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError("A record does not begin with a WARC version.")
    raw_header = bytearray(line)
    while raw_header and not raw_header.endswith(_RECORD_END):
        line = inflated.readline(_CHUNK_BYTES)
        if not line or len(raw_header) > max_bytes:
            raise CorruptArchiveError("A record's header does not end.")
        raw_header += line
    return bytes(raw_header)


def _compress_record(
    raw_header: bytes, content_length: str, inflated: BinaryIO, level: int
) -> bytes:
    if not content_length.isdecimal():
        raise CorruptArchiveError("A record has no valid Content-Length.")
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    parts = [compressor.compress(raw_header)]
    remaining = int(content_length)
    while chunk := inflated.read(min(remaining, _CHUNK_BYTES)):
        parts.append(compressor.compress(chunk))
        remaining -= len(chunk)
    if inflated.read(len(_RECORD_END)) != _RECORD_END:
        raise CorruptArchiveError(
            "A record does not end where its Content-Length says."
        )
    return b"".join([*parts, compressor.compress(_RECORD_END), compressor.flush()])


def _parse_headers(raw_header: bytes) -> dict[str, str]:
    """Parse the fields that follow the first line of a WARC or HTTP header."""
    lines = re.sub(r"\r\n[ \t]+", " ", raw_header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines[1:] if line)
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    locations = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    for archive, archive_locations in groupby(locations, itemgetter(0)):
        records, buffered_bytes = [], 0
        with _open_input(archive) as file:
            for _, offset, length in archive_locations:
                file.seek(offset)
                record = zlib.decompress(file.read(length), _GZIP_FORMAT)
                records.append(
                    {"archive": archive, "offset": offset, **_parse_record(record)}
                )
                buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(record: bytes) -> dict:
    raw_header, _, block = record.removesuffix(_RECORD_END).partition(_RECORD_END)
    headers = _parse_headers(raw_header)
    raw_http_header = b""
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_header, _, block = block.partition(_RECORD_END)
    return {
        "headers": headers,
        "http_headers": _parse_headers(raw_http_header),
        "payload": block,
    }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # PyArrow uses the s3 scheme rather than s3a or s3n, and only accepts ASCII URIs.
    return FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=string.punctuation)
    )


def _open_input(uri: str) -> BinaryIO:
    fs, path = _resolve_filesystem(uri)
    return io.BufferedReader(fs.open_input_file(path), _CHUNK_BYTES)


@contextmanager
def _open_atomic_output(uri: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, and rename it on success."""
    fs, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.attempt-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_CHUNK_BYTES
    ) as file:
        yield file
    fs.move(temp_path, path)
