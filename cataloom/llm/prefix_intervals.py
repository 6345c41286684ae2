"""Find maximal repeats of any length using the LCP interval tree of sorted suffixes.

A maximal repeat occurs at least twice, and its occurrences share neither a common preceding byte
nor a common following byte. The maximal repeats with a given prefix are the left-diverse intervals
in the longest common prefix (LCP) interval tree of the suffixes with that prefix.

Suffixes extend to the end of their documents, so they are read iteratively in pieces of increasing
size. Each iteration sorts a group's distinct pieces and scans their LCP intervals. Occurrences that
still match at the end of a piece form a group in the next iteration, unless they also share their
preceding byte. In an oversized group, each piece is truncated after its first mismatch with a
random pivot, as in multikey quicksort. This leaves few distinct pieces and splits the group for the
next iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    struct,
)
from xxhash import xxh3_128_digest

from cataloom.llm.arrays import SLICE_BYTES
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import release_staged, stage

_INITIAL_PIECE_BYTES = 1024
_PIECE_GROWTH_FACTOR = 8
# A group also counts as oversized if its distinct pieces total more than this many bytes.
_MAX_GROUP_BYTES = 16 * SLICE_BYTES
_ROWS_PER_BATCH = 20_000

_INTERVALS_SCHEMA = pa.schema(
    {"repeat_id": pa.binary(), "piece_id": pa.binary(), "length": pa.int32()}
)


class _Piece(NamedTuple):
    """A distinct piece of a group's suffixes. ``left`` is their common preceding byte, or -1."""

    group: bytes
    piece_id: bytes
    ends_twice: bool
    left: int
    text: bytes


def iter_lcp_intervals(
    lcp_lengths: Iterable[int], duplicate_lengths: Iterable[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length, start, stop)`` for each LCP interval of sorted strings, bottom-up.

    ``lcp_lengths`` holds each string's LCP length with the next, or -1 at the end of a tree.
    ``duplicate_lengths`` holds the string's length if it occurs at least twice, and so forms an
    interval on its own, or -1 otherwise.
    """
    open_intervals = [(-1, 0)]
    for index, (lcp_length, duplicate_length) in enumerate(
        zip(lcp_lengths, duplicate_lengths)
    ):
        if duplicate_length > open_intervals[-1][0]:
            open_intervals.append((duplicate_length, index))
        start = index
        while open_intervals[-1][0] > lcp_length:
            length, start = open_intervals.pop()
            yield length, start, index + 1
        if open_intervals[-1][0] < lcp_length:
            open_intervals.append((lcp_length, start))


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    min_length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:min_length]) ^ int.from_bytes(b[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8


def extract_byte_ranges(text: Column, starts: Column, ends: Column) -> Column:
    """Extract the given byte ranges from a text, or return null if the text is null.

    Spark's built-in ``substring`` copies the whole binary value for each range, which takes
    quadratic time on a long text with many ranges.
    """

    @arrow_udf("array<binary>")
    def slice_texts(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        pieces = [
            None if text is None else [text[start:end] for start, end in zip(*bounds)]
            for text, *bounds in zip(
                texts.to_pylist(), starts.to_pylist(), ends.to_pylist()
            )
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    return slice_texts(text, starts, ends)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches with a bounded row count."""
    for batch_rows in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*batch_rows), schema.types)), schema
        )


def find_maximal_repeats(
    texts: DataFrame, starts: DataFrame, min_length: int, max_pieces: int
) -> DataFrame:
    """Return ``repeat_id, key, start, length`` for maximal repeats beginning at ``key, start``.

    ``texts`` has one ``key, copies, text`` row per key. If ``starts`` includes a position, it must
    also include every other position that begins with the same ``min_length`` bytes.
    """
    first_byte_sql = "int(conv(hex(substring(piece, 1, 1)), 16, 10))"
    suffixes = stage(
        _with_pieces(
            starts, texts, expr("greatest(start - 1, 0)"), col("start") + min_length
        )
        .withColumn("left", expr(f"IF(start = 0, -1, {first_byte_sql})"))
        .withColumn("group", expr(f"unhex(md5(substring(piece, -{min_length})))"))
        .select("key", "start", "left", "group", lit(min_length).alias("depth"))
    )
    repeat_dfs = []
    for iteration in count():
        piece_size = min(
            _INITIAL_PIECE_BYTES * _PIECE_GROWTH_FACTOR**iteration, SLICE_BYTES
        )
        suffix_pieces = stage(
            _with_next_pieces(suffixes, texts, piece_size, max_pieces)
        )
        pieces = stage(_aggregate_pieces(suffix_pieces))
        sorted_pieces = pieces.repartition("group").sortWithinPartitions(
            "group", "piece"
        )
        intervals = sorted_pieces.selectExpr(
            "group", "piece_id", "copies > 1 AND NOT goes_on", "left", "piece"
        ).mapInArrow(_scan, "repeat_id binary, piece_id binary, length int")
        piece_lengths = suffix_pieces.withColumn("piece", F.length("piece"))
        occurrences = skew_join(piece_lengths, stage(intervals), "piece_id")
        repeat_dfs.append(
            stage(occurrences.selectExpr("repeat_id", "key", "start", "depth + length"))
        )

        unresolved_ids = pieces.where("goes_on AND copies > 1 AND left < 0").select(
            "piece_id"
        )
        next_suffixes = skew_join(
            piece_lengths, unresolved_ids, "piece_id", "left_semi"
        ).selectExpr(
            "key", "start", "left", "piece_id AS group", "depth + piece AS depth"
        )
        previous_suffixes = suffixes
        suffixes = stage(next_suffixes)
        release_staged(previous_suffixes, suffix_pieces, pieces)
        if suffixes.isEmpty():
            return union_all(repeat_dfs).toDF("repeat_id", "key", "start", "length")


def _with_pieces(
    suffixes: DataFrame, texts: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Add the text's ``copies`` and its ``[start, end)`` byte range (``piece``) to each suffix."""
    byte_range = struct(
        *suffixes.drop("key").columns, start.alias("from"), end.alias("to")
    )
    pieces = extract_byte_ranges(col("text"), col("wanted.from"), col("wanted.to"))
    return (
        suffixes.groupBy("key")
        .agg(collect_list(byte_range).alias("wanted"))
        .join(texts, "key")
        .select("key", "copies", inline(arrays_zip("wanted", pieces.alias("piece"))))
        .select("key", "copies", "wanted.*", "piece")
        .drop("from", "to")
    )


def _with_next_pieces(
    suffixes: DataFrame, texts: DataFrame, piece_size: int, max_pieces: int
) -> DataFrame:
    """Add each suffix's next ``piece``, its ``piece_id`` and a ``goes_on`` continuation flag."""

    @arrow_udf("int")
    def compute_pivot_lcp(pieces: pa.Array, pivots: pa.Array) -> pa.Array:
        pairs = zip(pieces.to_pylist(), pivots.to_pylist())
        return pa.array(
            [None if b is None else common_prefix_length(a, b) for a, b in pairs],
            pa.int32(),
        )

    offset = col("start") + col("depth")
    full_pieces = stage(_with_pieces(suffixes, texts, offset, offset + piece_size))
    is_oversized_sql = (
        f"count(*) > {max_pieces} OR sum(length(piece)) > {_MAX_GROUP_BYTES}"
    )
    pivots = stage(
        full_pieces.select("group", "piece")
        .distinct()
        .groupBy("group")
        .agg(
            expr("min_by(piece, xxhash64(group, piece)) AS pivot"),
            expr(f"{is_oversized_sql} AS crowded"),
        )
        .where("crowded")
    )
    return (
        skew_join(full_pieces, pivots, "group", "left")
        .withColumn(
            "reach", least(compute_pivot_lcp("piece", "pivot") + 1, lit(piece_size))
        )
        .withColumn("piece", expr("substring(piece, 1, reach)"))
        .selectExpr(
            *full_pieces.columns,
            "unhex(md5(concat(group, piece))) AS piece_id",
            "length(piece) = reach AS goes_on",
        )
    )


def _aggregate_pieces(suffix_pieces: DataFrame) -> DataFrame:
    return suffix_pieces.groupBy("group", "piece_id", "piece", "goes_on").agg(
        expr("sum(copies) AS copies"),
        expr("IF(min(left) = max(left), min(left), -1) AS left"),
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        map(_Piece, *batch.to_pydict().values()) for batch in batches
    )
    groups = (list(pieces) for _, pieces in groupby(rows, attrgetter("group")))
    return to_record_batches(
        chain.from_iterable(map(_iter_left_diverse_intervals, groups)),
        _INTERVALS_SCHEMA,
    )


def _iter_left_diverse_intervals(
    pieces: list[_Piece],
) -> Iterator[tuple[bytes, bytes, int]]:
    groups, piece_ids, duplicate_flags, left_bytes, texts = zip(*pieces)
    lcp_lengths = [*(common_prefix_length(a, b) for a, b in pairwise(texts)), -1]
    duplicate_lengths = (
        len(text) if is_duplicate else -1
        for text, is_duplicate in zip(texts, duplicate_flags)
    )
    for length, start, stop in iter_lcp_intervals(lcp_lengths, duplicate_lengths):
        if not 0 <= min(left_bytes[start:stop]) == max(left_bytes[start:stop]):
            repeat_id = xxh3_128_digest(groups[0] + texts[start][:length])
            yield from (
                (repeat_id, piece_id, length) for piece_id in piece_ids[start:stop]
            )
