"""Finds and removes long repeated byte strings with an enhanced suffix array.

The array is sparse and sharded, so each task holds only a small part of it:

1. Each window of ``min_length`` bytes has an *anchor* (minimizer), its short substring with the
   lowest hash. Consecutive windows with the same anchor form a *segment*. Equal windows have equal
   anchors, so all occurrences of a window are in segments with the same anchor.
2. Segments are counted and deduplicated, and text is extracted only for those whose anchor recurs.
3. Spark sorts the segment suffixes that start at the anchor. A stack-based scan over the longest
   common prefixes (LCP) of adjacent suffixes traverses the LCP interval tree. Extending each
   interval left while its occurrences match gives all occurrences of the segments' maximal repeats.
4. The segments of a skewed anchor, such as one inside boilerplate, are searched recursively as a
   separate corpus with longer anchors. An anchor as long as a window has only one segment.
5. These repeats cover all repeated content, but stop at segment boundaries. To recover whole
   passages, :mod:`cataloom.llm.prefix_intervals` extends them through the documents from their starts.

Step 2 compares segments by a 128-bit hash; step 3 compares bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cataloom.llm.anchored_suffixes import (
    RANGES_SCHEMA,
    AnchoredSuffixes,
    rebatch_by_anchor,
)
from cataloom.llm.arrays import rebatch_by_text_size
from cataloom.llm.corpus import row_key, text_or_empty
from cataloom.llm.prefix_intervals import extract_byte_ranges, find_maximal_repeats
from cataloom.plans.bloom import BloomFilter
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import (
    release_staged,
    short_lived_shuffles,
    stage,
    stage_result,
)

MIN_LENGTH = 400

# An anchor is skewed if its distinct segment count exceeds this or the average per partition.
MAX_ANCHOR_SEGMENTS = 2000
# Anchors with this few segments are not worth splitting.
_SMALL_ANCHOR_SEGMENTS = 500

_ANCHOR_BYTES = 64
# Anchors of long texts are computed in overlapping chunks of this many windows.
_CHUNK_SIZE = 1 << 16

_SEGMENT_SCHEMA = (
    "anchor long, segment binary, length int, anchor_at int, starts array<int>"
)


@dataclass(frozen=True)
class _SearchConfig:
    """Repeat search settings. ``report`` extracts the output ranges from the sorted suffixes."""

    report: Callable[[AnchoredSuffixes], pa.RecordBatch]
    min_length: int
    anchor_bytes: int
    max_anchor_segments: int

    def with_longer_anchors(self) -> _SearchConfig:
        """Return a copy with longer anchors: 1/16 of the positions per window at first, then one."""
        slack_bytes = (
            self.min_length - self.anchor_bytes
            if self.anchor_bytes == _ANCHOR_BYTES
            else 0
        )
        return replace(self, anchor_bytes=self.min_length - slack_bytes // 16)


def find_repeat_groups(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_segments: int = MAX_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Return ``repeat_id, doc_id, start, length`` for each maximal repeat occurrence, in UTF-8 bytes.

    A maximal repeat has at least ``min_length`` bytes. Its occurrences may overlap but never span
    documents, and cannot all be extended left or right by the same byte. ``repeat_id`` identifies a
    repeat within one result. Duplicate rows count as repeats, but their positions are listed once.
    Repeats can be nested, so near-duplicate documents can have more occurrences than bytes.
    """
    texts = _prepare_texts(docs)
    anchor_bytes = min(_ANCHOR_BYTES, min_length)
    config = _SearchConfig(
        AnchoredSuffixes.repeat_starts, min_length, anchor_bytes, max_anchor_segments
    )

    def compute_maximal_repeats() -> DataFrame:
        starts = stage(
            _find_repeat_ranges(texts, config).select("key", "start").distinct()
        )
        _, candidate_texts = BloomFilter.of_values(starts, "key").split(texts, "key")
        distinct_texts = stage(
            candidate_texts.groupBy("key", "text").agg(F.sum("copies").alias("copies"))
        )
        return find_maximal_repeats(
            distinct_texts, starts, min_length, max_anchor_segments
        )

    repeats = stage_result(docs.sparkSession, compute_maximal_repeats)
    return repeats.selectExpr(
        "lower(hex(repeat_id)) AS repeat_id", "key.doc_id", "start", "length"
    )


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_segments: int = MAX_ANCHOR_SEGMENTS,
) -> DataFrame:
    """Return ``doc_id, n_bytes, removed, kept`` for every row, with all repeat occurrences removed.

    ``removed`` lists the merged ``start, end`` ranges covered by :func:`find_repeat_groups`.
    ``kept`` holds the remaining bytes; it is binary because a range may split a multibyte character.
    Rows with duplicate or null ids are still evaluated on their own texts.
    """
    texts = _prepare_texts(docs)
    anchor_bytes = min(_ANCHOR_BYTES, min_length)
    config = _SearchConfig(
        AnchoredSuffixes.covered_parts, min_length, anchor_bytes, max_anchor_segments
    )
    removed_ranges = stage_result(
        docs.sparkSession,
        lambda: _merge_overlapping_ranges(_find_repeat_ranges(texts, config)),
    )
    unaffected_texts, candidate_texts = BloomFilter.of_values(
        removed_ranges, "key"
    ).split(texts, "key")
    retained_slices = extract_byte_ranges(
        when(col("removed").isNotNull(), col("text")),
        array_prepend("removed.end", 0),
        array_append("removed.start", F.length("text")),
    )
    # Concatenating the slices as strings preserves their bytes even if they are not valid UTF-8.
    retained_bytes = array_join(retained_slices.cast("array<string>"), "").cast(
        "binary"
    )
    cleaned_texts = candidate_texts.join(removed_ranges, "key", "left").withColumn(
        "rejoined", retained_bytes
    )
    return union_all([unaffected_texts, cleaned_texts]).select(
        "key.doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        coalesce("removed", array()).alias("removed"),
        coalesce("rejoined", "text").alias("kept"),
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    text = text_or_empty().cast("binary").alias("text")
    return docs.select(
        row_key().alias("key"), lit(1).cast("long").alias("copies"), text
    )


def _find_repeat_ranges(texts: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return ``key, start, length`` for the reported ranges. Each text counts ``copies`` times."""
    if config.min_length < 1:
        raise ValueError("A repeat needs at least one byte.")
    texts = texts.select("key", "copies", "text").where(
        F.length("text") >= config.min_length
    )
    schema = f"{texts.select('key', 'copies').schema.toDDL()}, {_SEGMENT_SCHEMA}"
    with short_lived_shuffles(texts.sparkSession):
        segment_batches = partial(
            _segment_texts, config.min_length, config.anchor_bytes
        )
        locations = stage(texts.mapInArrow(segment_batches, schema))
        # When anchors span whole windows, every recurring segment is already a repeat.
        anchor_spans_window = config.anchor_bytes == config.min_length
        join_key = "segment" if anchor_spans_window else "anchor"
        key_counts = locations.groupBy(join_key).agg(
            expr("sum(copies * size(starts)) AS uses")
        )
        recurring_keys = stage(key_counts.where("uses > 1").select(join_key))
        candidate_locations = stage(
            skew_join(locations, recurring_keys, join_key, "left_semi")
        )
        release_staged(locations, recurring_keys)
        if anchor_spans_window:
            return candidate_locations.selectExpr(
                "key", "explode(starts) AS start", "length"
            )

        segments = stage(_deduplicate_segments(candidate_locations, texts))
        segment_ranges = _ranges(segments, config)
        occurrences = stage(
            skew_join(
                candidate_locations.select("segment", "key", "starts"),
                segment_ranges,
                "segment",
            )
            .withColumn("start", explode("starts"))
            .selectExpr("key", "start + offset AS start", "length")
        )
        release_staged(candidate_locations, segments)
    return occurrences


def _ranges(segments: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return ``segment, offset, length`` for the reported ranges, splitting skewed anchors."""
    num_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    skew_threshold = min(
        config.max_anchor_segments,
        max(segments.count() // num_partitions, _SMALL_ANCHOR_SEGMENTS),
    )
    skewed_anchors = stage(
        segments.groupBy("anchor").count().where(col("count") > skew_threshold)
    )
    if skewed_anchors.isEmpty():
        return _scan_suffixes(segments, config)
    skewed_segments = skew_join(
        segments, skewed_anchors, "anchor", "left_semi"
    ).withColumnRenamed("segment", "key")
    regular_segments = skew_join(segments, skewed_anchors, "anchor", "left_anti")
    return _scan_suffixes(regular_segments, config).union(
        _find_repeat_ranges(skewed_segments, config.with_longer_anchors())
    )


def _deduplicate_segments(locations: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``anchor, segment, anchor_at, copies, text``, reading each segment from one location."""
    distinct_segments = locations.groupBy(
        "anchor", "segment", "length", "anchor_at"
    ).agg(
        expr("sum(copies * size(starts)) AS copies"),
        expr("min(struct(key, starts[0] AS start)) AS place"),
    )
    segment_struct = "struct(anchor, segment, anchor_at, copies, place.start, place.start + length AS end)"
    _, candidate_texts = BloomFilter.of_values(locations, "key").split(texts, "key")
    return (
        distinct_segments.groupBy(col("place.key").alias("key"))
        .agg(collect_list(expr(segment_struct)).alias("parts"))
        .join(candidate_texts, "key")
        .withColumn(
            "text",
            extract_byte_ranges(col("text"), col("parts.start"), col("parts.end")),
        )
        .select(inline(arrays_zip("parts", "text")))
        .select(
            "parts.anchor", "parts.segment", "parts.anchor_at", "parts.copies", "text"
        )
    )


def _scan_suffixes(segments: DataFrame, config: _SearchConfig) -> DataFrame:
    """Return ``segment, offset, length`` for the maximal repeats of each anchor's segments."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_anchor(batches):
            yield config.report(AnchoredSuffixes(batch, config.min_length))

    return (
        segments.selectExpr(
            "anchor",
            "segment",
            "copies",
            "substring(text, 1, anchor_at) AS before",
            "substring(text, anchor_at + 1) AS suffix",
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor", "suffix")
        .mapInArrow(scan_partition, RANGES_SCHEMA)
    )


def _merge_overlapping_ranges(occurrences: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges and return ``key, removed``."""
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.selectExpr("key", "start", "start + length AS end")
        .withColumn("after_gap", col("start") > previous_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy("key", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("key")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _segment_texts(
    min_length: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct segment of each text, with all of its start offsets."""
    for batch in rebatch_by_text_size(batches):
        rows = []
        for text_index, text in enumerate(batch["text"].to_pylist()):
            for (segment, anchor_offset), starts in _segments(
                text, min_length, anchor_bytes
            ).items():
                anchor_hash = (
                    xxh3_64_intdigest(
                        segment[anchor_offset : anchor_offset + anchor_bytes]
                    )
                    >> 1
                )
                rows.append(
                    (
                        text_index,
                        anchor_hash,
                        xxh3_128_digest(segment),
                        len(segment),
                        anchor_offset,
                        starts,
                    )
                )
        text_indices, *columns = zip(*rows)
        types = [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.list_(pa.int32())]
        source_rows = batch.select(["key", "copies"]).take(pa.array(text_indices))
        yield pa.record_batch(
            [*source_rows.columns, *map(pa.array, columns, types)],
            ["key", "copies", "anchor", "segment", "length", "anchor_at", "starts"],
        )


def _segments(
    text: bytes, min_length: int, anchor_bytes: int
) -> dict[tuple[bytes, int], list[int]]:
    """Map each (segment, anchor offset) pair to its start offsets in the text."""
    starts = defaultdict(list)
    for chunk_start in range(0, len(text) - min_length + 1, _CHUNK_SIZE):
        chunk = text[chunk_start : chunk_start + _CHUNK_SIZE + min_length - 1]
        anchors = _find_anchors(chunk, min_length, anchor_bytes)
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for (start, stop), anchor_position in zip(
            pairwise([*run_starts, len(anchors)]), anchors[run_starts].tolist()
        ):
            starts[
                chunk[start : stop + min_length - 1], anchor_position - start
            ].append(chunk_start + start)
    return starts


def _find_anchors(text: bytes, min_length: int, anchor_bytes: int) -> np.ndarray:
    """Return the start offset of each window's minimizer, choosing the leftmost on ties."""
    hashes = np.frombuffer(text, np.uint8).astype(np.uint32)
    for step in _doubling_steps(anchor_bytes):
        hashes = (hashes[:-step] ^ hashes[:-step] >> 15) * np.uint32(
            0x9E3779B1
        ) + hashes[step:]
    minimizers = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _doubling_steps(min_length - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return minimizers.astype(np.uint32)


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the offsets at which to combine elements so that each result spans ``length`` items."""
    current_length = 1
    while current_length < length:
        yield (step := min(current_length, length - current_length))
        current_length += step
