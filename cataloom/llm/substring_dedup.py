"""Removes later occurrences of repeated word sequences, found by level-wise doubling.

A window of words can only repeat if both of its halves do, so each level looks up only the windows
whose halves repeated at the previous level. Doubling stops when no candidates remain or the target
length is reached.

The corpus is tokenized once and stored as blocks of whole documents. At each level, a block batches
the keys of its distinct candidates into one packet per bucket. Each bucket flags its duplicate keys
and returns the flags (``marks``) to the blocks. Neither texts nor positions are shuffled for this,
and even a passage shared by a third of the corpus costs its bucket only one key per block.

The numbers of blocks and buckets both grow with the corpus, so an all-to-all exchange does not
scale. In a large corpus, packets are routed through relays. A relay deduplicates the keys from a
subset of blocks for a range of buckets, forwards them, and propagates the flags back to the senders.

Filtering levels use short keys, whose rare collisions cause false positives but no false negatives.
The deciding level distinguishes windows by at least 96 hash bits within each bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from xxhash import xxh3_128_digest

from cataloom.llm.arrays import (
    SLICE_BYTES,
    TokenizedTexts,
    as_bytes,
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    mark_run_starts,
    split_words,
)
from cataloom.llm.corpus import text_or_empty
from cataloom.plans.staging import (
    release_staged,
    short_lived_shuffles,
    stage,
    stage_bucketed,
    stage_result,
)

WINDOW_WORDS = 20

# A block or relay sends at most this many packets.
MAX_FAN_OUT = 4096

# Shorter windows repeat by chance too often to be a selective filter.
_MIN_LEVEL_LENGTH = 5
_KEYS_PER_BUCKET = 1_000_000
_BYTES_PER_WORD = 5

# Duplicate flags: the window occurs only in this block, first in this block, or first in another.
_ALONE, _FIRST, _LATER = range(3)
_MAX_ID = np.iinfo(np.int64).max

_BLOCKS_SCHEMA = (
    "block long, doc_ids array<long>, words binary, codes binary, bounds binary"
)
_PACKETS_SCHEMA = (
    "sender long, receiver long, entries binary, candidates binary, repeats long"
)
_REPLIES_SCHEMA = (
    "sender long, receiver long, marks binary, candidates binary, repeats long"
)


@dataclass(frozen=True)
class Level:
    """Lookup settings for windows of one ``length``, hashed into ``fan_out ** hops`` buckets."""

    length: int
    deciding: bool
    fan_out: int
    hops: int

    @classmethod
    def of(
        cls, length: int, deciding: bool, min_buckets: int, max_fan_out: int
    ) -> Level:
        """Create a level that reaches at least ``min_buckets`` buckets in the fewest hops."""
        if max_fan_out < 2:
            raise ValueError("Packets must be able to go at least two ways.")
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_buckets)
        return cls(
            length,
            deciding,
            min(math.ceil(min_buckets ** (1 / hops)), max_fan_out),
            hops,
        )

    @property
    def entry(self) -> np.dtype:
        """The dtype of a window's packet entry. Only relays need the key's upper half, for routing."""
        key_field = ("key", "<u4" if self.hops == 1 else "<u8")
        return np.dtype(
            [key_field, ("check", "<u8"), ("doc_id", "<i8")]
            if self.deciding
            else [key_field]
        )

    def packets(
        self, sender: int, hop: int, hashes: np.ndarray, entries: np.ndarray
    ) -> pa.Table:
        """Partition entries, which must be sorted by hash, into the packets for one hop.

        Compared with the sender id, a receiver id has one more digit of the bucket id and one fewer
        of the block id.
        """
        num_ranges = self.fan_out**hop
        block_group = sender // num_ranges if hop < self.hops else 0
        range_ids, sizes = np.unique(
            (hashes >> 32) * num_ranges >> 32, return_counts=True
        )
        return pa.table(
            {
                "sender": np.full(len(sizes), sender),
                "receiver": block_group * num_ranges + range_ids.astype(np.int64),
                "entries": to_binary_array(entries, sizes),
                "candidates": pa.repeat(b"", len(sizes)),
                "repeats": np.zeros_like(sizes),
            }
        )


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = SLICE_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed, text`` for every row, with duplicate windows removed.

    Texts are split on ASCII whitespace. A word is removed if it is in a window of ``window_words``
    that also occurs earlier, in the same document or one with a smaller id. The remaining words are
    joined with single spaces. Null ids sort last and rows with the same id are ordered by text, so
    the second of two identical rows is treated like any other duplicate.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    lengths = [window_words]
    while lengths[0] >= 2 * _MIN_LEVEL_LENGTH - 1:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    blocks, estimated_words = _blocks(docs, block_bytes)
    *_, (level, replies, _) = _iter_levels(
        blocks, estimated_words, lengths, window_words, max_fan_out
    )

    def deduplicate_block(stored: pa.Table, block_replies: pa.Table) -> pa.Table:
        block = _Block(stored)
        return block.without(block.repeats(level, block_replies)[1], level.length)

    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(
            deduplicate_block, "doc_id long, n_words long, n_removed long, text string"
        )
    )


def estimate_longest_repeat_length(
    docs: DataFrame, min_length: int = _MIN_LEVEL_LENGTH, block_bytes: int = SLICE_BYTES
) -> int:
    """Double the window from ``min_length`` words and return the last length that has a repeat.

    The longest repeat in the corpus is at least that long and less than twice as long. Returns zero
    if no window of ``min_length`` words repeats, including when there are no rows or words.
    Document ids are ignored, so the whole text of a duplicate row counts as a repeat.
    """
    if min_length < 1:
        raise ValueError("A window needs at least one word.")
    blocks, estimated_words = _blocks(docs, block_bytes)
    lengths = (min_length << doublings for doublings in count())
    longest_length = 0
    for level, replies, num_repeats in _iter_levels(
        blocks, estimated_words, lengths, min_length, MAX_FAN_OUT
    ):
        if num_repeats:
            longest_length = level.length
        else:
            release_staged(blocks, replies)
    return longest_length


def _blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return documents hashed into blocks of about ``block_bytes``, and an estimated word count."""
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Add a per-row overhead so that empty texts also count toward the block size.
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(4 * parallelism, total_bytes // block_bytes)
    texts_with_block = texts.withColumn(
        "block", pmod(xxhash64("doc_id"), lit(num_blocks))
    )
    with short_lived_shuffles(docs.sparkSession):
        blocks = stage_bucketed(
            texts_with_block,
            "block",
            num_blocks // 4,
            lambda groups: groups.applyInArrow(_encode_block, _BLOCKS_SCHEMA),
        )
    return blocks, total_bytes // _BYTES_PER_WORD


def _encode_block(documents: pa.Table) -> pa.Table:
    """Sort a block's documents and dictionary-encode their words into a single row."""
    documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    words = split_words(documents["text"].combine_chunks())
    return pa.table(
        {
            "block": documents["block"][:1],
            "doc_ids": to_list_array(
                documents["doc_id"].combine_chunks(), [len(documents)]
            ),
            "words": [b" ".join(as_bytes(words.distinct))],
            "codes": [words.codes.astype("<i4").tobytes()],
            "bounds": [words.bounds.astype("<i8").tobytes()],
        }
    )


def _iter_levels(
    blocks: DataFrame,
    num_candidates: int,
    lengths: Iterable[int],
    min_deciding_length: int,
    max_fan_out: int,
) -> Iterator[tuple[Level, DataFrame, int]]:
    """Yield each level, its replies and its approximate repeat count, stopping after the first zero."""
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    previous_level = replies = None
    for length in lengths:
        min_buckets = max(
            min(4 * num_partitions, max_fan_out), num_candidates // _KEYS_PER_BUCKET
        )
        level = Level.of(
            length, length >= min_deciding_length, min_buckets, max_fan_out
        )
        look_up = partial(_look_up_candidates, blocks, level, previous_level, replies)
        previous_replies = replies
        replies = stage_result(blocks.sparkSession, look_up)
        if previous_replies is not None:
            release_staged(previous_replies)
        num_candidates = replies.agg(F.sum("repeats")).first()[0] or 0
        yield level, replies, num_candidates
        if not num_candidates:
            return
        previous_level = level


def _look_up_candidates(
    blocks: DataFrame, level: Level, below: Level | None, replies: DataFrame | None
) -> DataFrame:
    """Send a level's candidates to their buckets and return the replies."""

    def pack_all_windows(stored: pa.Table) -> pa.Table:
        block = _Block(stored)
        return block.packets(level, block.fitting(level.length))

    def pack_candidate_windows(stored: pa.Table, block_replies: pa.Table) -> pa.Table:
        block = _Block(stored)
        half_repeats = block.repeats(below, block_replies)[0]
        both_halves_repeat = half_repeats & np.roll(
            half_repeats, below.length - level.length
        )
        return block.packets(level, both_halves_repeat & block.fitting(level.length))

    by_block = blocks.groupBy("block")
    if below is None:
        packets = by_block.applyInArrow(pack_all_windows, _PACKETS_SCHEMA)
    else:
        packets = by_block.cogroup(replies.groupBy("sender")).applyInArrow(
            pack_candidate_windows, _PACKETS_SCHEMA
        )
    return _build_replies(packets, level, hop=1)


def _build_replies(packets: DataFrame, level: Level, hop: int) -> DataFrame:
    """Build a reply to each packet of a hop, with one duplicate flag per entry."""

    def flag_duplicates(received: pa.Table) -> pa.Table:
        return _Inbox(received, level).replies()

    def forward_entries(received: pa.Table) -> pa.Table:
        entries = _Inbox(received, level).distinct
        return level.packets(
            received["receiver"][0].as_py(), hop + 1, entries["key"], entries
        )

    def propagate_replies(received: pa.Table, downstream_replies: pa.Table) -> pa.Table:
        return _Inbox(received, level).replies(
            _concat_replies(downstream_replies, "marks")
        )

    if hop == level.hops:
        return packets.groupBy("receiver").applyInArrow(
            flag_duplicates, _REPLIES_SCHEMA
        )
    relays = stage(packets).groupBy("receiver")
    downstream_replies = _build_replies(
        relays.applyInArrow(forward_entries, _PACKETS_SCHEMA), level, hop + 1
    )
    return relays.cogroup(downstream_replies.groupBy("sender")).applyInArrow(
        propagate_replies, _REPLIES_SCHEMA
    )


def _concat_replies(replies: pa.Table, column: str) -> np.ndarray:
    """Concatenate a binary column of one sender's replies, in the order its entries were sent."""
    return np.frombuffer(
        b"".join(replies.sort_by("receiver")[column].to_pylist()), np.uint8
    )


class _Inbox:
    """The packets received by one bucket or relay."""

    def __init__(self, packets: pa.Table, level: Level):
        entries = np.frombuffer(b"".join(packets["entries"].to_pylist()), level.entry)
        key_columns = [entries[name] for name in level.entry.names if name != "doc_id"]
        self._packets = packets
        self._sizes = (
            pc.binary_length(packets["entries"]).to_numpy() // level.entry.itemsize
        )
        self._order = _argsort_columns([entries[name] for name in level.entry.names])
        self._first = mark_run_starts(key_columns, self._order)
        self._entries = entries

    @property
    def distinct(self) -> np.ndarray:
        """The earliest entry for each window, sorted by key."""
        return self._entries[self._order[self._first]]

    def replies(self, downstream_flags: np.ndarray | None = None) -> pa.Table:
        """Flag duplicate entries, merging in any flags the distinct entries received downstream."""
        is_first, packets = self._first, self._packets
        sorted_flags = np.where(
            is_first, np.where(np.roll(is_first, -1), _ALONE, _FIRST), _LATER
        )
        if downstream_flags is not None:
            sorted_flags = np.maximum(
                sorted_flags, downstream_flags[np.cumsum(is_first) - 1]
            )
        flags = np.empty(len(is_first), np.uint8)
        flags[self._order] = sorted_flags
        repeat_counts = np.diff(
            sizes_to_offsets(flags != _ALONE)[sizes_to_offsets(self._sizes)]
        )
        return pa.table(
            {
                "sender": packets["sender"],
                "receiver": packets["receiver"],
                "marks": to_binary_array(flags, self._sizes),
                "candidates": packets["candidates"],
                "repeats": packets["repeats"].to_numpy() + repeat_counts,
            }
        )


class _Block:
    """The tokenized documents of one block, in document order."""

    def __init__(self, stored: pa.Table):
        self.number, words, codes, bounds = (
            stored.drop_columns("doc_ids").to_pylist()[0].values()
        )
        self.doc_ids = stored["doc_ids"][0].values
        distinct_words = words.split(b" ")
        dictionary = pa.array(distinct_words, pa.binary()).view(pa.string())
        self.words = TokenizedTexts(
            dictionary, np.frombuffer(codes, "<i4"), np.frombuffer(bounds, "<i8")
        )
        digests = b"".join(map(xxh3_128_digest, distinct_words))
        self._word_hashes = np.frombuffer(digests, "<u8").reshape(-1, 2).T

    def fitting(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``length`` fits in its document."""
        doc_ends = np.repeat(self.words.bounds[1:], self.words.counts)
        return np.arange(len(doc_ends)) + length <= doc_ends

    def packets(self, level: Level, candidate_mask: np.ndarray) -> pa.Table:
        """Build one packet for each receiver of at least one distinct candidate window."""
        starts, is_first, hashes = self._sorted_windows(level, candidate_mask)
        entries = np.empty(np.count_nonzero(is_first), level.entry)
        entries["key"] = hashes[0][is_first]
        if level.deciding:
            doc_indices = (
                np.searchsorted(self.words.bounds, starts[is_first], "right") - 1
            )
            entries["check"] = hashes[1][is_first]
            entries["doc_id"] = self.doc_ids.fill_null(_MAX_ID).to_numpy()[doc_indices]
        packets = level.packets(self.number, 1, hashes[0][is_first], entries)

        # Attach the block-local state (candidate bitmap and repeat count) to a single packet.
        has_block_state = np.arange(len(packets)) == self.number % max(len(packets), 1)
        bitmap = np.packbits(candidate_mask)
        return (
            packets.drop_columns(["candidates", "repeats"])
            .append_column(
                "candidates", to_binary_array(bitmap, has_block_state * len(bitmap))
            )
            .append_column(
                "repeats", pa.array(has_block_state * (len(starts) - len(entries)))
            )
        )

    def repeats(self, level: Level, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks of window starts: those that also occur elsewhere, and earlier."""
        is_repeated, occurs_earlier = np.zeros((2, len(self.words.codes)), bool)
        if len(replies):
            candidate_mask = np.unpackbits(_concat_replies(replies, "candidates"))
            starts, is_first, _ = self._sorted_windows(level, candidate_mask)
            flags = _concat_replies(replies, "marks")[np.cumsum(is_first) - 1]
            occurs_earlier[starts] = ~is_first | (flags == _LATER)
            is_repeated[starts] = ~is_first | ~np.roll(is_first, -1) | (flags != _ALONE)
        return is_repeated, occurs_earlier

    def without(self, start_mask: np.ndarray, length: int) -> pa.Table:
        """Return the documents after removing the windows that start where ``start_mask`` is true."""
        cumulative_starts = sizes_to_offsets(start_mask)
        keep_mask = (
            cumulative_starts[1:]
            == cumulative_starts[np.maximum(np.arange(len(start_mask)) + 1 - length, 0)]
        )
        retained_counts = np.diff(sizes_to_offsets(keep_mask)[self.words.bounds])
        words = to_list_array(
            self.words.distinct.take(self.words.codes[keep_mask]), retained_counts
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_words": self.words.counts,
                "n_removed": self.words.counts - retained_counts,
                "text": pc.binary_join(words, " "),
            }
        )

    def _sorted_windows(
        self, level: Level, candidate_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Sort candidates by hash, then position; return starts, a first-occurrence mask and hashes."""
        starts = np.flatnonzero(candidate_mask)
        lanes = self._word_hashes if level.deciding else self._word_hashes[:1]
        hashes = [
            _hash_windows(lane[self.words.codes], level.length)[starts]
            for lane in lanes
        ]
        order = _argsort_columns(hashes)
        return (
            starts[order],
            mark_run_starts(hashes, order),
            [lane[order] for lane in hashes],
        )


def _argsort_columns(columns: list[np.ndarray]) -> np.ndarray:
    """Return sort indices. Only deciding levels have multiple columns and need a stable sort."""
    return np.argsort(columns[0]) if len(columns) == 1 else np.lexsort(columns[::-1])


def _hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute all window hashes from word hashes by combining possibly overlapping halves."""
    current_length = 1
    while current_length < length:
        step = min(current_length, length - current_length)
        # The multipliers come from the SplitMix64 generator.
        hashes = hashes[:-step] * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        hashes ^= hashes >> 31
        hashes *= np.uint64(0x94D049BB133111EB)
        hashes ^= hashes >> 29
        current_length += step
    return hashes
