"""Finds maximal repeats in one partition of a sparse enhanced suffix array.

Spark sorts text segments by anchor and by the ``suffix`` starting there. Repeats also extend into
the bytes ``before`` the anchor, so these left contexts are reversed and ranked once; all later
comparisons are on integers. A stack scan finds the longest common prefix (LCP) intervals of the
suffixes. Within each interval, a second scan in left-rank order finds the left-maximal matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from cataloom.llm.arrays import (
    iter_bounded_slices,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
)
from cataloom.llm.prefix_intervals import iter_lcp_intervals

RANGES_SCHEMA = "segment binary, offset int, length int"

# LCP intervals are nested, so their total member count far exceeds the number of suffixes.
_MEMBERS_PER_BATCH = 1 << 18


class AnchoredSuffixes:
    """Suffix array over sorted ``anchor, segment, copies, before, suffix`` rows.

    The input must contain all rows for each of its anchors. Rows are deduplicated by ``segment``;
    the occurrence count comes only from ``copies``.
    """

    def __init__(self, batch: pa.RecordBatch, min_length: int):
        segment_codes = batch["segment"].dictionary_encode().indices.to_numpy()
        batch = batch.take(np.unique(segment_codes, return_index=True)[1])
        self._segments = batch["segment"]
        self._min_length = min_length
        self._twice = batch["copies"].to_numpy() > 1
        is_group_end = np.append(np.diff(batch["anchor"].to_numpy()) != 0, True)

        self._suffixes, self._after = _matrix(batch["suffix"])
        self._common_right = _compute_lcp_array(
            self._suffixes, self._after, is_group_end
        )

        reversed_before = pc.binary_reverse(batch["before"])
        contexts = pa.record_batch(
            {"anchor": batch["anchor"], "backwards": reversed_before}
        )
        left_order = pc.sort_indices(
            contexts, [("anchor", "ascending"), ("backwards", "ascending")]
        )
        self._before = pc.binary_length(reversed_before).to_numpy()
        self._left_ranks = np.argsort(left_order.to_numpy())
        self._common_left = _compute_lcp_array(
            *_matrix(reversed_before.take(left_order)), is_group_end
        )

    def covered_parts(self) -> pa.RecordBatch:
        """Return the byte range covered by maximal repeats in each segment.

        Every repeat contains the segment's anchor, so their union is a single range.
        """
        starts = np.int64(self._before)
        ends = np.zeros(len(self._before), np.int64)
        for rows, offsets, lengths in self.occurrences():
            np.minimum.at(starts, rows, offsets)
            np.maximum.at(ends, rows, offsets + lengths)
        rows = np.flatnonzero(ends)
        return self._ranges(rows, starts[rows], (ends - starts)[rows])

    def repeat_starts(self) -> pa.RecordBatch:
        """Return the distinct ``min_length``-byte windows that start a maximal repeat."""
        is_start = np.zeros((len(self._before), self._before.max() + 1), bool)
        for rows, offsets, _ in self.occurrences():
            is_start[rows, offsets] = True
        rows, offsets = np.nonzero(is_start)
        return self._ranges(rows, offsets, np.full(len(rows), self._min_length))

    def occurrences(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all occurrences of maximal repeats as batches of ``(rows, offsets, lengths)``."""
        intervals = _find_lcp_intervals(
            self._common_right, np.where(self._twice, self._after, -1)
        )
        for interval_ids, rows, right_lengths in _iter_interval_members(*intervals):
            candidates = np.flatnonzero(
                self._before[rows] + right_lengths >= self._min_length
            )
            if len(candidates):
                order = candidates[
                    np.lexsort(
                        [self._left_ranks[rows[candidates]], interval_ids[candidates]]
                    )
                ]
                yield from self._extended_left(
                    interval_ids[order], rows[order], right_lengths[order]
                )

    def _extended_left(
        self, interval_ids: np.ndarray, rows: np.ndarray, right_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield maximal repeat occurrences from complete LCP intervals, each sorted by left rank."""
        # The LCP of two contexts is the range minimum of the LCP array between their ranks.
        left_lcp = np.minimum.reduceat(self._common_left, self._left_ranks[rows])
        left_lcp[np.diff(interval_ids, append=-1) != 0] = -1
        anchor_offsets = self._before[rows]
        left_lengths, starts, stops = _find_lcp_intervals(
            left_lcp, np.where(self._twice[rows], anchor_offsets, -1)
        )

        # Matches that share the next byte are not right-maximal; a child interval covers them.
        next_bytes = np.where(
            right_lengths < self._after[rows],
            np.int16(self._suffixes[rows, right_lengths]),
            -1,
        )
        change_counts = sizes_to_offsets(np.diff(next_bytes) != 0)
        is_right_maximal = (change_counts[stops - 1] > change_counts[starts]) | (
            next_bytes[starts] < 0
        )
        is_maximal = is_right_maximal & (
            left_lengths + right_lengths[starts] >= self._min_length
        )
        for _, indices, extensions in _iter_interval_members(
            left_lengths[is_maximal], starts[is_maximal], stops[is_maximal]
        ):
            yield rows[indices], anchor_offsets[
                indices
            ] - extensions, extensions + right_lengths[indices]

    def _ranges(
        self, rows: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> pa.RecordBatch:
        columns = [self._segments.take(rows), np.int32(offsets), np.int32(lengths)]
        return pa.record_batch(columns, ["segment", "offset", "length"])


def rebatch_by_anchor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``anchor`` so that no anchor is split across batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        anchors = combined["anchor"].to_numpy()
        if split_index := int(np.searchsorted(anchors, anchors[-1])):
            yield combined[:split_index]
        pending = [combined[split_index:]]
    yield from pending


def _matrix(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte matrix with one row per string, and the string lengths.

    Rows are wider than the longest string; bytes past a string's end are not necessarily zero.
    """
    lengths = pc.binary_length(strings).to_numpy()
    width = int(lengths.max()) + 1
    (joined,) = pc.binary_join(
        to_list_array(strings, [len(strings)]), pa.scalar(b"", strings.type)
    )
    windows = sliding_window_view(
        np.frombuffer(joined.as_py() + bytes(width), np.uint8), width
    )
    return windows[sizes_to_offsets(lengths)[:-1]], lengths


def _compute_lcp_array(
    matrix: np.ndarray, lengths: np.ndarray, is_group_end: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each string with the next, or -1 for the last string in a group."""
    mismatches = matrix[:-1] != matrix[1:]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[:-1], lengths[1:])] = True
    return np.where(is_group_end, -1, np.append(mismatches.argmax(axis=1), -1))


def _find_lcp_intervals(lcp: np.ndarray, duplicate_lengths: np.ndarray) -> np.ndarray:
    intervals = iter_lcp_intervals(lcp.tolist(), duplicate_lengths.tolist())
    return np.fromiter(intervals, np.dtype((np.int64, 3))).T


def _iter_interval_members(
    lengths: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each member's interval ID, index and LCP length, in batches of complete intervals."""
    sizes = stops - starts
    for chunk in iter_bounded_slices(sizes, _MEMBERS_PER_BATCH):
        interval_ids = np.repeat(np.arange(chunk.start, chunk.stop), sizes[chunk])
        yield interval_ids, concat_ranges(starts[chunk], sizes[chunk]), lengths[
            interval_ids
        ]
