"""Array helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of their text, so tasks take this much text at a time.
SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """The words of some texts: text ``i`` is ``distinct[codes[bounds[i]:bounds[i+1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts at ASCII white space."""
    parts = pc.ascii_split_whitespace(texts)
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    # White space at either end of a text leaves an empty part there.
    empty = np.flatnonzero(codes == coded.dictionary.index("").as_py())
    bounds = parts.offsets.to_numpy().astype(np.int64)
    return TokenizedTexts(
        coded.dictionary,
        np.delete(codes, empty),
        bounds - np.searchsorted(empty, bounds),
    )


def as_bytes(strings: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each string, which need not be valid."""
    return strings.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def iter_bounded_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices whose sizes sum to at most ``budget``; a larger item gets its own."""
    bounds = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + budget, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Slices of non-null texts that hold about ``SLICE_BYTES`` each."""
    return iter_bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with about ``SLICE_BYTES`` in their column ``text``."""
    for batch in batches:
        for part in iter_text_slices(batch["text"]):
            yield batch[part]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive items of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, ..., start + length - 1`` of all the ranges, one after the other."""
    bounds = sizes_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut an array into consecutive byte strings of so many values each."""
    offsets = (sizes_to_offsets(sizes) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def mark_run_starts(columns: Sequence[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Whether each row, in the given order, differs from the one before it."""
    first = np.arange(len(order)) == 0
    for column in columns:
        ordered = column[order]
        first[1:] |= ordered[1:] != ordered[:-1]
    return first


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers with their bits scrambled, one to one."""
    # The multipliers of the SplitMix64 generator.
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sigmoid(odds: np.ndarray) -> np.ndarray:
    """Log odds as probabilities."""
    return np.exp(-np.logaddexp(0, -odds))
