"""A single-layer causal self-attention model with a two-level hierarchical softmax, in NumPy.

Each symbol has separate input and output embeddings. A position attends to itself and earlier
positions using content scores plus a learned relative position bias. The resulting context vector
scales and shifts the position's embedding. This hidden state predicts the next symbol's class and
then the symbol within that class, giving an exact distribution over the vocabulary for the cost of
two small softmaxes.

A window has ``CONTEXT_LENGTH + 1`` symbols, of which the last ``STRIDE`` are targets. Windows
overlap so that each symbol of a text is predicted exactly once, with more than
``CONTEXT_LENGTH - STRIDE`` symbols of context.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cataloom.llm.arrays import iter_bounded_slices, sizes_to_offsets, concat_ranges

CONTEXT_LENGTH = 16
STRIDE = 12
EMBEDDING_DIM = 32
NUM_CLASSES = 48
WINDOWS_PER_BATCH = 1024

# Query position minus key position within a window; negative for future positions.
_RELATIVE_POSITIONS = np.arange(CONTEXT_LENGTH - STRIDE, CONTEXT_LENGTH)[
    :, None
] - np.arange(CONTEXT_LENGTH)
_CAUSAL_MASK = _RELATIVE_POSITIONS >= 0

# Frequency floor used when assigning symbols to classes, so that no class grows too large.
_MIN_FREQUENCY = 4e-8
# Lower bound on shifted logits. Avoids subnormal floats, which are very slow.
_MIN_EXPONENT = -50
# If the max logit is within this distance of zero, exp() stays in range without a shift.
_SAFE_EXPONENT = 30
# Matmuls with up to this many multiply-adds fit in cache and use the small-matrix fast path.
_TERMS_PER_CHUNK = 1_000_000
# Minimum rows per matmul chunk, to amortize the cost of reading a large matrix.
_MIN_ROWS_PER_CHUNK = 640
# Windows per pass through the layer, sized so that intermediate results stay in cache.
_WINDOWS_PER_CHUNK = 162
# Small softmaxes are packed into buffers of about this many elements to amortize call overhead.
_CELLS_PER_CHUNK = 1 << 16

# Decay applied to a row's squared-gradient accumulator each time the row is updated.
_RMSPROP_DECAY = 0.99
# Learning rate multiplier for the shared projection matrices, relative to the embeddings.
_SHARED_RATE = 0.1


class WindowBatch(NamedTuple):
    """A batch of windows: ``symbols``, a non-padding target mask (``real``) and text indices."""

    symbols: np.ndarray
    real: np.ndarray
    texts: np.ndarray


class Weights(NamedTuple):
    """Views of the parameter table. The last column of ``outputs`` and ``classes`` is a bias."""

    inputs: np.ndarray
    outputs: np.ndarray
    classes: np.ndarray
    distance: np.ndarray
    query: np.ndarray
    scale: np.ndarray
    shift: np.ndarray


class _Activations(NamedTuple):
    codes: np.ndarray
    inputs: np.ndarray
    latest: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    gathered: np.ndarray
    scales: np.ndarray


class _ClassBlock(NamedTuple):
    """Unnormalized softmax over one class's table ``rows`` for the predictions at ``places``."""

    rows: slice
    places: slice
    hidden: np.ndarray
    masses: np.ndarray
    sums: np.ndarray


class _SoftmaxBatch(NamedTuple):
    """Consecutive ``blocks`` packed into flat arrays; ``chosen`` indexes the targets in ``masses``."""

    blocks: list[_ClassBlock]
    places: slice
    masses: np.ndarray
    sums: np.ndarray
    chosen: np.ndarray


def iter_window_batches(
    symbols: np.ndarray,
    offsets: np.ndarray,
    padding: int,
    rng: np.random.Generator | None = None,
    batch_size: int = WINDOWS_PER_BATCH,
) -> Iterator[WindowBatch]:
    """Yield batches of sliding windows over the texts ``symbols[offsets[i]:offsets[i + 1]]``.

    Windows are shuffled if ``rng`` is given. Each text is surrounded by ``padding``, so a window
    never includes symbols from another text.
    """
    lengths = np.diff(offsets)
    window_counts = -(-lengths // STRIDE)
    text_ids = np.repeat(np.arange(len(window_counts)), window_counts)
    target_offsets = STRIDE * concat_ranges(np.zeros_like(window_counts), window_counts)
    padded = np.insert(symbols, np.repeat(offsets, CONTEXT_LENGTH), padding)
    windows = sliding_window_view(padded, CONTEXT_LENGTH + 1)
    starts = offsets[text_ids] + CONTEXT_LENGTH * text_ids + target_offsets + STRIDE - 1
    remaining = lengths[text_ids] - target_offsets

    order = rng.permutation(len(text_ids)) if rng else np.arange(len(text_ids))
    for start in range(0, len(order), batch_size):
        indices = order[start : start + batch_size]
        target_mask = np.arange(STRIDE) < remaining[indices, None]
        yield WindowBatch(windows[starts[indices]], target_mask, text_ids[indices])


class AttentionNetwork:
    """A language model over symbol IDs assigned in descending order of frequency.

    All weights are stored as rows of a single ``table``, which allows sparse updates and averaging
    during training. Class ``c`` contains the symbols in ``[class_bounds[c], class_bounds[c + 1])``.
    """

    def __init__(self, table: np.ndarray, class_bounds: np.ndarray):
        self.table = table
        self.class_bounds = class_bounds
        self._class_of = np.repeat(
            np.arange(NUM_CLASSES, dtype=np.uint8), np.diff(class_bounds)
        )

    @classmethod
    def initial(cls, counts: np.ndarray, seed: int) -> AttentionNetwork:
        """Create a randomly initialized network that approximates the unigram distribution.

        ``counts`` must be positive and sorted in descending order. Classes are balanced by the sum
        of square-root frequencies, which minimizes the expected size of the within-class softmax.
        """
        freqs = counts / counts.sum()
        sqrt_freqs = np.sqrt(np.maximum(freqs, _MIN_FREQUENCY))
        class_ids = np.unique_inverse(
            (np.cumsum(sqrt_freqs) - sqrt_freqs) * NUM_CLASSES // sqrt_freqs.sum()
        )[1]
        num_rows = 2 * len(counts) + NUM_CLASSES + 1 + 3 * EMBEDDING_DIM
        table = (
            np.random.default_rng(seed).standard_normal(
                (num_rows, EMBEDDING_DIM), np.float32
            )
            / 10
        )
        network = cls(table, np.searchsorted(class_ids, np.arange(NUM_CLASSES + 1)))

        weights = network.weights
        class_freqs = np.bincount(class_ids, freqs)
        weights.outputs[:, -1] = np.log(freqs / class_freqs[class_ids])
        weights.classes[:, -1] = np.log(class_freqs)
        weights.distance[:] = -0.5 * np.abs(np.arange(CONTEXT_LENGTH) - 1)
        return network

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest integer dtype that can hold every symbol ID."""
        return np.min_scalar_type(self.class_bounds[-1])

    @property
    def weights(self) -> Weights:
        """Named views of the parameter table."""
        vocab_size = self.class_bounds[-1]
        projections = self.table[-3 * EMBEDDING_DIM :].reshape(
            3, EMBEDDING_DIM, EMBEDDING_DIM
        )
        class_weights = self.table[2 * vocab_size :][: self._class_of[-1] + 1]
        position_bias = self.table[-3 * EMBEDDING_DIM - 1, :CONTEXT_LENGTH]
        return Weights(
            self.table[:vocab_size],
            self.table[vocab_size : 2 * vocab_size],
            class_weights,
            position_bias,
            *projections,
        )

    def log_probabilities(self, batch: WindowBatch) -> np.ndarray:
        """Return the natural log probability of each target in the batch, or 0 for padding."""
        layer = _AttentionLayer(self.weights, batch.symbols)
        targets = batch.symbols[:, -STRIDE:].ravel()
        class_ids = self._class_of.take(targets)
        log_probs = np.empty(len(targets), self.table.dtype)
        for chunk in layer.parts:
            layer.forward(chunk)
            exp_logits, sums = layer.class_masses(chunk)
            log_probs[chunk] = np.log(
                exp_logits.take(_to_flat_indices(exp_logits, class_ids[chunk])) / sums
            )

        order = _sort_positions_by_class(class_ids, batch.real)
        for _, positions, exp_logits, sums, target_indices in self._within_classes(
            layer.hidden, targets, order
        ):
            log_probs[order[positions]] += np.log(
                exp_logits.take(target_indices) / sums
            )
        return np.where(batch.real, log_probs.reshape(-1, STRIDE), 0)

    def gradient(self, batch: WindowBatch) -> tuple[np.ndarray, np.ndarray]:
        """The distinct rows that a batch touches, and its summed loss's gradient in each.

        The rows of the matrices that all positions share come last.
        """
        layer = _AttentionLayer(self.weights, batch.symbols)
        targets = batch.symbols[:, -STRIDE:].ravel()
        class_ids = self._class_of.take(targets)
        target_mask = batch.real.ravel()
        activations = [layer.forward(chunk) for chunk in layer.parts]

        order = _sort_positions_by_class(class_ids, target_mask)
        grads_by_rows = defaultdict(list)
        # The extra last row supplies a zero gradient for padding positions.
        grad_hidden_sorted = np.empty((len(order) + 1, EMBEDDING_DIM), self.table.dtype)
        grad_hidden_sorted[-1] = 0
        for blocks, _, exp_logits, sums, target_indices in self._within_classes(
            layer.hidden, targets, order
        ):
            exp_logits[target_indices] -= sums
            for block in blocks:
                grad_logits = np.divide(block.masses, block.sums, out=block.masses)
                np.matmul(
                    grad_logits.T,
                    self.table[block.rows],
                    out=grad_hidden_sorted[block.places],
                )
                grads_by_rows[block.rows].append(grad_logits @ block.hidden)
        inverse_order = np.full(len(targets), len(order))
        inverse_order[order] = np.arange(len(order))

        class_weights = layer.weights.classes
        class_offset = 2 * len(self._class_of)
        grad_embeddings = np.zeros_like(layer.vectors)
        for chunk, cache in zip(layer.parts, activations):
            grad_logits, sums = layer.class_masses(chunk)
            grad_logits /= sums[:, None]
            grad_logits.ravel()[_to_flat_indices(grad_logits, class_ids[chunk])] -= 1
            grad_logits[~target_mask[chunk]] = 0
            grads_by_rows[class_offset : class_offset + len(class_weights)].append(
                _sum_outer_products(grad_logits, layer.hidden[chunk])
            )
            grad_hidden = _chunked_matmul(grad_logits, class_weights)
            grad_hidden += grad_hidden_sorted.take(inverse_order[chunk], axis=0)
            grad_shared = layer.backward(cache, grad_hidden, grad_embeddings)
            grads_by_rows[len(self.table) - len(grad_shared) : len(self.table)].append(
                grad_shared
            )
        row_indices = [np.arange(rows.start, rows.stop) for rows in grads_by_rows]
        row_grads = [reduce(np.add, grads) for grads in grads_by_rows.values()]
        return np.concatenate([layer.symbols, *row_indices]), np.concatenate(
            [grad_embeddings, *row_grads]
        )

    def _within_classes(
        self, hidden: np.ndarray, targets: np.ndarray, order: np.ndarray
    ) -> Iterator[_SoftmaxBatch]:
        """Yield batches of within-class softmax terms. ``order`` must sort the targets by class."""
        vocab_size = len(self._class_of)
        class_bounds = self.class_bounds.tolist()
        targets = targets.take(order)
        target_offsets = sizes_to_offsets(
            np.bincount(self._class_of.take(targets))
        ).tolist()
        block_specs = [
            (vocab_size + low, high - low, chunk.start, chunk.stop - chunk.start)
            for (low, high), (start, stop) in zip(
                pairwise(class_bounds), pairwise(target_offsets)
            )
            for chunk in _iter_chunks(
                start, stop, _rows_per_chunk((high - low) * EMBEDDING_DIM)
            )
        ]
        row_starts, heights, col_starts, widths = (
            np.array(block_specs, np.intp).reshape(-1, 4).T
        )
        sums = np.empty(len(targets), hidden.dtype)
        for group in iter_bounded_slices(heights * widths, _CELLS_PER_CHUNK):
            block_offsets = sizes_to_offsets(heights[group] * widths[group])
            buffer, blocks = np.empty(block_offsets[-1], hidden.dtype), []
            for (row_start, height, col_start, width), offset in zip(
                block_specs[group], block_offsets.tolist()
            ):
                rows = slice(row_start, row_start + height)
                positions = slice(col_start, col_start + width)
                block_hidden = hidden.take(order[positions], axis=0)
                logits = buffer[offset : offset + height * width].reshape(height, width)
                # The fast path needs both operands in the same memory order, so copy the smaller one.
                as_contiguous = (
                    np.asfortranarray if height < width else np.ascontiguousarray
                )
                np.matmul(
                    as_contiguous(self.table[rows]),
                    as_contiguous(block_hidden.T),
                    out=logits,
                )
                blocks.append(
                    _ClassBlock(rows, positions, block_hidden, logits, sums[positions])
                )
            extrema = (
                ufunc.reduceat(buffer, block_offsets[:-1])
                for ufunc in (np.minimum, np.maximum)
            )
            for block in compress(blocks, _needs_logit_shift(*extrema)):
                _shift_logits(block.masses)
            np.exp(buffer, out=buffer)
            for block in blocks:
                np.add.reduce(block.masses, out=block.sums)

            positions = slice(blocks[0].places.start, blocks[-1].places.stop)
            block_widths = widths[group]
            # Rebase each block's offset so its rows can be indexed by global symbol ID.
            base_offsets = (
                block_offsets[:-1] - (row_starts[group] - vocab_size) * block_widths
            )
            target_indices = concat_ranges(base_offsets, block_widths) + targets[
                positions
            ] * block_widths.repeat(block_widths)
            yield _SoftmaxBatch(
                blocks, positions, buffer, sums[positions], target_indices
            )


class Optimiser:
    """Sparse RMSProp-style optimizer with one squared-gradient accumulator per row."""

    def __init__(self, network: AttentionNetwork, squared_grads: np.ndarray):
        self.network = network
        self.squares = squared_grads

    def learn(self, batch: WindowBatch, rate: float) -> None:
        """Run one optimization step, updating the network in place."""
        rows, gradient = self.network.gradient(batch)
        squared_grads = _RMSPROP_DECAY * self.squares[rows] + np.einsum(
            "ij,ij->i", gradient, gradient
        )
        self.squares[rows] = squared_grads
        # An epsilon of 1 prevents rows with near-zero gradients from taking a full-size step.
        gradient *= (np.float32(rate) / np.sqrt(squared_grads + 1))[:, None]
        gradient[-3 * EMBEDDING_DIM :] *= _SHARED_RATE
        self.network.table[rows] -= gradient


class _AttentionLayer:
    """The attention layer for one batch, evaluated in the chunks listed in ``parts``.

    With a single head, the key projection is absorbed into the query projection, and the value
    projection into the scale and shift projections. A query depends only on its symbol, so it is
    computed once per unique symbol.
    """

    def __init__(self, weights: Weights, symbols: np.ndarray):
        self.weights = weights
        self.symbols, self._codes = _unique_with_inverse(symbols[:, :-1])
        self.vectors = weights.inputs.take(self.symbols, axis=0)
        self.hidden = np.empty(
            (len(symbols) * STRIDE, EMBEDDING_DIM), self.vectors.dtype
        )
        self.parts = list(
            _iter_chunks(0, len(self.hidden), _WINDOWS_PER_CHUNK * STRIDE)
        )
        self._queries = _chunked_matmul(self.vectors, weights.query)
        self._class_columns = weights.classes.T.copy()
        self._transposed = [
            matrix.T.copy() for matrix in (weights.query, weights.scale, weights.shift)
        ]
        # Tile across the windows of a chunk, since broadcasting along a short axis is slow.
        biases = np.where(
            _CAUSAL_MASK, weights.distance[_RELATIVE_POSITIONS], -np.inf
        ).T
        self._biases = np.tile(biases, _WINDOWS_PER_CHUNK)
        self._visible = np.tile(_CAUSAL_MASK.T.astype(biases.dtype), _WINDOWS_PER_CHUNK)

    @cached_property
    def _pair_cells(self) -> np.ndarray:
        return np.arange(self.vectors.size // 2).reshape(-1, EMBEDDING_DIM // 2)

    def forward(self, chunk: slice) -> _Activations:
        """Compute ``hidden[chunk]`` and return the activations needed by :meth:`backward`."""
        codes = self._codes[chunk.start // STRIDE : chunk.stop // STRIDE]
        inputs = self.vectors.take(codes, axis=0)
        query_codes = codes[:, -STRIDE:].ravel()
        query_inputs = self.vectors.take(query_codes, axis=0)
        queries = self._queries.take(query_codes, axis=0).reshape(
            -1, STRIDE, EMBEDDING_DIM
        )
        attention = _dot_products(inputs, queries)
        scores = attention.reshape(CONTEXT_LENGTH, -1)
        scores += self._biases[:, : len(query_inputs)]
        _shift_logits(scores)
        np.exp(scores, out=scores)
        scores *= self._visible[:, : len(query_inputs)]
        scores *= 1 / scores.sum(axis=0)
        context = (attention.transpose(1, 2, 0) @ inputs).reshape(-1, EMBEDDING_DIM)
        scales = _chunked_matmul(context, self.weights.scale)
        scales += 1
        hidden = np.multiply(query_inputs, scales, out=self.hidden[chunk])
        hidden += _chunked_matmul(context, self.weights.shift)
        hidden[:, -1] = 1
        return _Activations(
            codes, inputs, query_inputs, queries, attention, context, scales
        )

    def class_masses(self, chunk: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each prediction's unnormalized class probabilities and their sum."""
        scores = _chunked_matmul(self.hidden[chunk], self._class_columns)
        if _needs_logit_shift(scores.min(), scores.max()):
            _shift_logits(scores.T)
        np.exp(scores, out=scores)
        return scores, scores @ np.ones(scores.shape[1], scores.dtype)

    def backward(
        self, cache: _Activations, grad_hidden: np.ndarray, grad_embeddings: np.ndarray
    ) -> np.ndarray:
        """Accumulate into ``grad_embeddings`` and return the position bias and projection gradients."""
        w_query_t, w_scale_t, w_shift_t = self._transposed
        grad_hidden[:, -1] = 0
        grad_scales = grad_hidden * cache.latest
        grad_context = _chunked_matmul(grad_hidden, w_shift_t)
        grad_context += _chunked_matmul(grad_scales, w_scale_t)
        grad_w_scale = _sum_outer_products(cache.gathered, grad_scales)
        grad_w_shift = _sum_outer_products(cache.gathered, grad_hidden)
        grad_context = grad_context.reshape(-1, STRIDE, EMBEDDING_DIM)
        grad_scores = _dot_products(cache.inputs, grad_context)
        grad_scores -= (grad_scores * cache.attention).sum(axis=0)
        grad_scores *= cache.attention
        grad_pair_bias = np.ones(len(cache.inputs), grad_scores.dtype) @ grad_scores
        grad_position_bias = np.bincount(
            _RELATIVE_POSITIONS[_CAUSAL_MASK],
            grad_pair_bias.T[_CAUSAL_MASK],
            EMBEDDING_DIM,
        )

        grad_queries = (grad_scores.transpose(1, 2, 0) @ cache.inputs).reshape(
            -1, EMBEDDING_DIM
        )
        grad_w_query = _sum_outer_products(cache.latest, grad_queries)
        grad_query_inputs = _chunked_matmul(grad_queries, w_query_t)
        grad_query_inputs += np.multiply(grad_hidden, cache.scales, out=grad_queries)
        grad_inputs = cache.attention.transpose(1, 0, 2) @ grad_context
        grad_inputs += grad_scores.transpose(1, 0, 2) @ cache.queries
        grad_inputs[:, -STRIDE:] += grad_query_inputs.reshape(-1, STRIDE, EMBEDDING_DIM)
        # View as complex numbers to scatter-add two columns at a time.
        complex_dtype = np.result_type(grad_inputs, 1j)
        indices = self._pair_cells.take(cache.codes, axis=0)
        np.add.at(
            grad_embeddings.view(complex_dtype).ravel(),
            indices.ravel(),
            grad_inputs.view(complex_dtype).ravel(),
        )
        return np.concatenate(
            [[grad_position_bias], grad_w_query, grad_w_scale, grad_w_shift],
            dtype=grad_w_query.dtype,
        )


def _dot_products(inputs: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return dot products indexed by (input position, window, vector).

    Input position comes first because reductions over the leading axis are fastest.
    """
    products = np.empty((CONTEXT_LENGTH, len(inputs), STRIDE), inputs.dtype)
    np.matmul(inputs, vectors.mT, out=products.transpose(1, 0, 2))
    return products


def _needs_logit_shift(min_logit: np.ndarray, max_logit: np.ndarray) -> np.ndarray:
    """Return whether logits in this range need :func:`_shift_logits` before the softmax."""
    return (abs(max_logit) > _SAFE_EXPONENT) | (min_logit - max_logit < _MIN_EXPONENT)


def _shift_logits(logits: np.ndarray) -> None:
    """Subtract each column's maximum and clip at ``_MIN_EXPONENT``, in place."""
    logits -= logits.max(axis=0)
    logits.clip(_MIN_EXPONENT, 0, out=logits)


def _sort_positions_by_class(
    class_ids: np.ndarray, target_mask: np.ndarray
) -> np.ndarray:
    """Return the positions of non-padding targets, sorted by class."""
    positions = np.flatnonzero(target_mask)
    return positions.take(np.argsort(class_ids.take(positions), kind="stable"))


def _to_flat_indices(matrix: np.ndarray, col_indices: np.ndarray) -> np.ndarray:
    """Convert one column index per row to row-major flat indices into ``matrix``."""
    return np.arange(0, matrix.size, matrix.shape[1]) + col_indices


def _rows_per_chunk(terms_per_row: int) -> int:
    return max(_TERMS_PER_CHUNK // terms_per_row, _MIN_ROWS_PER_CHUNK)


def _iter_chunks(start: int, stop: int, chunk_size: int) -> Iterator[slice]:
    for chunk_start in range(start, stop, chunk_size):
        yield slice(chunk_start, min(chunk_start + chunk_size, stop))


def _chunked_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    if len(rows) * matrix.size <= _TERMS_PER_CHUNK:
        return rows @ matrix
    product = np.empty((len(rows), matrix.shape[1]), rows.dtype)
    for chunk in _iter_chunks(0, len(rows), _rows_per_chunk(matrix.size)):
        np.matmul(rows[chunk], matrix, out=product[chunk])
    return product


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return ``left.T @ right``, the sum of the row-wise outer products."""
    if left.size * right.shape[1] <= _TERMS_PER_CHUNK:
        return left.T @ right
    chunks = _iter_chunks(0, len(left), _rows_per_chunk(left.shape[1] * right.shape[1]))
    return sum(left[chunk].T @ right[chunk] for chunk in chunks)


def _unique_with_inverse(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique symbols and the inverse indices that reconstruct the input."""
    symbols = symbols.astype(np.intp)
    is_present = np.zeros(symbols.max() + 1, bool)
    is_present[symbols] = True
    unique_symbols = np.flatnonzero(is_present)
    symbol_to_index = np.empty(len(is_present), np.intp)
    symbol_to_index[unique_symbols] = np.arange(len(unique_symbols))
    return unique_symbols, symbol_to_index.take(symbols)
