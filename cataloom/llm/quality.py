"""Score document quality with a factorisation machine.

Each document is a sparse vector ``x`` of hashed words, text statistics and metadata. Each feature
has a weight ``w`` and a latent factor vector ``v``, and pairs of features interact through the dot
product of their factors. The sum over all pairs is computed in linear time using the identity

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2

The model is fitted on a bounded sample of the labelled documents. Scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, floor, lit, log2, pmod, signum
from pyspark.sql.types import NumericType
from xxhash import xxh32_intdigest

from cataloom.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    sigmoid,
    rebatch_by_text_size,
    split_words,
    iter_text_slices,
)
from cataloom.llm.corpus import text_or_empty, get_unused_column_name
from cataloom.llm.examples import MAX_EXAMPLE_BYTES, sample_labelled_docs
from cataloom.plans.staging import staging_scope

# Maximum number of labelled documents used for training.
MAX_EXAMPLES = 10_000
QUALITY_THRESHOLD = 0.3

_NUM_WORD_FEATURES = 1 << 16
_NUM_METADATA_FEATURES = 1 << 10

# Word shapes whose relative frequencies are features: all caps, contains symbols, has no letters,
# contains digits, ends a sentence, capitalised, and very long.
_WORD_SHAPE_PATTERNS = (
    r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$",
    r"""[^\p{L}\p{N}.,;:'"()-]""",
    r"^\P{L}*$",
    r"\p{N}",
    r"[\p{L}\p{N}][.?!]$",
    r"^\p{Lu}\p{Ll}",
    r"^.{25}",
)
# The other six statistics are word count, word length, line breaks and three repetition measures.
# Each statistic lies in [0, 1] and is encoded both as a numeric feature and as a one-hot bin.
_NUM_STATISTICS = len(_WORD_SHAPE_PATTERNS) + 6
_NUM_BINS = 16
_NUM_FEATURES = (
    _NUM_WORD_FEATURES + _NUM_METADATA_FEATURES + _NUM_STATISTICS * (1 + _NUM_BINS)
)

_EXAMPLES_SCHEMA = "doc_id long, label double, features array<int>, values array<float>"

# Training runs full epochs until both the minimum epoch count and step count are reached.
_MIN_EPOCHS = 4
_MIN_STEPS = 600
_BATCH_SIZE = 64
_LEARNING_RATE = 0.15
_WEIGHT_DECAY = 1e-4
# Damps the first updates for a rare word, which would otherwise overfit its few documents.
_INITIAL_SQUARED_GRADIENT = 1e-3


class SparseRows(NamedTuple):
    """Sparse feature vectors stored contiguously, with ``sizes[i]`` entries in row ``i``."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row along the last axis. Assumes that no row is empty."""
        return np.add.reduceat(entry_values, sizes_to_offsets(self.sizes)[:-1], axis=-1)

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        entries = concat_ranges(
            sizes_to_offsets(self.sizes)[row_indices], self.sizes[row_indices]
        )
        return SparseRows(
            self.features[entries], self.values[entries], self.sizes[row_indices]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine. ``parameters`` holds weights in row 0, then the factors."""

    parameters: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of high quality, scoring each row independently, even if empty."""
        broadcast_params = docs.sparkSession.sparkContext.broadcast(self.parameters)

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for chunk in iter_text_slices(texts):
                rows = _extract_features(texts[chunk], metadata[chunk])
                scores[chunk] = sigmoid(
                    logits(broadcast_params.value, rows)[0].astype(np.float64)
                )
            return pa.array(scores)

        # Marked nondeterministic only to stop the optimizer re-evaluating the UDF for a filter.
        score_udf = predict_quality.asNondeterministic()
        return docs.withColumn(
            output_col, score_udf(text_or_empty(), _metadata(docs, self.metadata))
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        score_col = get_unused_column_name(docs, "score")
        return (
            self.score(docs, score_col)
            .where(col(score_col) >= threshold)
            .drop(score_col)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata_cols: Sequence[str] = (),
    rank: int = 4,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that predicts the binary ``quality`` label (0 or 1).

    Trains on the entire sample from :func:`~cataloom.llm.examples.sample_labelled_docs`.
    ``metadata_cols`` lists additional columns of ``docs`` to use as features. Numeric values are
    bucketed by order of magnitude, other values are categorical, and null is its own category.
    If there are no training examples, every document scores 0.5.
    """
    sample_options = {
        "max_examples": max_examples,
        "max_bytes": max_bytes,
        "seed": seed,
    }
    with staging_scope(docs.sparkSession):
        sample = sample_labelled_docs(
            docs, labels, "quality", _metadata(docs, metadata_cols), **sample_options
        )
        examples = (
            sample.mapInArrow(_featurize_batches, _EXAMPLES_SCHEMA)
            .toArrow()
            .sort_by("doc_id")
        )
    if not len(examples):
        return QualityModel(
            np.zeros((1 + rank, _NUM_FEATURES), np.float32), tuple(metadata_cols)
        )
    rows = SparseRows(
        pc.list_flatten(examples["features"]).to_numpy(),
        pc.list_flatten(examples["values"]).to_numpy(),
        pc.list_value_length(examples["features"]).to_numpy(),
    )
    return QualityModel(
        _fit(rows, examples["label"].to_numpy(), rank, seed), tuple(metadata_cols)
    )


def logits(parameters: np.ndarray, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log odds and its sum of ``v_i x_i``, which is reused for the gradient.

    Every row has one active bin per statistic, so the bin weights also act as the intercept.
    """
    scaled = parameters.take(rows.features, axis=1) * rows.values
    sums = rows.sums(scaled)
    interactions = (np.square(sums[1:]) - rows.sums(np.square(scaled[1:]))).sum(
        axis=0
    ) / 2
    return sums[0] + interactions, sums[1:]


def iter_shuffled_batches(
    num_examples: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield shuffled row indices for each mini-batch, covering every example once per epoch."""
    steps_per_epoch = math.ceil(num_examples / _BATCH_SIZE)
    for _ in range(max(_MIN_EPOCHS, math.ceil(_MIN_STEPS / steps_per_epoch))):
        yield from np.array_split(rng.permutation(num_examples), steps_per_epoch)


def _fit(rows: SparseRows, labels: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Minimise the logistic loss with AdaGrad."""
    rng = np.random.default_rng(seed)
    parameters = rng.normal(0, 0.01, (1 + rank, _NUM_FEATURES)).astype(np.float32)
    squared_gradient_sum = np.full_like(parameters, _INITIAL_SQUARED_GRADIENT)
    for indices in iter_shuffled_batches(len(labels), rng):
        batch = rows.take(indices)
        log_odds, factor_sums = logits(parameters, batch)
        errors = np.repeat(
            (sigmoid(log_odds) - labels[indices]) / len(indices), batch.sizes
        )
        scaled_factors = parameters[1:].take(batch.features, axis=1) * batch.values
        other_factor_sums = np.repeat(factor_sums, batch.sizes, axis=1) - scaled_factors
        gradient = _WEIGHT_DECAY * parameters
        for row, coefficient in zip(gradient, [1, *other_factor_sums]):
            row += np.bincount(
                batch.features, errors * batch.values * coefficient, _NUM_FEATURES
            )
        squared_gradient_sum += np.square(gradient)
        parameters -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return parameters


def _metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash the values of the given columns into an array of feature indices."""
    features = []
    for name in columns:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            numeric_value = value.cast("double")
            value = signum(numeric_value) * floor(log2(1 + F.abs(numeric_value)))
        bucket = pmod(F.hash(lit(name), value), lit(_NUM_METADATA_FEATURES))
        features.append(bucket + _NUM_WORD_FEATURES)
    return array(*features).cast("array<int>").alias("metadata")


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        rows = _extract_features(batch["text"], batch["metadata"])
        yield (
            batch.select(["doc_id", "label"])
            .append_column("features", to_list_array(rows.features, rows.sizes))
            .append_column("values", to_list_array(rows.values, rows.sizes))
        )


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build a sparse feature vector for each document, with the word features L2-normalised."""
    words = split_words(texts)
    vocabulary = as_bytes(pc.ascii_lower(words.distinct))
    word_hashes = (
        np.fromiter(map(xxh32_intdigest, vocabulary), np.int64) % _NUM_WORD_FEATURES
    )[words.codes]
    doc_term_keys, term_counts = np.unique(
        words.owners * _NUM_WORD_FEATURES + word_hashes, return_counts=True
    )
    doc_indices, word_features = np.divmod(doc_term_keys, _NUM_WORD_FEATURES)
    term_freqs = term_counts / words.counts[doc_indices]

    statistics = _compute_text_statistics(
        texts, words, word_hashes, doc_indices, term_freqs
    )
    stat_features = (
        _NUM_WORD_FEATURES
        + _NUM_METADATA_FEATURES
        + np.arange(_NUM_STATISTICS) * (1 + _NUM_BINS)
    )
    bins = (
        stat_features
        + 1
        + np.minimum(statistics * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    )
    metadata_features = metadata.flatten().to_numpy().reshape(len(texts), -1)
    features = np.hstack(
        [np.broadcast_to(stat_features, bins.shape), bins, metadata_features]
    )
    values = np.hstack(
        [statistics, np.ones(bins.shape), np.ones(metadata_features.shape)]
    )

    distinct_counts = np.bincount(doc_indices, minlength=len(texts))
    row_starts = np.repeat(sizes_to_offsets(distinct_counts)[:-1], features.shape[1])
    return SparseRows(
        np.insert(word_features.astype(np.int32), row_starts, features.ravel()),
        np.insert(np.sqrt(term_freqs, dtype=np.float32), row_starts, values.ravel()),
        distinct_counts + features.shape[1],
    )


def _compute_text_statistics(
    texts: pa.Array,
    words: TokenizedTexts,
    word_hashes: np.ndarray,
    doc_indices: np.ndarray,
    term_freqs: np.ndarray,
) -> np.ndarray:
    """Return one row of statistics per text.

    ``doc_indices`` and ``term_freqs`` give the document and relative frequency of each distinct
    (document, word) pair.
    """
    word_counts = np.maximum(words.counts, 1)
    word_docs = words.owners

    def rate_per_word(item_docs: np.ndarray) -> np.ndarray:
        return np.bincount(item_docs, minlength=len(texts)) / word_counts

    shape_masks = [
        pc.match_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False)
        for pattern in _WORD_SHAPE_PATTERNS
    ]
    bigrams = (
        word_docs[1:] * _NUM_WORD_FEATURES + word_hashes[1:]
    ) * _NUM_WORD_FEATURES + word_hashes[:-1]
    bigrams = np.sort(bigrams[word_docs[1:] == word_docs[:-1]])
    columns = [
        *(rate_per_word(word_docs[mask[words.codes]]) for mask in shape_masks),
        np.log2(1 + words.counts) / 16,
        pc.binary_length(texts).to_numpy() / word_counts / 24,
        pc.count_substring(texts, "\n").to_numpy() / word_counts,
        rate_per_word(doc_indices),
        rate_per_word(
            bigrams[1:][bigrams[1:] == bigrams[:-1]] // _NUM_WORD_FEATURES**2
        ),
        np.sqrt(np.bincount(doc_indices, np.square(term_freqs), len(texts))),
    ]
    return np.clip(np.column_stack(columns), 0, 1)
