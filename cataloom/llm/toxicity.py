"""Scores toxicity with multiple-instance learning and identifies the toxic sentences.

Labels are only available at the document level. Each sentence gets a probability from a logistic
model over its hashed words and their stems, and a document is toxic if at least one of its
sentences is:

    P(document) = 1 - product over sentences of (1 - P(sentence))

Training through this noisy-OR lets the model learn which sentences explain the labels. Weights are
non-negative, so benign text cannot offset toxic text, and sparse, so a long benign text does not
accumulate a high score. The model is fitted on a bounded sample of the labelled documents. Scoring
needs no shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh32_intdigest

from cataloom.llm.arrays import (
    SLICE_BYTES,
    as_bytes,
    sizes_to_offsets,
    sigmoid,
    split_words,
    iter_text_slices,
)
from cataloom.llm.corpus import text_or_empty, get_unused_column_name
from cataloom.llm.examples import MAX_EXAMPLE_BYTES, sample_labelled_docs
from cataloom.plans.staging import staging_scope

# Maximum number of labelled documents used to fit a model.
MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

FEATURES = 1 << 21
# Each word is a feature, as are its prefixes of these lengths, which its inflected forms share.
STEM_LENGTHS = (4, 5, 6)

# A sentence ends at a line end, or at terminal punctuation plus any closing quotes or brackets.
_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'\p{Pe}\p{Pf}]*$"""
_PUNCTUATION = "\"'()[]{}<>,.:;!?¡¿«»‘’“”„…。！？、，-–—_/|"
_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_BAG_SCHEMA = """bag long, labels array<double>,
    features array<int>, codes array<int>, sizes array<int>, owners array<int>"""
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
_PREDICTION_TYPE = pa.struct({"score": pa.float64(), "offending": pa.list_(_SPAN_TYPE)})

_TRAINING_STEPS = 100
_LEARNING_RATE = 0.5
# L1 regularisation strength, on the scale of a single document's loss.
_L1_PENALTY = 0.2
# Features with zero weight are pruned from training at this step interval.
_STEPS_PER_PRUNING = 10


class Sentences(NamedTuple):
    """The tokenised sentences of a batch of texts.

    Attributes:
        features: the feature indices of each distinct word.
        codes: for each word in order, its row index in ``features``.
        places: the sentence index of each word.
        owners: the text index of each sentence.
        texts: the number of texts.
    """

    features: np.ndarray
    codes: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Sentences:
        """Split non-null texts into sentences. A text without words has no sentences."""
        lines = pc.split_pattern(texts, "\n")
        words = split_words(lines.flatten())
        ends_sentence = pc.match_substring_regex(words.distinct, _SENTENCE_END_PATTERN)
        is_last = ends_sentence.to_numpy(zero_copy_only=False)[words.codes]
        is_last[words.bounds[words.bounds > 0] - 1] = True
        end_indices = np.flatnonzero(is_last)
        sentence_ids = np.repeat(
            np.arange(len(end_indices), dtype=np.int32),
            np.diff(end_indices, prepend=-1),
        )
        text_ids = (
            np.searchsorted(
                words.bounds[lines.offsets.to_numpy()], end_indices, "right"
            )
            - 1
        )
        return cls(
            _extract_features(words.distinct),
            words.codes,
            sentence_ids,
            text_ids,
            len(texts),
        )

    def pruned(self, weights: np.ndarray) -> Sentences:
        """Return the same sentences with only the words that have a non-zero weight."""
        has_weight = weights.take(self.features).any(axis=1)
        mask = has_weight.take(self.codes)
        codes = (np.cumsum(has_weight) - 1).take(self.codes[mask])
        return self._replace(
            features=self.features[has_weight], codes=codes, places=self.places[mask]
        )

    def logits(self, weights: np.ndarray) -> np.ndarray:
        """Return each sentence's log odds of being toxic. The last weight is the intercept."""
        scores = weights.take(self.features).sum(axis=1, dtype=np.float64)
        return weights[-1] + np.bincount(
            self.places, scores.take(self.codes), len(self.owners)
        )

    def noisy_or(self, logits: np.ndarray) -> np.ndarray:
        """Return, for each text, the probability that at least one of its sentences is toxic."""
        return np.abs(
            np.expm1(-np.bincount(self.owners, np.logaddexp(0, logits), self.texts))
        )

    def add_gradient(
        self, weights: np.ndarray, labels: np.ndarray, gradient: np.ndarray
    ) -> None:
        """Accumulate the gradient of the texts' logistic loss into ``gradient``."""
        logits = self.logits(weights)
        text_grad = 1 - labels / np.maximum(self.noisy_or(logits), np.finfo(float).tiny)
        sentence_grad = sigmoid(logits) * text_grad[self.owners]
        word_grad = np.bincount(
            self.codes, sentence_grad.take(self.places), len(self.features)
        )
        np.add.at(
            gradient,
            self.features.ravel(),
            np.repeat(word_grad, self.features.shape[1]),
        )
        gradient[-1] += sentence_grad.sum()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: one weight for each of the ``FEATURES``, followed by the intercept."""

    weights: np.ndarray

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the columns ``score``, the probability that a row is toxic, and ``offending``.

        ``offending`` lists ``start, end, score`` for sentences that reach ``threshold``, with
        offsets in code points. If only the whole document reaches it, the highest-scoring sentence
        is listed (the first on ties). Rows are scored independently, and a text that is null or
        has no words scores 0.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @arrow_udf(from_arrow_type(_PREDICTION_TYPE))
        def toxicity(texts: pa.Array) -> pa.Array:
            parts = [
                _score_texts(texts[part], weights.value, threshold)
                for part in iter_text_slices(texts)
            ]
            return pa.concat_arrays([pa.array([], _PREDICTION_TYPE), *parts])

        prediction_col = get_unused_column_name(docs, "verdict")
        # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in a filter.
        scored = docs.withColumn(
            prediction_col, toxicity.asNondeterministic()(text_or_empty())
        )
        fields = {
            field.name: col(prediction_col)[field.name] for field in _PREDICTION_TYPE
        }
        return scored.withColumns(fields).drop(prediction_col)

    def offending_sentences(
        self, docs: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id, start, end, score, sentence`` for sentences flagged by :meth:`score`."""
        scored = self.score(docs.select("doc_id", "text"), threshold)
        return scored.select("doc_id", "text", inline("offending")).selectExpr(
            "doc_id",
            "start",
            "end",
            "score",
            "substring(text, start + 1, end - start) AS sentence",
        )

    def keep_harmless(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        packed = docs.select("text", struct("*").alias("document"))
        return (
            self.score(packed, threshold)
            .where(col("score") < threshold)
            .select("document.*")
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Fit ``toxic`` (0 or 1) on a sample from :func:`~cataloom.llm.examples.sample_labelled_docs`.

    Texts without words do not affect training. With no toxic examples all word weights stay zero,
    and the baseline sentence probability decreases with the number of training sentences.
    """
    num_batches = 1 + 2 * max_bytes // SLICE_BYTES
    with staging_scope(docs.sparkSession):
        sample = sample_labelled_docs(
            docs, labels, "toxic", max_examples=max_examples, max_bytes=max_bytes
        )
        batched = sample.withColumn("bag", pmod(xxhash64("doc_id"), lit(num_batches)))
        packed = (
            batched.repartition(num_batches, "bag")
            .groupBy("bag")
            .applyInArrow(_pack_examples, _BAG_SCHEMA)
            .toArrow()
        )
    return ToxicityModel(
        _fit_weights(
            [_unpack_examples(packed, row) for row in np.argsort(packed["bag"])]
        )
    )


def _pack_examples(examples: pa.Table) -> pa.Table:
    """Pack examples into a single row of arrays, independent of their input order."""
    examples = examples.sort_by("doc_id")
    features, codes, sentence_ids, text_ids, _ = Sentences.of(
        examples["text"].combine_chunks()
    )
    columns = {
        "features": features,
        "codes": codes,
        "sizes": np.bincount(sentence_ids),
        "owners": text_ids,
    }
    arrays = {
        name: [values.ravel().astype(np.int32)] for name, values in columns.items()
    }
    labels = [examples["label"].to_numpy()]
    return pa.table({"bag": examples["bag"][:1], "labels": labels, **arrays})


def _unpack_examples(packed: pa.Table, row: int) -> tuple[Sentences, np.ndarray]:
    labels, features, codes, sizes, text_ids = (
        c[row].values.to_numpy() for c in packed.columns[1:]
    )
    sentence_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    features = features.reshape(-1, 1 + len(STEM_LENGTHS))
    return Sentences(features, codes, sentence_ids, text_ids, len(labels)), labels


def _fit_weights(batches: list[tuple[Sentences, np.ndarray]]) -> np.ndarray:
    """Minimise the L1-regularised loss over the labelled texts using projected Adam."""
    weights, gradient, first_moment, second_moment = np.zeros((4, FEATURES + 1))
    num_toxic = 0.5
    num_sentences = 100
    seen = np.arange(FEATURES + 1) == FEATURES
    for batch, labels in batches:
        num_toxic = num_toxic + labels.sum()
        num_sentences = num_sentences + len(batch.owners)
        seen[batch.features] = True
    active, weights[-1] = np.flatnonzero(seen), np.log(num_toxic / num_sentences)
    for step in range(1, _TRAINING_STEPS + 1):
        gradient[active], gradient[-1] = _L1_PENALTY, 0
        for batch, labels in batches:
            batch.add_gradient(weights, labels, gradient)
        first_moment[active] += 0.2 * (gradient[active] - first_moment[active])
        second_moment[active] += 0.1 * (
            np.square(gradient[active]) - second_moment[active]
        )
        # An epsilon of 1 keeps the weights of rare words from updating as fast as common ones.
        scale = np.sqrt(second_moment[active] / (1 - 0.9**step)) + 1
        weights[active] -= (
            _LEARNING_RATE
            * (1 - step / (_TRAINING_STEPS + 1))
            * first_moment[active]
            / scale
        )
        weights[active[:-1]] = weights[active[:-1]].clip(0)
        if step % _STEPS_PER_PRUNING == 0:
            batches = [(batch.pruned(weights), labels) for batch, labels in batches]
            active = active[(weights[active] > 0) | (active == FEATURES)]
    return weights.astype(np.float32)


def _score_texts(
    texts: pa.Array, weights: np.ndarray, threshold: float
) -> pa.StructArray:
    sentences = Sentences.of(texts)
    logits = sentences.pruned(weights).logits(weights)
    text_ids = sentences.owners
    text_scores = sentences.noisy_or(logits)
    sentence_scores = sigmoid(logits)
    sentence_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    word_offsets = sizes_to_offsets(np.bincount(sentences.places))

    offending = [[] for _ in range(len(texts))]
    for text_id in np.unique(text_ids[text_scores[text_ids] >= threshold]):
        first, stop = sentence_offsets[text_id : text_id + 2]
        flagged = np.flatnonzero(sentence_scores[first:stop] >= threshold).tolist()
        text = as_bytes(texts[text_id : text_id + 1])[0].decode(errors="replace")
        spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
        for sentence_id in first + np.array(flagged or [logits[first:stop].argmax()]):
            start_word, end_word = (
                word_offsets[sentence_id : sentence_id + 2] - word_offsets[first]
            )
            start = spans[start_word][0]
            end = spans[end_word - 1][1]
            offending[text_id].append((start, end, sentence_scores[sentence_id]))
    return pa.array(zip(text_scores.tolist(), offending), _PREDICTION_TYPE)


def _extract_features(words: pa.Array) -> np.ndarray:
    """Return a row of feature indices per word, ignoring case and surrounding punctuation."""
    normalised = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    stems = [pc.utf8_slice_codeunits(normalised, 0, length) for length in STEM_LENGTHS]
    columns = []
    for seed, strings in enumerate([normalised, *stems]):
        encoded = strings.dictionary_encode()
        hashes = np.fromiter(
            map(xxh32_intdigest, as_bytes(encoded.dictionary), repeat(seed)), "u4"
        )
        columns.append((hashes % FEATURES).astype(np.int32)[encoded.indices.to_numpy()])
    return np.column_stack(columns)
