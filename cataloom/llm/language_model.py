"""Scores documents with a causal self-attention model trained on the corpus itself.

Training makes one pass over all subwords of the training documents; see :mod:`cataloom.llm.training`.
Word counts from the same documents provide a unigram baseline score.

The word count table stays distributed. Only the most frequent words are broadcast, along with their
subword ids, and the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from cataloom.llm import attention, training
from cataloom.llm.arrays import (
    TokenizedTexts,
    as_bytes,
    to_binary_array,
    to_list_array,
    rebatch_by_text_size,
)
from cataloom.llm.corpus import row_key, text_or_empty
from cataloom.llm.subwords import (
    split_words_with_end_token,
    load_vocabulary,
    encode_words,
)
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import short_lived_shuffles, stage

# Limits on the number of broadcast words and on the size of each word in bytes.
MAX_BROADCAST_WORDS = 1 << 19
_MAX_BROADCAST_WORD_BYTES = 48

_PARTIAL_SCORES_SCHEMA = """doc_id long, n_tokens long, n_known long, log_counts double, score double,
    other_words array<string>"""


@dataclass(frozen=True)
class _SubwordEncoder:
    """Encodes words as model symbols using broadcast lookup tables."""

    vocabulary: Broadcast
    frequent_words: Broadcast
    symbol_of: Broadcast

    def read(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return symbols, per-text offsets and each distinct word's count (0 if not broadcast)."""
        lookup, lookup_hashes = self.frequent_words.value
        # Sort by hash so the lookups access the table in a single sequential pass.
        hashes = _hash_words(words.distinct)
        order = np.argsort(hashes)
        sorted_words = words.distinct.take(order)
        lookup_indices = np.searchsorted(lookup_hashes, hashes[order])
        candidates = lookup.take(
            pa.array(lookup_indices, mask=lookup_indices == len(lookup))
        )
        found = pc.equal(candidates["word"], sorted_words).fill_null(False).to_numpy()
        encoded_misses = encode_words(
            sorted_words.filter(~found), self.vocabulary.value
        )
        encodings = pa.concat_arrays(
            [*candidates["ids"].cast(encoded_misses.type).chunks, encoded_misses]
        )

        counts, encoding_indices = np.zeros((2, len(order)), np.int64)
        counts[order] = pc.if_else(found, candidates["count"], 0)
        encoding_indices[order] = np.where(
            found, np.arange(len(order)), len(order) + np.cumsum(~found) - 1
        )
        subword_ids = encodings.take(encoding_indices).take(words.codes)
        symbols = self.symbol_of.value.take(subword_ids.flatten().to_numpy())
        return symbols, subword_ids.offsets.to_numpy()[words.bounds], counts

    @property
    def padding(self) -> int:
        """The end-of-text symbol, also used as padding before the start of a text."""
        return int(self.symbol_of.value[self.vocabulary.value.eot_token])


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, as returned by :func:`train_language_model`."""

    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    network: attention.AttentionNetwork
    speller: _SubwordEncoder

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row independently, returning ``doc_id, n_tokens, n_known, base_score, score``.

        A text's tokens are its words plus an end-of-text token, so an empty text has one token.
        ``n_known`` counts the tokens seen in training. ``score`` is the text's log10 probability
        under the attention model, and ``base_score`` is its log10 probability under a unigram model
        with add-one smoothing.
        """
        table = docs.sparkSession.sparkContext.broadcast(self.network.table)
        score_batches = partial(_score, self.speller, table, self.network.class_bounds)
        scored = stage(
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
            .mapInArrow(score_batches, _PARTIAL_SCORES_SCHEMA)
            .withColumn("row", monotonically_increasing_id())
        )
        unmatched_words = scored.select("row", explode("other_words").alias("word"))
        fallback_counts = (
            skew_join(unmatched_words, self.word_counts.select("word", "count"), "word")
            .groupBy("row")
            .agg(
                count("*").alias("more_known"),
                expr("sum(log10(count + 1)) AS more_logs"),
            )
        )
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        log_counts = expr("log_counts + coalesce(more_logs, 0)")
        return scored.join(fallback_counts, "row", "left").select(
            "doc_id",
            "n_tokens",
            expr("n_known + coalesce(more_known, 0) AS n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            "score",
        )


def train_language_model(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    seed: int = 0,
    first_shard_symbols: int = training.FIRST_SHARD_SYMBOLS,
) -> LanguageModel:
    """Train a language model on every row of ``docs``, including duplicates.

    The result is deterministic regardless of row order or partitioning. Empty input gives a roughly
    uniform distribution over subwords.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    vocabulary = broadcast(load_vocabulary(vocabulary_path))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    with short_lived_shuffles(docs.sparkSession):
        word_counts = stage(_count_words(texts, vocabulary))
    num_tokens, num_distinct = word_counts.agg(F.sum("count"), count("*")).first()

    subword_counts = _count_subwords(word_counts, vocabulary.value.n_vocab)
    ids_by_frequency = np.argsort(-subword_counts, kind="stable")
    network = attention.AttentionNetwork.initial(
        1 + subword_counts[ids_by_frequency], seed
    )
    id_to_symbol = np.argsort(ids_by_frequency).astype(network.symbol_type)
    frequent_words = _sort_by_hash(
        _select_frequent_words(word_counts, max_broadcast_words)
    )
    encoder = _SubwordEncoder(
        vocabulary, broadcast(frequent_words), broadcast(id_to_symbol)
    )

    keyed_texts = texts.select(xxhash64(lit(seed), row_key()).alias("lot"), "text")
    encoded = keyed_texts.mapInArrow(
        partial(_encode_batches, encoder), "lot long, symbols binary"
    )
    schedule = training.build_schedule(int(subword_counts.sum()), first_shard_symbols)
    training.train(network, encoded, schedule, encoder.padding, seed)
    return LanguageModel(word_counts, num_tokens or 0, num_distinct, network, encoder)


def _count_words(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return ``word, count, ids`` for each distinct token."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = split_words_with_end_token(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )

    @arrow_udf("array<int>")
    def subword_ids(words: pa.Array) -> pa.Array:
        return encode_words(words, vocabulary.value)

    return (
        texts.select("text")
        .mapInArrow(count_words, "word string, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .withColumn("ids", subword_ids("word"))
    )


def _count_subwords(word_counts: DataFrame, vocab_size: int) -> np.ndarray:
    subword_counts = (
        word_counts.select(explode("ids").alias("id"), "count")
        .groupBy("id")
        .sum("count")
    )
    ids, counts = subword_counts.toArrow().columns
    return np.bincount(ids.to_numpy(), counts.to_numpy(), vocab_size)


def _select_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent short words, dropping ties that span the cutoff."""
    short_words = word_counts.where(octet_length("word") <= _MAX_BROADCAST_WORD_BYTES)
    histogram = short_words.groupBy("count").agg(count("*").alias("words"))
    top_bins = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    excluded_counts = top_bins["count"].to_numpy()[
        top_bins["words"].to_numpy().cumsum() > limit
    ]
    return (
        short_words.where(col("count") > int(excluded_counts.max(initial=0)))
        .toArrow()
        .combine_chunks()
    )


def _sort_by_hash(words: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the rows and their word hashes sorted by hash, so tasks need not build an index."""
    hashes = _hash_words(words["word"].combine_chunks())
    order = np.argsort(hashes)
    return words.take(order), hashes[order]


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, as_bytes(words)), np.uint64, len(words))


def _encode_batches(
    speller: _SubwordEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        symbols, offsets, _ = speller.read(split_words_with_end_token(batch["text"]))
        yield batch.select(["lot"]).append_column(
            "symbols", to_binary_array(symbols, np.diff(offsets))
        )


def _score(
    speller: _SubwordEncoder,
    table: Broadcast,
    class_bounds: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score texts, deferring the unigram terms of non-broadcast words to a later join."""
    network = attention.AttentionNetwork(table.value, class_bounds)
    for batch in rebatch_by_text_size(batches):
        words = split_words_with_end_token(batch["text"])
        symbols, offsets, counts = speller.read(words)
        scores = np.zeros(len(batch))
        for windows in attention.iter_window_batches(symbols, offsets, speller.padding):
            log_probs = network.log_probabilities(windows).sum(axis=1, dtype=np.float64)
            np.add.at(scores, windows.texts, log_probs / math.log(10))

        starts = words.bounds[:-1]
        is_unmatched = (counts == 0)[words.codes]
        unmatched_counts = np.add.reduceat(is_unmatched, starts, dtype=np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": words.counts,
                "n_known": words.counts - unmatched_counts,
                "log_counts": np.add.reduceat(
                    np.log10(counts + 1)[words.codes], starts
                ),
                "score": scores,
                "other_words": to_list_array(
                    words.distinct.take(words.codes[is_unmatched]), unmatched_counts
                ),
            }
        )
