"""Maps rare spelling variants to a frequent word at edit distance 1.

Letters are hashed to a reduced alphabet of a few symbols, so the full one-edit neighborhood of a
word is about 200 strings regardless of the original alphabet size. Each word's reduced neighbors
are joined to the reduced vocabulary, and the matches are verified on the original strings.

Many words share a reduced form. A single edit leaves one half of a word unchanged, so that half's
original letters are included in the join key to avoid a full cross join within such a group.
Neighbors are computed only as rolling hashes, which keeps the work linear in word length. Hash
collisions can add candidates but never cause false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from cataloom.llm.arrays import iter_bounded_slices, mix_bits, mark_run_starts
from cataloom.llm.corpus import ascii_lower, text_or_empty
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import release_staged, short_lived_shuffles, stage

MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
NUM_SYMBOLS = 8

# Most neighbors are not in the vocabulary, so a bitmap of its keys filters them before the shuffle.
# This caps the broadcast size. Above ~10 million words, false positives rise but results are unchanged.
MAX_FILTER_BITS = 1 << 27
_FILTER_BITS_PER_KEY = 32

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_LONG_WORD_THRESHOLD = 256
_LETTERS_PER_BATCH = 50_000
_WORDS_PER_TASK = 200_000
_HASH_BASE = 0x9E3779B97F4A7C15


def extract_alphabetic_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id, word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only A-Z is lowercased. Null texts produce no words, and duplicate rows are not deduplicated.
    """
    matches = regexp_extract_all(
        text_or_empty(), lit(f"{_LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    words = docs.select("doc_id", explode(matches).alias("word"))
    return words.withColumn("word", ascii_lower(col("word")))


def find_spelling_variants(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    min_ratio: float = MIN_RATIO,
    symbols: int = NUM_SYMBOLS,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for the vocabulary of the ``word`` column.

    The vocabulary is the non-null values with at least ``min_length`` code points and
    ``n >= min_count`` rows. Two words are neighbors if they differ by exactly one inserted, deleted
    or substituted code point. ``form`` is a word's most frequent neighbor (the smallest on ties) if
    that is at least ``min_ratio`` times as frequent; otherwise ``form`` and ``form_n`` are null.
    ``root`` is the end of the chain of ``form`` links, or the word itself if it has no form.
    """
    if min_ratio <= 1 or min(min_length, symbols, max_filter_bits) < 1:
        raise ValueError(
            "min_ratio must exceed 1, and the other settings must be positive."
        )
    with short_lived_shuffles(words.sparkSession):
        vocabulary = stage(
            words.where(F.length("word") >= min_length)
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .where(col("n") >= min_count)
        )
        best_neighbor = F.min(when(col("near"), struct(-col("other_n"), "other")))
        has_form = col("best_n") >= min_ratio * col("n")
        word_forms = stage(
            generate_candidate_pairs(vocabulary, symbols, max_filter_bits)
            .transform(_verify_edit_distance)
            .groupBy("word_id", "word", "n")
            .agg(
                count_if("near").alias("n_near"),
                best_neighbor["other"].alias("best"),
                expr("max(IF(near, other_n, NULL)) AS best_n"),
            )
            .withColumn("form", when(has_form, col("best")))
            .withColumn("form_n", when(has_form, col("best_n")))
            .select("word", "form", "n", "n_near", "form_n")
        )
        release_staged(vocabulary)
        roots = _resolve_roots(word_forms, min_ratio)
    return word_forms.join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def generate_candidate_pairs(
    vocabulary: DataFrame,
    symbols: int = NUM_SYMBOLS,
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """Pair each distinct word with itself and its candidates as ``word_id, word, n, other, other_n``.

    The result is partitioned by ``word_id``, a hash used as a surrogate key during the join.
    """
    spark = vocabulary.sparkSession
    vocab_size = vocabulary.count()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, vocab_size // _WORDS_PER_TASK
    )
    words = vocabulary.select(xxhash64("word").alias("word_id"), "word", "n")
    partitioned = words.repartition(num_partitions, "word_id")
    reduced_keys = partitioned.mapInArrow(
        partial(_generate_reduced_keys, symbols), "key long, other string, other_n long"
    )
    num_bits = min(max_filter_bits, 2 * vocab_size * _FILTER_BITS_PER_KEY + 1)
    bitmap_broadcast = spark.sparkContext.broadcast(
        _build_key_bitmap(reduced_keys, num_bits)
    )
    neighbor_keys = partitioned.mapInArrow(
        partial(_generate_neighbor_keys, symbols, bitmap_broadcast),
        "key long, word_id long",
    )
    # Both sides come directly from a shuffle, so adaptive query execution can split skewed keys.
    matches = neighbor_keys.join(reduced_keys, "key").drop("key")
    return words.join(matches.repartition("word_id").distinct(), "word_id")


def _verify_edit_distance(pairs: DataFrame) -> DataFrame:
    """Add a ``near`` column indicating whether ``word`` and ``other`` have edit distance 1.

    Spark's ``levenshtein`` takes quadratic time even with a threshold, so long words are compared
    directly: they must have a mismatch, and their suffixes after the first one must be equal.
    """
    char_matches = "zip_with(split(word, ''), split(other, ''), (a, b) -> a <=> b)"
    first_mismatch = f"IF(length(word) > {_LONG_WORD_THRESHOLD}, int(array_position({char_matches}, false)), NULL)"
    suffix_sql = "substring({0}, differing + int(length({0}) >= length({1})))".format
    is_near = f"""IF(differing IS NULL, levenshtein(word, other, 1) = 1,
        differing > 0 AND {suffix_sql("word", "other")} = {suffix_sql("other", "word")})"""
    return pairs.withColumn("differing", expr(first_mismatch)).withColumn(
        "near", expr(is_near)
    )


def _resolve_roots(word_forms: DataFrame, min_ratio: float) -> DataFrame:
    """Return ``word, root`` for each word that has a form, using pointer doubling.

    Counts grow by a factor of at least ``min_ratio`` per link, which bounds the chain length.
    """
    links = word_forms.where("form IS NOT NULL")
    max_count_ratio = links.agg(expr("max(form_n) / min(n)")).first()[0] or min_ratio
    max_chain_length = math.ceil(math.log(max_count_ratio, min_ratio))
    roots = links.selectExpr("word", "form AS root")
    for _ in range((max_chain_length - 1).bit_length()):
        joined = skew_join(roots, roots.toDF("root", "further"), "root", "left")
        previous_roots = roots
        roots = stage(joined.selectExpr("word", "coalesce(further, root) AS root"))
        release_staged(previous_roots)
    return roots


def _build_key_bitmap(reduced_keys: DataFrame, num_bits: int) -> np.ndarray:
    """Build a bitmap of at least ``num_bits`` bits, with the bit for each ``key`` set."""
    bitmap = np.zeros(-(-num_bits // 64), np.int64)
    indices, masks = (
        reduced_keys.groupBy(expr(f"int((key >> 6) % {len(bitmap)})"))
        .agg(expr("bit_or(shiftleft(1L, int(key & 63)))"))
        .toArrow()
        .columns
    )
    bitmap[indices.to_numpy()] = masks.to_numpy()
    return bitmap


def _generate_reduced_keys(
    symbols: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield two join keys per word: its reduced form hashed with its prefix, and with its suffix."""
    for batch, code_points in _batch_by_length(batches):
        length = code_points.shape[1]
        reduced_hashes = _letters_to_symbols(code_points, symbols) @ _hash_base_powers(
            length
        )
        for keys in _keys(
            code_points, reduced_hashes[:, None], np.array([-1, length]), length
        ).T:
            yield pa.record_batch(
                {"key": keys, "other": batch["word"], "other_n": batch["n"]}
            )


def _generate_neighbor_keys(
    symbols: int, known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct join keys of each word's reduced neighbors that pass the bitmap filter."""
    bitmap = known.value
    for batch, code_points in _batch_by_length(batches):
        keys = _hash_edit_neighborhood(code_points, symbols)
        word_indices, key_indices = np.nonzero(
            bitmap[(keys >> 6) % len(bitmap)] >> (keys & 63) & 1
        )
        columns = [
            keys[word_indices, key_indices],
            batch["word_id"].to_numpy()[word_indices],
        ]
        order = np.lexsort(columns)
        distinct_indices = order[mark_run_starts(columns, order)]
        yield pa.record_batch(
            [column[distinct_indices] for column in columns], ["key", "word_id"]
        )


def _hash_edit_neighborhood(code_points: np.ndarray, symbols: int) -> np.ndarray:
    """Return a row of keys per word for every one-symbol substitution, deletion and insertion.

    Substituting a symbol with itself is included, because two letters may map to the same symbol.
    """
    num_words, length = code_points.shape
    powers = _hash_base_powers(length + 1)
    prefix_hashes = np.zeros((num_words, length + 1), np.uint64)
    np.cumsum(
        _letters_to_symbols(code_points, symbols) * powers[:-1],
        axis=1,
        out=prefix_hashes[:, 1:],
    )
    suffix_hashes = prefix_hashes[:, -1:] - prefix_hashes
    symbol_terms = np.arange(symbols, dtype=np.uint64)[:, None, None] * powers

    substitutions = (
        prefix_hashes[:, :-1] + symbol_terms[..., :-1] + suffix_hashes[:, 1:]
    )
    deletions = prefix_hashes[:, :-1] + suffix_hashes[:, 1:] * np.uint64(
        pow(_HASH_BASE, -1, 2**64)
    )
    insertions = prefix_hashes + symbol_terms + suffix_hashes * np.uint64(_HASH_BASE)
    positions = np.arange(length + 1)
    return np.hstack(
        [
            *_keys(code_points, substitutions, positions[:-1], length),
            _keys(code_points, deletions, positions[:-1], length - 1),
            *_keys(code_points, insertions, positions, length + 1),
        ]
    )


def _keys(
    code_points: np.ndarray,
    reduced_hashes: np.ndarray,
    edit_positions: np.ndarray,
    length: int,
) -> np.ndarray:
    """Compute join keys for reduced strings of ``length`` produced by edits at ``edit_positions``.

    Each key includes the original prefix if the edit comes after it, and the suffix otherwise.
    """
    middle = length // 2
    prefix, suffix = code_points[:, :middle], code_points[:, ::-1][:, : length - middle]
    prefix, suffix = (
        mix_bits(half @ _hash_base_powers(half.shape[1]))[:, None]
        for half in (prefix, suffix)
    )
    unedited_half = np.where(edit_positions >= middle, prefix, ~suffix)
    return (
        mix_bits(mix_bits(reduced_hashes + unedited_half) + np.uint64(length)) >> 1
    ).view(np.int64)


def _batch_by_length(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of equal-length words, each with a code point matrix of one row per word."""
    for batch in batches:
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for chunk in iter_bounded_slices(lengths[indices], _LETTERS_PER_BATCH):
                sub_batch = batch.take(indices[chunk])
                code_points = np.frombuffer(
                    "".join(sub_batch["word"].to_pylist()).encode("utf-32-le"), "<u4"
                )
                yield sub_batch, code_points.astype(np.uint64).reshape(-1, length)


def _letters_to_symbols(code_points: np.ndarray, symbols: int) -> np.ndarray:
    return mix_bits(code_points) % np.uint64(symbols)


def _hash_base_powers(count: int) -> np.ndarray:
    return np.cumprod(np.full(count, _HASH_BASE, np.uint64))
