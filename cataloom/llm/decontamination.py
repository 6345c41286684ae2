"""Detects and removes benchmark contamination in training documents using built-in Spark functions.

The hashes of all benchmark word n-grams (windows) are broadcast as a set. Each document n-gram is
looked up during the corpus scan, and the few candidates are then verified by exact comparison.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A benchmark
item shorter than the n-gram size is treated as a single n-gram, and items with no words are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    substr,
    transform,
    translate,
    when,
    xxhash64,
)

from cataloom.llm.corpus import row_key, text_or_empty, get_unused_column_name, without
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage

WINDOW_WORDS = 10

# Maximum number of hashes to broadcast. Larger benchmarks fall back to a bitmap of this many 64-bit
# words, which yields more false positives to verify but the same final matches.
MAX_BROADCAST_HASHES = 1 << 23

_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return each document's benchmark overlap as ``doc_id, n_words, hit_words, item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``hit_words`` holds the sorted,
    zero-based positions of the words covered by a benchmark n-gram. ``item_ids`` holds the sorted
    ids of the matching items; items with a null id still match but are not listed. Rows with the
    same id and text are reported once.
    """
    overlap = _compute_overlap(docs, benchmark, ngram_size, max_broadcast_hashes)
    return overlap.select("key.doc_id", "n_words", "hit_words", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark n-gram, preserving duplicates."""
    return without(docs, _find_contaminated(docs, benchmark, ngram_size, "key"))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping all rows.

    The remaining text keeps its case and punctuation, and null texts stay null.
    """
    key_col, hits_col, segments_col = (
        get_unused_column_name(docs, name) for name in ("key", "hit_words", "pieces")
    )
    hits = _find_contaminated(docs, benchmark, ngram_size, "key", "hit_words").toDF(
        key_col, hits_col
    )
    # Prepend a space so segment 0 is whatever precedes the first word and segment i + 1 is word i.
    word_start_pattern = f"(?<=[{_SEPARATOR_CHARS}])(?=[^{_SEPARATOR_CHARS}])"
    segments = split(concat(lit(" "), "text"), word_start_pattern)
    clean_positions = array_except(sequence(lit(-1), size(segments_col) - 2), hits_col)
    clean_text = array_join(
        transform(clean_positions, lambda pos: get(segments_col, pos + 1)), ""
    )
    return (
        docs.join(hits, row_key() == col(key_col), "left")
        .withColumn(segments_col, when(col(hits_col).isNotNull(), segments))
        .withColumn("text", coalesce(substr(clean_text, lit(2)), "text"))
        .drop(key_col, hits_col, segments_col)
    )


def _find_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, *columns: str
) -> DataFrame:
    overlap = _compute_overlap(docs, benchmark, ngram_size, MAX_BROADCAST_HASHES)
    return stage(overlap.where("size(hit_words) > 0").select(*columns))


def _compute_overlap(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, max_hashes: int
) -> DataFrame:
    if ngram_size < 1:
        raise ValueError("A window needs at least one word.")
    benchmark_ngrams = stage(_build_benchmark_windows(benchmark, ngram_size))
    scanned = stage(_scan(docs, benchmark_ngrams, max_hashes))
    candidates = scanned.where("window IS NOT NULL").select("key", "start", "window")
    hits = (
        skew_join(candidates, benchmark_ngrams, "window")
        .groupBy("key")
        .agg(
            _collect_set_union(expr("sequence(start, start + size(window) - 1)")).alias(
                "hit_words"
            ),
            _collect_set_union(col("item_ids")).alias("item_ids"),
        )
    )
    return (
        scanned.groupBy("key")
        .agg(F.max("n_words").cast("long").alias("n_words"))
        .join(hits, "key", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("hit_words", "item_ids")}
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct benchmark n-gram as ``window``, with the ``item_ids`` that contain it."""
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    return (
        benchmark.select("item_id", _tokenize_text().alias("words"))
        .where("size(words) > 0")
        .withColumn("start", explode(starts))
        .groupBy(F.slice("words", "start", ngram_size).alias("window"))
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )


def _scan(docs: DataFrame, benchmark_ngrams: DataFrame, max_hashes: int) -> DataFrame:
    """Return ``key, n_words, start, window`` for document n-grams that match a benchmark hash.

    The first position of every document is always emitted, with a null window if it does not match,
    so a single pass produces both word counts and candidate matches.
    """
    lengths = [
        row[0] for row in benchmark_ngrams.select(size("window")).distinct().collect()
    ] or [1]
    doc_ngrams = (
        docs.select(row_key().alias("key"), _tokenize_text().alias("words"))
        .withColumn("length", explode(lit(sorted(lengths))))
        .withColumn(
            "start", explode(expr("sequence(0, greatest(size(words) - length, 0))"))
        )
        .withColumn("hash", expr("xxhash64(slice(words, start + 1, length))"))
    )
    return (
        _flag_hash_matches(
            doc_ngrams,
            benchmark_ngrams.select(xxhash64("window").alias("hash")),
            max_hashes,
        )
        .where("found OR start = 0")
        .selectExpr(
            "key",
            "size(words) AS n_words",
            "start",
            "IF(found, slice(words, start + 1, length), NULL) AS window",
        )
    )


def _flag_hash_matches(
    doc_ngrams: DataFrame, hashes: DataFrame, max_hashes: int
) -> DataFrame:
    """Add a ``found`` flag for rows whose ``hash`` is in ``hashes``. False positives are possible."""
    if hashes.count() <= max_hashes:
        hash_set = hashes.distinct().withColumn("found", lit(True))
        return doc_ngrams.join(broadcast(hash_set), "hash", "left")
    slot = pmod(shiftright("hash", 6), lit(max_hashes)).alias("slot")
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    bitmap = hashes.groupBy(slot).agg(bit_or(bit_mask).alias("bits"))
    return (
        doc_ngrams.select("*", slot)
        .join(broadcast(bitmap), "slot", "left")
        .withColumn("found", col("bits").bitwiseAND(bit_mask) != 0)
    )


def _tokenize_text() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return array_remove(split(lowercased, f"[{_SEPARATOR_CHARS}]+"), "")


def _collect_set_union(arrays: Column) -> Column:
    return sort_array(array_distinct(flatten(collect_set(arrays))))
