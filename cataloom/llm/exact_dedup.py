"""Two-pass exact deduplication with a Bloom filter, using built-in Spark functions.

The first pass counts how often the text digests set each bit of a Bloom filter. Bits set at least
twice form a second filter, which matches every duplicate digest with few false positives. The
second pass shuffles only the rows that match this filter; all other rows skip the shuffle.

Texts are duplicates if they are identical after collapsing each ASCII whitespace run to one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    regexp_replace,
    row_number,
    sha2,
    xxhash64,
)

from cataloom.llm.corpus import text_or_empty, get_unused_column_name
from cataloom.plans.bloom import MAX_FILTER_WORDS, BloomFilter
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import release_staged, stage


def text_digest() -> Column:
    """Return the hex SHA-256 of ``text`` after collapsing each whitespace run to one space."""
    # Match every whitespace run except a single space, which is by far the most common and needs no edit.
    return sha2(regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " "), 256)


def find_exact_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    ``keep_id`` is the smallest id in the duplicate group, or null if all its ids are null. ``kept``
    is true for rows with that id. Identical input rows are each reported and counted.
    """
    digests = stage(docs.select("doc_id", text_digest().alias("text_sha256")))
    duplicate_filter = BloomFilter.of_repeats(digests, "text_sha256", max_filter_words)
    unique, candidates = duplicate_filter.split(digests, "text_sha256")
    aggregations = [F.min("doc_id").alias("keep_id"), count("*").alias("group_size")]
    groups = stage(candidates.groupBy("text_sha256").agg(*aggregations))
    return (
        unique.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
        .unionByName(skew_join(candidates, groups, "text_sha256"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last) unchanged.

    Ties on both id and text are broken arbitrarily. Each task shuffles only its own first row per
    text, so a text with millions of duplicates causes no skew. The second pass identifies candidates
    by a cheap hash of the raw text, so only those rows are normalised again.
    """
    hash_col = get_unused_column_name(docs, "raw")
    rank_col = get_unused_column_name(docs, "rank")
    hashed = docs.withColumn(hash_col, xxhash64(text_or_empty()))
    digests = stage(hashed.select(hash_col, text_digest().alias("digest")))
    duplicate_filter = BloomFilter.of_repeats(digests, "digest", max_filter_words)
    _, candidate_digests = duplicate_filter.split(digests, "digest")
    unique, candidates = BloomFilter.of_values(
        candidate_digests, hash_col, max_filter_words
    ).split(hashed, hash_col)
    release_staged(digests)
    dedup_window = Window.partitionBy(text_digest()).orderBy(asc_nulls_last("doc_id"))
    deduplicated = candidates.withColumn(
        rank_col, row_number().over(dedup_window)
    ).where(col(rank_col) == 1)
    return unique.union(deduplicated.drop(rank_col)).drop(hash_col)
