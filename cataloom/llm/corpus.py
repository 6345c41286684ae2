"""Column expressions and joins shared by all corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from cataloom.plans.reshape import get_unused_column_name


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by the empty string."""
    return coalesce(col(column), lit(""))


def ascii_lower(word: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def row_key() -> Column:
    """Return a composite join key that distinguishes documents even with duplicate or null ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given deterministic fold. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def without(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Drop documents whose :func:`row_key` appears in the ``key`` column of ``excluded_keys``."""
    key_col = get_unused_column_name(docs, "key")
    return docs.join(
        excluded_keys.select(col("key").alias(key_col)),
        row_key() == col(key_col),
        "left_anti",
    )
