"""Samples labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from cataloom.llm.corpus import text_or_empty
from cataloom.plans.reshape import create_literal_table
from cataloom.plans.staging import stage

# Default limit on the total text size of a sample.
MAX_EXAMPLE_BYTES = 64 << 20


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    *extra_columns: Column,
    max_examples: int,
    max_bytes: int,
    seed: int = 0,
) -> DataFrame:
    """Return a row- and byte-limited sample with ``doc_id, text``, ``extra_columns`` and ``label``.

    Up to ``max_examples`` ids whose ``label_col`` is 0 or 1 are sampled by hash. Documents are added
    untruncated in hash order, skipping any that would push the total text size over ``max_bytes``.
    Multiple labels for an id are averaged, and documents that share an id are deduplicated by
    keeping the lexicographically greatest text.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    sampled_labels = (
        labels.where(col(label_col).isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg(label_col).alias("label"))
        .orderBy(sample_key)
        .limit(max_examples)
    )
    projected_docs = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )
    examples = stage(
        projected_docs.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(F.max(struct(*projected_docs.columns[1:], "label")).alias("example"))
        .select("doc_id", "example.*")
    )
    remaining_bytes, skipped_ids = max_bytes, []
    for _, doc_id, text_bytes in sorted(
        examples.select(sample_key, "doc_id", octet_length("text")).collect()
    ):
        if text_bytes <= remaining_bytes:
            remaining_bytes -= text_bytes
        else:
            skipped_ids.append((doc_id,))
    skipped_docs = create_literal_table(docs.sparkSession, skipped_ids, "doc_id long")
    return examples.join(broadcast(skipped_docs), "doc_id", "left_anti")
