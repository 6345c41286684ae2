"""Mixes sources to target weights by Poisson resampling, using built-in Spark functions.

Sources whose target share exceeds their share of the corpus are upsampled (repetition rate above
one), and the rest are downsampled. Each document's copy count is drawn from a Poisson distribution
with that rate as its mean. Both the draw and the output order are derived from document hashes, so
task retries and runs on other clusters produce the same rows in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from cataloom.llm.corpus import row_key, get_unused_column_name
from cataloom.plans.reshape import create_literal_table
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage

_OUTPUT_COLUMNS = ("target_weight", "repetition_rate", "copy", "shuffle_key")
_ROWS_PER_PARTITION = 50_000

# Maximum copies of a document generated at once. Larger counts are split across tasks in chunks of this size.
COPIES_PER_STEP = 500


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` has its target share.

    Shares come from :func:`compute_repetition_rates`. The result has the columns of ``docs``, the
    source's ``target_weight`` and ``repetition_rate``, a zero-based ``copy`` index, and
    ``shuffle_key``, by which the rows are globally sorted. Duplicate input rows each produce the
    same copies.
    """
    rates = compute_repetition_rates(
        docs, weights, temperature=temperature, epochs=epochs, size=size
    )
    source_cdfs = stage(
        _with_poisson_cdf(rates.where("repetition_rate > 0").drop("size"))
    )
    # Pack the input columns into a struct to avoid name collisions with intermediate columns.
    payload = docs.drop(*_OUTPUT_COLUMNS)
    keyed_docs = payload.select(
        struct("*").alias("document"),
        _null_safe_source_key().alias("source_key"),
        xxhash64(lit(seed), row_key()).alias("draw"),
    )
    cdf_lookup = source_cdfs.withColumn("source_key", _null_safe_source_key()).drop(
        "source"
    )
    cdf_index = F.size(
        F.filter("cumulative", lambda bound: bound <= _hash_to_uniform(col("draw")))
    )
    with_counts = (
        skew_join(keyed_docs, cdf_lookup, "source_key")
        .withColumns({"first": lit(0), "copies": col("fewest") + cdf_index})
        .drop("cumulative")
    )
    expected_rows, max_copies = source_cdfs.selectExpr(
        "nvl(sum(documents * repetition_rate), 0)",
        "nvl(max(fewest + size(cumulative)), 0)",
    ).first()
    num_partitions = max(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(expected_rows / _ROWS_PER_PARTITION),
    )
    if max_copies > COPIES_PER_STEP:
        with_counts = _split_large_copy_counts(with_counts, num_partitions)
    copy_indices_expr = f"sequence(first, least(first + {COPIES_PER_STEP}, copies) - 1)"
    copies = with_counts.withColumn(
        "copy", explode(expr(f"IF(copies > 0, {copy_indices_expr}, NULL)"))
    )
    copies = copies.withColumn(
        "shuffle_key", _hash_to_uniform(xxhash64("draw", "copy"))
    )
    # Keys are uniform, so equal-width ranges give balanced partitions without a sort's sampling pass.
    return (
        copies.repartitionById(
            num_partitions, (col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
        .select("document.*", *_OUTPUT_COLUMNS)
    )


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return ``source, documents, size, target_weight, repetition_rate`` per source, including null.

    Shares are measured by document count or, if given, by the sum of ``size`` (e.g. a token count),
    with null and negative values treated as zero. The mix is ``epochs`` times the size of the corpus.
    ``weights`` are normalised to sum to one over sources with a positive size, and unlisted sources
    get zero weight. By default, a source's weight is its size raised to ``1 / temperature``: 1 keeps
    the original proportions, and higher values flatten the distribution.
    """
    if not (temperature > 0 and 0 <= epochs < math.inf):
        raise ValueError(
            "The temperature must be positive, and the epochs not negative."
        )
    if weights is not None and not all(
        0 <= weight < math.inf for weight in weights.values()
    ):
        raise ValueError("Weights must be finite and not negative.")
    size_col = get_unused_column_name(docs, "amount")
    sources = stage(
        docs.withColumn(size_col, lit(1) if size is None else greatest(size, lit(0)))
        .groupBy(col("source").cast("string").alias("source"))
        .agg(
            count("*").alias("documents"), F.sum(size_col).cast("double").alias("size")
        )
    )
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = create_literal_table(
            docs.sparkSession, weight_rows, "name string, weight double"
        )
        sources = sources.join(weight_lookup, expr("source <=> name"), "left")
    sources = sources.withColumn("weight", expr("IF(size > 0, coalesce(weight, 0), 0)"))

    total_weight, total_size = sources.agg(F.sum("weight"), F.sum("size")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(share * (epochs * (total_size or 0.0)), "size"), lit(0.0)
    )
    return sources.select(
        "source",
        "documents",
        "size",
        share.alias("target_weight"),
        rate.alias("repetition_rate"),
    )


def _split_large_copy_counts(docs: DataFrame, num_partitions: int) -> DataFrame:
    """Split large ``copies`` counts into chunks starting at ``first`` and spread them across tasks."""
    needs_split = col("copies") > COPIES_PER_STEP
    chunk_starts = explode(expr(f"sequence(0, copies - 1, {COPIES_PER_STEP})"))
    chunks = docs.where(needs_split).withColumn("first", chunk_starts)
    return docs.where(~needs_split).unionByName(
        chunks.repartition(num_partitions, "draw", "first")
    )


def _with_poisson_cdf(rates: DataFrame) -> DataFrame:
    """Add the Poisson CDF for each rate: ``cumulative[i] = P(X <= fewest + i)``.

    The table covers ten standard deviations on each side of the mean; the remaining tail mass is
    negligible at double precision. Probabilities are computed from successive ratios and then
    normalised, because ``exp(-rate)`` would underflow for the large rate of a tiny source.
    """
    cdf_expr = """
        aggregate(
            sequence(fewest + 1, int(ceil(repetition_rate + 10 * sqrt(repetition_rate))) + 20),
            named_struct('mass', 1D, 'sums', array(1D)),
            (so_far, k) -> named_struct(
                'mass', so_far.mass * repetition_rate / k,
                'sums', array_append(
                    so_far.sums, element_at(so_far.sums, -1) + so_far.mass * repetition_rate / k)),
            whole -> transform(whole.sums, mass -> mass / element_at(whole.sums, -1)))"""
    min_copies_expr = (
        "int(greatest(0, floor(repetition_rate - 10 * sqrt(repetition_rate))))"
    )
    return rates.withColumn("fewest", expr(min_copies_expr)).withColumn(
        "cumulative", expr(cdf_expr)
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct for use as a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform double in [0, 1)."""
    return shiftrightunsigned(hash_value, 12) / float(1 << 52)
