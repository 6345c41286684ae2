"""Bloom filters built from native Spark functions, used to exclude most rows from a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    xxhash64,
)

from cataloom.plans.reshape import get_unused_column_name
from cataloom.plans.sizing import is_small, will_broadcast
from cataloom.plans.staging import stage

# Maximum number of 64-bit words per filter, which bounds the broadcast size. The false positive
# rate is about 1% for up to 50 million values. Beyond that it rises, which increases shuffle
# volume but never changes a result.
MAX_FILTER_WORDS = 1 << 23

# One plan may prefilter several tables, so those filters are smaller: sized for 3 million keys.
_SIFTING_WORDS = 1 << 19

# A value sets one bit in each quarter of a single word, so that one lookup tests all four.
_LANES = 4
_LANE_BITS = 16
_ROWS_PER_WORD = 4


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``words`` words; ``table`` has each nonzero word's ``word`` index and ``bits``."""

    table: DataFrame
    words: int

    @classmethod
    def of_values(
        cls, df: DataFrame, column: str, max_words: int = MAX_FILTER_WORDS
    ) -> BloomFilter:
        """Build a filter containing every value in ``column``."""
        num_words = min(df.count() // _ROWS_PER_WORD + 1, max_words)
        value = col(column)
        by_word = df.groupBy(_word(value, num_words).alias("word"))
        return cls(
            stage(by_word.agg(bit_or(_build_bit_mask(value)).alias("bits"))), num_words
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, column: str, max_words: int = MAX_FILTER_WORDS
    ) -> BloomFilter:
        """Build a filter of all duplicate values from bits set at least twice in a counting filter.

        The counting filter grows with ``df`` and stays on the executors.
        """
        target_words = df.count() // _ROWS_PER_WORD + 1
        num_words = min(target_words, max_words)
        counting_words = -(-target_words // num_words) * num_words
        value = col(column)
        repeated_bits = (
            df.select(
                _word(value, counting_words).alias("word"),
                explode(array(*_bits(value))).alias("bit"),
            )
            .groupBy("word", "bit")
            .count()
            .where("count > 1")
            .groupBy("word")
            .agg(bit_or("bit").alias("bits"))
        )
        compacted = (
            repeated_bits.where(bit_count("bits") >= _LANES)
            .groupBy((col("word") % num_words).alias("word"))
            .agg(bit_or("bits").alias("bits"))
        )
        return cls(stage(compacted), num_words)

    def split(self, df: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into definite non-matches and possible matches on ``column``."""
        word = get_unused_column_name(df, "word")
        bits = get_unused_column_name(df, "bits")
        value = col(column)
        probed = df.join(
            broadcast(self.table.toDF(word, bits)),
            _word(value, self.words) == col(word),
            "left",
        )
        may_match = coalesce(bits, lit(0)).bitwiseAND(
            _build_bit_mask(value)
        ) == _build_bit_mask(value)
        return probed.where(~may_match).drop(word, bits), probed.where(may_match).drop(
            word, bits
        )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame | None, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches for a join with ``keys``.

    Returns ``(None, df)`` if the join would shuffle little data anyway. No job is triggered and
    nothing is staged, so ``keys`` should be cheap to recompute.
    """
    if is_small(df) or will_broadcast(keys) or will_broadcast(df):
        return None, df
    # Cast the join keys first: equal numbers of different types have different hashes.
    types = dict(df.dtypes)
    key_hash = xxhash64(*(col(column).try_cast(types[column]) for column in on))
    word = get_unused_column_name(df, "word")
    bits = get_unused_column_name(df, "bits")
    word_index = _word(key_hash, _SIFTING_WORDS)
    mask = _build_bit_mask(key_hash)
    filter_df = broadcast(
        keys.groupBy(word_index.alias(word)).agg(bit_or(mask).alias(bits))
    )
    may_match = (word_index == col(word)) & (mask.bitwiseAND(bitwise_not(bits)) == 0)
    return df.join(filter_df, may_match, "left_anti"), df.join(
        filter_df, may_match, "left_semi"
    )


def _word(value: Column, num_words: int) -> Column:
    return pmod(xxhash64(value), lit(num_words))


def _build_bit_mask(value: Column) -> Column:
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), _bits(value))


def _bits(value: Column) -> list[Column]:
    one = lit(1).cast("long")
    offsets = [
        pmod(F.hash(value, lit(lane)), lit(_LANE_BITS)) for lane in range(_LANES)
    ]
    return [
        call_function("shiftleft", one, offset + lane * _LANE_BITS)
        for lane, offset in enumerate(offsets)
    ]
