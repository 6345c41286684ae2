"""Trains the attention model on a whole corpus in rounds of local updates and parameter averaging.

Each document is assigned by hash to one logical shard of one round. Each shard trains the current
weights on its own documents, in a fixed order, and Spark averages the resulting weights and
optimiser state. Training is independent of the input partitioning and the cluster, so a retried
task produces the same weights.

Both the shard count and the shard size grow geometrically. Early weights average poorly, so early
rounds are short and use few shards. About 50 rounds cover 100 TB.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, shiftrightunsigned

from cataloom.llm.arrays import sizes_to_offsets
from cataloom.llm.attention import (
    STRIDE,
    EMBEDDING_DIM,
    WINDOWS_PER_BATCH,
    AttentionNetwork,
    Optimiser,
    iter_window_batches,
)
from cataloom.plans.staging import release_staged, short_lived_shuffles, stage

FIRST_SHARD_SYMBOLS = 500_000

_SHARD_COUNT_GROWTH = 1.25
_SHARD_SIZE_GROWTH = 1.1
# The batch size grows with the shard size, provided each shard still runs this many steps.
_MIN_STEPS = 200
_LEARNING_RATE = 1.5

_STATE_COLUMNS = [*(f"weight_{n}" for n in range(EMBEDDING_DIM)), "squares"]
_STATE_SCHEMA = ", ".join(
    ["row long", *(f"{column} float" for column in _STATE_COLUMNS)]
)


class TrainingRound(NamedTuple):
    """A round's shard count, approximate symbols per shard, and first and last learning rates."""

    shards: int
    symbols: float
    first_rate: float
    last_rate: float


def build_schedule(
    total_symbols: int, first_shard_symbols: int = FIRST_SHARD_SYMBOLS
) -> list[TrainingRound]:
    """Build the rounds for one epoch. The learning rate decays linearly to zero."""
    sizes, remaining = [], total_symbols
    for round_index in count():
        if remaining <= 0:
            break
        size = first_shard_symbols * _SHARD_SIZE_GROWTH**round_index
        num_shards = min(
            round(_SHARD_COUNT_GROWTH**round_index), math.ceil(remaining / size)
        )
        sizes.append((num_shards, min(size, remaining / num_shards)))
        remaining -= num_shards * size
    cumulative_sizes = np.cumsum([0, *(size for _, size in sizes)])
    rates = (
        _LEARNING_RATE * (1 - cumulative_sizes / max(cumulative_sizes[-1], 1))
    ).tolist()
    return [TrainingRound(*size, *rates[i : i + 2]) for i, size in enumerate(sizes)]


def train(
    network: AttentionNetwork,
    texts: DataFrame,
    rounds: list[TrainingRound],
    padding: int,
    seed: int = 0,
) -> None:
    """Train in place on rows of ``lot`` (a hash) and ``symbols`` (a symbol array as bytes)."""
    if not rounds:
        return
    spark = texts.sparkSession
    squared_grads = np.zeros(len(network.table), np.float32)
    round_ends = np.cumsum(
        [training_round.shards * training_round.symbols for training_round in rounds]
    )
    hash_fraction = shiftrightunsigned("lot", 11) / float(1 << 53)
    earlier_rounds = F.filter(
        lit((round_ends / round_ends[-1]).tolist()), lambda end: end <= hash_fraction
    )
    staged_texts = stage(texts.withColumn("round", F.size(earlier_rounds)), "round")

    for round_index, training_round in enumerate(rounds):
        initial_state = spark.sparkContext.broadcast(
            (network.table, network.class_bounds, squared_grads)
        )
        train_shard = partial(
            _train_shard, initial_state, training_round, padding, seed
        )
        with short_lived_shuffles(spark):
            updated_rows, *means = (
                staged_texts.where(col("round") == round_index)
                .withColumn(
                    "shard", pmod("lot", lit(training_round.shards)).cast("int")
                )
                .repartitionById(training_round.shards, "shard")
                .mapInArrow(train_shard, _STATE_SCHEMA)
                .groupBy("row")
                .agg(*(avg(column).cast("float") for column in _STATE_COLUMNS))
                .toArrow()
                .columns
            )
        initial_state.destroy()
        network.table[updated_rows.to_numpy()] = np.column_stack(means[:-1])
        squared_grads[updated_rows.to_numpy()] = means[-1]
    release_staged(staged_texts)


def _train_shard(
    start: Broadcast,
    step: TrainingRound,
    padding: int,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one shard and yield the updated rows of the weights and optimiser state."""
    if not (record_batches := list(batches)):
        return
    table, class_bounds, squared_grads = start.value
    optimiser = Optimiser(
        AttentionNetwork(table.copy(), class_bounds), squared_grads.copy()
    )
    shard = pa.Table.from_batches(record_batches).sort_by(
        [("lot", "ascending"), ("symbols", "ascending")]
    )
    symbols = np.frombuffer(
        b"".join(shard["symbols"].to_pylist()), optimiser.network.symbol_type
    )
    offsets = sizes_to_offsets(
        pc.binary_length(shard["symbols"]).to_numpy() // symbols.itemsize
    )

    batch_size = min(math.ceil(step.symbols / STRIDE / _MIN_STEPS), WINDOWS_PER_BATCH)
    symbols_read = 0
    for batch in iter_window_batches(
        symbols, offsets, padding, np.random.default_rng(seed), batch_size
    ):
        progress = symbols_read / len(symbols)
        symbols_read = symbols_read + np.count_nonzero(batch.real)
        optimiser.learn(
            batch, step.first_rate + (step.last_rate - step.first_rate) * progress
        )

    updated_rows = np.flatnonzero(optimiser.squares != squared_grads)
    columns = [
        updated_rows,
        *optimiser.network.table[updated_rows].T.copy(),
        optimiser.squares[updated_rows],
    ]
    yield pa.record_batch(columns, ["row", *_STATE_COLUMNS])
