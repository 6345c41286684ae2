"""Builds a prefix trie of conversations and computes the tokens saved by prefix sharing.

Turns are hashed on read to avoid shuffling text. Conversations are range-partitioned into shards by
their turn ids. Each task converts its shard to a padded matrix and sorts the rows. A cell starts a
new node if it, or any cell to its left, differs from the previous row. A single ``reduceat`` over
the columns then aggregates the nodes at every depth.

Each task also receives the last row of the previous shard, which makes every metric additive over
rows. A node that spans shards is therefore merged by summing its partial aggregates, and a prefix
or whole conversation with millions of duplicates can be spread across as many shards as needed.
Only a single conversation, at twenty bytes per turn, has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead, spark_partition_id, struct
from xxhash import xxh3_128_digest

from cataloom.llm.arrays import sizes_to_offsets, to_list_array
from cataloom.llm.corpus import text_or_empty
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import release_staged, short_lived_shuffles, stage

# Target number of turns per task. Also the cell budget for each column band of a shard's matrix.
SHARD_TURNS = 1_000_000

_METRIC_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODES_SCHEMA = f"""node binary, parent binary, conv_id long, depth long, parent_conv_id long,
    {", ".join(f"{metric} long" for metric in _METRIC_COLUMNS)}, ended array<long>"""


class Trie(NamedTuple):
    """A prefix trie. Each node is a distinct ``depth``-turn prefix, keyed by its minimum ``conv_id``.

    Attributes:
        nodes: ``conv_id, depth, parent_conv_id``, ``n_convs`` (conversations with this prefix),
            ``n_children``, and two totals over the node's subtree: ``n_leaves`` and
            ``saved_tokens``, the number of words saved by processing each node only once.
        endings: ``conv_id, depth, ended``: the conversations that end at each node. Long lists are
            split across several rows, each holding a sorted, non-overlapping range of ids.
    """

    nodes: DataFrame
    endings: DataFrame


def build_conversation_paths(turns: DataFrame) -> DataFrame:
    """Aggregate ``conv_id, turn, role, text`` rows into one ``conv_id, path`` row per conversation.

    Each path element has an ``id`` (the first 128 bits of the SHA-256 of role and text) and a
    ``words`` count. Null roles and texts are treated as empty. Turns are ordered by ``turn`` (nulls
    first), then by role and text. Duplicate rows count as separate turns, and rows with a null
    ``conv_id`` are dropped.
    """
    keyed_turns = turns.where("conv_id IS NOT NULL").select(
        struct(col("conv_id").cast("long").alias("conv_id"), "turn").alias("place"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    duplicate_keys = stage(
        keyed_turns.groupBy("place").agg(expr("count(*) > 1 AS tied")).where("tied")
    )
    step_expr = r"""struct(
        substring(unhex(sha2(concat(length(role), ':', role, text), 256)), 1, 16) AS id,
        regexp_count(text, r'[^\x20\x09-\x0D]+') AS words)"""
    sortable_step_expr = (
        f"struct(place.turn, IF(tied, struct(role, text), NULL), {step_expr} AS step)"
    )
    return (
        skew_join(keyed_turns, duplicate_keys, "place", "left")
        .groupBy("place.conv_id")
        .agg(expr(f"sort_array(collect_list({sortable_step_expr})).step AS path"))
    )


def build_prefix_trie(paths: DataFrame, turns_per_shard: int = SHARD_TURNS) -> Trie:
    """Build a trie from :func:`build_conversation_paths` output, treating each row as a conversation.

    The root has depth 0, no text and no parent. Conversations with an empty or null path end at the
    root. Empty input produces no nodes, not even a root.
    """
    spark = paths.sparkSession
    with short_lived_shuffles(spark):
        valid_paths = paths.where("conv_id IS NOT NULL")
        staged_paths = stage(
            valid_paths.selectExpr("bigint(conv_id)", "coalesce(path, array()) AS path")
        )
        num_cells = staged_paths.agg(expr("sum(size(path) + 1)")).first()[0] or 0
        num_shards = max(
            spark.sparkContext.defaultParallelism, num_cells // turns_per_shard
        )
        # Range bounds are sampled, so stage the result to give both later passes the same bounds.
        partitioned = staged_paths.repartitionByRange(num_shards, "path", "conv_id")
        sharded = stage(partitioned.withColumn("shard", spark_partition_id()))

        def build_partial_nodes(rows: pa.Table) -> pa.Table:
            return _Shard(rows, turns_per_shard).parts()

        with_overlap = sharded.unionByName(
            _get_previous_shard_paths(sharded), allowMissingColumns=True
        )
        by_shard = with_overlap.repartitionById(num_shards, "shard").groupBy("shard")
        partial_nodes = stage(
            by_shard.applyInArrow(build_partial_nodes, _PARTIAL_NODES_SCHEMA)
        )
        release_staged(staged_paths, sharded)
        return _merge_partial_nodes(partial_nodes)


def _get_previous_shard_paths(sharded: DataFrame) -> DataFrame:
    """Return ``shard, path``, pairing each shard with the last path of the previous shard.

    The unpartitioned window only processes one row per shard.
    """
    shards = sharded.select("shard").distinct()
    next_shards = shards.withColumn(
        "next", lead("shard").over(Window.orderBy("shard"))
    ).dropna()
    last_paths = sharded.groupBy("shard").agg(F.max("path").alias("path"))
    return last_paths.join(next_shards, "shard").selectExpr("next AS shard", "path")


def _merge_partial_nodes(partial_nodes: DataFrame) -> Trie:
    """Merge boundary nodes across shards and propagate their ids to their children and endings."""
    interior = partial_nodes.where("node IS NULL")
    boundary = partial_nodes.where("node IS NOT NULL")
    metric_sums = [F.sum(metric).alias(metric) for metric in _METRIC_COLUMNS]
    merged = stage(
        boundary.groupBy("node", "parent", "depth").agg(
            F.min("conv_id").alias("conv_id"), *metric_sums
        )
    )
    id_lookup = merged.select("node", "conv_id")

    child_columns = ["parent", "conv_id", "depth", *_METRIC_COLUMNS]
    unresolved = (
        interior.where("parent IS NOT NULL")
        .select(child_columns)
        .union(merged.select(child_columns))
    )
    resolved = skew_join(
        unresolved, id_lookup.toDF("parent", "parent_conv_id"), "parent", "left"
    )
    output_columns = ["conv_id", "depth", "parent_conv_id", *_METRIC_COLUMNS]
    nodes = (
        interior.where("parent IS NULL")
        .select(output_columns)
        .union(resolved.select(output_columns))
    )

    boundary_endings = skew_join(
        boundary.select("node", "depth", "ended"), id_lookup, "node"
    ).drop("node")
    endings = interior.select("conv_id", "depth", "ended").unionByName(boundary_endings)
    return Trie(nodes, endings.where("size(ended) > 0"))


class _Shard:
    """A range partition of conversations as a matrix: root in column 0, turn ids, then zero padding.

    The matrix is built one column band at a time, using only the rows long enough to reach that
    band, so one long conversation does not force padding on all the others. A row with a null id is
    the overlap row, i.e. the last row of the previous shard.
    """

    def __init__(self, rows: pa.Table, cells_per_band: int):
        paths = rows["path"].combine_chunks()
        turn_ids, word_counts = paths.flatten().flatten()
        lengths = pc.list_value_length(paths).to_numpy().astype(np.int64)
        self._ids = turn_ids
        self._codes = np.append(
            1, pc.rank(turn_ids, tiebreaker="dense").to_numpy()
        ).astype(np.int32)
        self._words_before = sizes_to_offsets(word_counts.to_numpy())
        self._bands = list(_bands(lengths, cells_per_band))
        self._firsts = sizes_to_offsets(lengths)[:-1]
        self._lengths = lengths

        order = self._sorted(
            pc.rank(rows["conv_id"], null_placement="at_start").to_numpy()
        )
        self._firsts = self._firsts[order]
        self._lengths = lengths[order]
        self._conv_ids = rows["conv_id"].fill_null(0).to_numpy()[order]
        self._borrowed = rows["conv_id"].null_count

    def parts(self) -> pa.Table:
        """Return one row per node with this shard's partial aggregates, excluding the overlap row."""
        prefix_lengths = self._shared_cells()
        # A row adds a leaf if it diverges from the previous row before that row ends.
        is_new_leaf = prefix_lengths <= np.roll(self._lengths, 1)
        nodes = pa.concat_tables(
            self._nodes(band, prefix_lengths, is_new_leaf) for band in self._bands
        )
        depth, start_row, n_convs = (
            nodes[name].to_numpy() for name in ("depth", "top", "n_convs")
        )

        num_rows = len(self._lengths)
        parents = (
            np.searchsorted(
                depth * num_rows + start_row,
                (depth - 1) * num_rows + start_row,
                "right",
            )
            - 1
        )
        parents = pa.array(parents, mask=depth == 0)
        first_keys = self._prefix_keys(self._borrowed)
        last_keys = self._prefix_keys(num_rows - 1)
        on_first = start_row == self._borrowed
        on_last = start_row + n_convs == num_rows
        key_indices = pa.array(
            np.where(on_first, depth, len(first_keys) + depth),
            mask=~(on_first | on_last),
        )
        keys = pa.array([*first_keys, *last_keys], pa.binary()).take(key_indices)
        return pa.table(
            {
                "node": keys,
                "parent": keys.take(parents),
                "parent_conv_id": nodes["conv_id"].take(parents),
                **{
                    name: nodes[name]
                    for name in ("conv_id", "depth", *_METRIC_COLUMNS, "ended")
                },
            }
        )

    def _sorted(self, ranks: np.ndarray) -> np.ndarray:
        """Return row indices sorted by path, then rank. Later bands break ties in earlier ones."""
        ranks = ranks.astype(np.int64)
        for depths in reversed(self._bands):
            rows, matrix = self._matrix(depths)
            order = rows[np.lexsort([ranks[rows], *matrix.T[::-1]])]
            ranks[order] = len(ranks) + 1 + np.arange(len(order))
        return order

    def _shared_cells(self) -> np.ndarray:
        """Return the length, in cells, of each sorted row's common prefix with the previous row."""
        prefix_lengths = np.zeros(len(self._lengths), np.int64)
        for depths in self._bands:
            rows, matrix = self._matrix(depths)
            changed = np.diff(matrix, axis=0, prepend=-1) != 0
            changed[:, 0] |= (prefix_lengths[rows] < depths[0]) | (
                self._lengths[rows - 1] < depths[0]
            )
            is_new_node = np.logical_or.accumulate(changed, axis=1)
            prefix_lengths[rows] += (~is_new_node & (matrix > 0)).sum(axis=1)
        return prefix_lengths

    def _nodes(
        self, depths: np.ndarray, prefix_lengths: np.ndarray, is_new_leaf: np.ndarray
    ) -> pa.Table:
        """Aggregate the nodes of one band, ordered by depth and then by first row (``top``)."""
        band_rows = (
            np.flatnonzero(self._lengths[self._borrowed :] >= depths[0])
            + self._borrowed
        )
        column_indices, row_indices = np.nonzero(
            depths[:, None] <= self._lengths[band_rows]
        )
        depth = depths[column_indices]
        row = band_rows[row_indices]
        prefix_lengths = prefix_lengths[row]
        length = self._lengths[row]
        path_offset = self._firsts[row]
        is_new_node = depth >= prefix_lengths
        node_starts = np.flatnonzero(is_new_node | (row == self._borrowed))

        def sum_by_node(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, node_starts, dtype=np.int64)

        def word_offset(level: np.ndarray) -> np.ndarray:
            return self._words_before[path_offset + np.maximum(level - 1, 0)]

        return pa.table(
            {
                "top": row[node_starts],
                "depth": depth[node_starts],
                "conv_id": np.minimum.reduceat(self._conv_ids[row], node_starts),
                "n_convs": np.diff(node_starts, append=len(row)),
                "n_children": sum_by_node(
                    (depth < length) & (depth + 1 >= prefix_lengths)
                ),
                "n_leaves": sum_by_node(is_new_node | is_new_leaf[row]),
                "saved_tokens": sum_by_node(
                    ~is_new_node * (word_offset(prefix_lengths) - word_offset(depth))
                ),
                "ended": to_list_array(
                    self._conv_ids[row[depth == length]], sum_by_node(depth == length)
                ),
            }
        )

    def _matrix(self, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows that reach a band, and the band's zero-padded matrix."""
        rows = np.flatnonzero(self._lengths >= depths[0])
        code_indices = np.where(depths > 0, self._firsts[rows, None] + depths, 0)
        return rows, self._codes.take(code_indices, mode="clip") * (
            depths <= self._lengths[rows, None]
        )

    def _prefix_keys(self, row: int) -> list[bytes]:
        """Return a chained hash of each prefix of a row, used as the node key across shards."""
        keys = [b""]
        for turn_id in self._ids.slice(
            self._firsts[row], self._lengths[row]
        ).to_pylist():
            keys.append(xxh3_128_digest(keys[-1] + turn_id))
        return keys


def _bands(lengths: np.ndarray, cells_per_band: int) -> Iterator[np.ndarray]:
    """Yield consecutive depth ranges sized to fit ``cells_per_band``, each at least one column wide."""
    start, end = 0, lengths.max() + 1
    while start < end:
        width = max(1, cells_per_band // np.count_nonzero(lengths >= start))
        yield np.arange(start, min(start + width, end))
        start += width
