"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. The index maps each (position, byte) to a posting list of fingerprints. Scanning these lists
counts the matching bytes of each pair, and only pairs with at least ``8 - d`` are compared bitwise.

Indexing on a single byte would put 1/256 of the corpus in each posting list, so the index is
sharded by a pair's first two or three matching bytes, which are included in its count. A large
near-duplicate group still causes shard skew. The varying bits of an oversized shard are partitioned
into ``d + 1`` bands, so any near-duplicate pair matches in at least one band. The shard is split on
each band repeatedly until the remainder fits in a few tiles. None of these steps loses a match.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    pmod,
    struct,
)
from xxhash import xxh64_intdigest

from cataloom.llm.arrays import iter_bounded_slices, concat_ranges
from cataloom.llm.corpus import row_key, text_or_empty, without
from cataloom.plans.graphs import connected_components
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import release_staged, short_lived_shuffles, stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

# Shards with more fingerprints than this are divided into tiles of roughly this size.
TILE_SIZE = 4096
# Tiling replicates fingerprints, so shards above this multiple of the tile size are split instead.
_MAX_TILED = 4

_HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_ENTRIES_PER_GROUP = 100_000
_PAIRS_PER_BATCH = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for every row of ``docs``.

    Documents share an edge if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest document id. Texts without words have
    fingerprint zero, which is matched like any other. Duplicate rows are each returned and counted.
    Null ids are ignored when choosing ``component_id``, so it is null only if every id is null.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicate_groups` component.

    If that id is duplicated, all its rows are kept; ``drop_exact_duplicates`` drops duplicate rows.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return without(
        docs, stage(components.where("NOT key.doc_id <=> component_id").select("key"))
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the text's word shingles, after
    ASCII lowercasing. A text shorter than one shingle is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``a, b`` spanning each near-duplicate component of the distinct fingerprints.

    Each task reduces its verified pairs to a spanning forest, so the edge count of a near-duplicate
    group is linear rather than quadratic in its size.
    """
    num_fingerprints = fingerprints.count()
    layouts = _enumerate_layouts(num_fingerprints, max_distance)
    entries = build_index_entries(fingerprints, max_distance, tile_size)
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_groups = max(
        4 * num_partitions, num_fingerprints * len(layouts) // _ENTRIES_PER_GROUP
    )

    def find_tile_edges(tiles: pa.Table) -> pa.Table:
        return _build_spanning_forest(
            tiles, _FINGERPRINT_BYTES - max_distance - len(layouts[0]), max_distance
        )

    return (
        entries.withColumn("group", pmod("tile", lit(num_groups)))
        .repartition(num_partitions, "group")
        .groupBy("group")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def build_index_entries(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``fingerprint, first_indexed, tile``; each near-duplicate pair shares a small tile."""
    entries = _build_shard_entries(
        fingerprints, _enumerate_layouts(fingerprints.count(), max_distance)
    )
    # Above this size a shard has a varying bit in every band, so splitting on any band shrinks it.
    needs_split = col("count") > max(_MAX_TILED * tile_size, 1 << max_distance)
    tile_dfs = []
    while True:
        oversized_shards = stage(
            entries.groupBy("shard").count().where(col("count") > tile_size)
        )
        if oversized_shards.isEmpty():
            return union_all([*tile_dfs, entries.withColumnRenamed("shard", "tile")])
        with_counts = skew_join(entries, oversized_shards, "shard", "left")
        tile_dfs.append(
            _assign_tiles(
                with_counts.where(~coalesce(needs_split, lit(False))), tile_size
            )
        )
        if oversized_shards.where(needs_split).isEmpty():
            return union_all(tile_dfs)
        entries_to_split = stage(
            with_counts.where(needs_split).drop("count").distinct()
        )
        entries = stage(_split_shards(entries_to_split, max_distance + 1))
        release_staged(entries_to_split)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    with short_lived_shuffles(docs.sparkSession):
        doc_fingerprints = stage(docs.select(row_key().alias("key"), fingerprint_col))
        nodes = stage(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("key.doc_id").alias("first_id"), count("*").alias("members")
            )
        )
        roots = connected_components(
            find_spanning_edges(nodes.select("fingerprint"), max_distance)
        )
        node_components = stage(
            nodes.join(
                roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
            ).withColumn("component", coalesce("component", "fingerprint"))
        )
        component_stats = node_components.groupBy("component").agg(
            F.min("first_id").alias("component_id"),
            F.sum("members").alias("component_size"),
        )
        component_lookup = stage(
            skew_join(
                node_components.select("fingerprint", "component"),
                component_stats,
                "component",
            )
        )
        release_staged(nodes, node_components)
    return skew_join(doc_fingerprints, component_lookup, "fingerprint")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def _enumerate_layouts(
    num_fingerprints: int, max_distance: int
) -> list[tuple[int, ...]]:
    """List the possible positions of a near-duplicate pair's first two or three matching bytes."""
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            "Close fingerprints are sure to share a byte only up to a distance of 7."
        )
    target_bytes = max(2, math.ceil(math.log(num_fingerprints + 1, 256)) - 1)
    shard_bytes = min(_FINGERPRINT_BYTES - max_distance - 1, target_bytes)
    return list(combinations(range(max_distance + shard_bytes), shard_bytes))


def _build_shard_entries(
    fingerprints: DataFrame, layouts: list[tuple[int, ...]]
) -> DataFrame:
    """Return one row per fingerprint and layout, with its ``shard`` and first position to index."""
    layout_structs = [
        struct(
            lit(sum(0xFF << 8 * position for position in layout))
            .cast("long")
            .alias("mask"),
            lit(max(layout, default=-1) + 1).cast("byte").alias("first_indexed"),
        )
        for layout in layouts
    ]
    return fingerprints.select(
        "fingerprint", inline(array(*layout_structs))
    ).selectExpr(
        "fingerprint", "first_indexed", "xxhash64(mask, fingerprint & mask) AS shard"
    )


def _split_shards(entries: DataFrame, num_bands: int) -> DataFrame:
    """Replicate each entry once per band of bits, into a sub-shard keyed by that band's value.

    Bits are assigned round-robin, most balanced first, so that all bands are similarly selective.
    """
    bit_exprs = (
        f"struct(abs(avg(getbit(fingerprint, {n})) - 0.5) lean, {n} bit)"
        for n in range(64)
    )
    masks_sql = f"""transform(sequence(0, {num_bands - 1}), part -> aggregate(
        filter(bits, (bit, place) -> place % {num_bands} = part),
        0L, (mask, bit) -> mask | shiftleft(1L, bit))) AS masks"""
    ranked_bits = entries.groupBy("shard").agg(
        expr(f"sort_array(array({', '.join(bit_exprs)})).bit bits")
    )
    return (
        skew_join(entries, stage(ranked_bits.selectExpr("shard", masks_sql)), "shard")
        .withColumn("mask", explode("masks"))
        .withColumn("shard", expr("xxhash64(shard, mask, fingerprint & mask)"))
        .select(*entries.columns)
    )


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Replace ``shard`` with ``tile``.

    Shards with a non-null ``count`` are hash-partitioned into cells, with one tile per cell pair.
    """
    return (
        entries.withColumn("cells", ceil(2 * col("count") / tile_size).cast("int"))
        .withColumn("cell", pmod(F.hash("fingerprint"), "cells"))
        .withColumn(
            "other", explode_outer(expr("array_remove(sequence(0, cells - 1), cell)"))
        )
        .selectExpr(
            "fingerprint",
            "first_indexed",
            "xxhash64(shard, least(cell, other), greatest(cell, other)) AS tile",
        )
    )


def _build_spanning_forest(
    tiles: pa.Table, min_shared_bytes: int, max_distance: int
) -> pa.Table:
    """Count-filter and verify each tile's candidate pairs; return a spanning forest of matches."""
    fingerprints = tiles["fingerprint"].to_numpy()
    nodes, node_indices = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    postings, starts, lengths = _build_inverted_index(tiles)
    candidate_counts = lengths.sum(axis=1)
    for chunk in iter_bounded_slices(candidate_counts, _PAIRS_PER_BATCH):
        entries = np.repeat(np.arange(chunk.start, chunk.stop), candidate_counts[chunk])
        candidates = postings[
            concat_ranges(starts[chunk].ravel(), lengths[chunk].ravel())
        ]
        # Skip pairs that are already in the same connected component.
        components = roots[node_indices]
        is_disjoint = components[entries] != components[candidates]
        pairs, shared_bytes = np.unique_counts(
            entries[is_disjoint] * len(fingerprints) + candidates[is_disjoint]
        )
        a, b = np.divmod(pairs[shared_bytes >= min_shared_bytes], len(fingerprints))
        is_match = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        _union_sets(roots, node_indices[a[is_match]], node_indices[b[is_match]])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _build_inverted_index(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the concatenated posting lists for all (tile, position, byte) terms.

    Also return, for each entry and position, the offset and length of the rest of its posting list.
    """
    tile_indices = np.unique(tiles["tile"].to_numpy(), return_inverse=True)[1]
    entries, positions = np.nonzero(
        tiles["first_indexed"].to_numpy()[:, None] <= np.arange(_FINGERPRINT_BYTES)
    )
    byte_values = tiles["fingerprint"].to_numpy()[entries] >> 8 * positions & 0xFF
    terms = (tile_indices[entries] * _FINGERPRINT_BYTES + positions) * 256 + byte_values
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    entries = entries[order]
    positions = positions[order]

    next_offsets = np.arange(1, len(terms) + 1)
    starts, lengths = np.zeros((2, len(tiles), _FINGERPRINT_BYTES), np.int64)
    starts[entries, positions] = next_offsets
    lengths[entries, positions] = np.searchsorted(terms, terms, "right") - next_offsets
    return entries, starts, lengths


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair in a union-find array, in place, with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
