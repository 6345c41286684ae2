"""Exact nearest-neighbour search by Jaccard similarity, in blocks that each fit in a task.

Both sides are partitioned into blocks, and each pair of blocks is compared in one task. The task
builds an inverted index of its candidate sets by line and probes it with only the rarest lines of
each query set (prefix filtering). Sets are shuffled whole, nothing is broadcast, and a task emits
at most one pair per query set.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Target number of lines per block. Blocks are smaller if cores would otherwise be idle.
_BLOCK_LINES = 2_000_000

_PAIR_SCHEMA = pa.schema(
    {"set_a": pa.string(), "first": pa.string(), "similarity": pa.float64()}
)


def find_best_matches_per_block(
    queries: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return ``set_a, first, similarity`` for each query set's best match per candidate block.

    Each set has a ``set_id``, ``lines`` sorted from rarest to most common, and ``unshared``, the
    number of leading lines that are not shared. Ties are broken by the smallest ``first``.
    """
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_query_blocks = _block_count(queries)
    num_candidate_blocks = max(
        _block_count(candidates), math.ceil(parallelism / num_query_blocks)
    )
    query_cell_expr = (
        f"pmod(xxhash64(set_id), {num_query_blocks}) * {num_candidate_blocks} + other"
    )
    candidate_cell_expr = f"other * {num_candidate_blocks}L + pmod(xxhash64(set_id), {num_candidate_blocks})"

    def group_by_cell(
        sets: DataFrame, id_col: str, cell_expr: str, num_replicas: int
    ) -> GroupedData:
        return (
            sets.where("size(lines) > unshared")
            .selectExpr("*", f"explode(sequence(0, {num_replicas - 1})) AS other")
            .selectExpr(
                f"{cell_expr} AS cell",
                id_col,
                "size(lines) AS size",
                "slice(lines, unshared + 1, size(lines)) AS lines",
            )
            .repartition(num_query_blocks * num_candidate_blocks, "cell")
            .groupBy("cell")
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _find_best_matches(query_block, candidate_block, threshold), _PAIR_SCHEMA
        )

    return (
        group_by_cell(queries, "set_id", query_cell_expr, num_candidate_blocks)
        .cogroup(
            group_by_cell(candidates, "first", candidate_cell_expr, num_query_blocks)
        )
        .applyInArrow(search, "set_a string, first string, similarity double")
    )


def _block_count(sets: DataFrame) -> int:
    num_lines = sets.select(F.sum(F.size("lines") - col("unshared"))).first()[0]
    return math.ceil((num_lines or 1) / _BLOCK_LINES)


def _find_best_matches(
    queries: pa.Table, candidates: pa.Table, threshold: float
) -> list[dict]:
    if not queries.num_rows or not candidates.num_rows:
        return []
    candidates = candidates.sort_by("first")
    sizes = candidates["size"].to_numpy()
    lengths = pc.list_value_length(candidates["lines"]).to_numpy()
    starts = np.cumsum(lengths) - lengths
    vocabulary, codes = np.unique(
        pc.list_flatten(candidates["lines"]).to_numpy(), return_inverse=True
    )
    postings = np.repeat(np.arange(len(sizes), dtype=np.int32), lengths)[
        np.argsort(codes)
    ]
    posting_offsets = [0, *np.cumsum(np.bincount(codes)).tolist()]

    # Drop query lines that no candidate in this block contains, since they cannot match.
    flat_codes = (
        pc.index_in(pc.list_flatten(queries["lines"]), pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    ends = np.cumsum(pc.list_value_length(queries["lines"]).to_numpy())
    query_sets = np.split(
        flat_codes[flat_codes >= 0], np.cumsum(flat_codes >= 0)[ends[:-1] - 1]
    )

    pairs = []
    in_query = np.zeros(len(vocabulary), dtype=np.int8)
    for set_id, size, query_codes in zip(
        queries["set_id"].to_pylist(), queries["size"].to_pylist(), query_sets
    ):
        max_misses = len(query_codes) - int(size * threshold)
        if max_misses < 0 or not len(query_codes):
            continue
        prefix = query_codes[: max_misses + 2].tolist()
        prefix_postings = np.concatenate(
            [
                postings[posting_offsets[code] : posting_offsets[code + 1]]
                for code in prefix
            ]
        )
        candidate_ids, hits = np.unique(prefix_postings, return_counts=True)
        max_overlap = np.minimum(
            hits + (len(query_codes) - len(prefix)), lengths[candidate_ids]
        )
        candidate_ids = candidate_ids[
            max_overlap / (size + sizes[candidate_ids] - max_overlap) >= threshold
        ]
        if not len(candidate_ids):
            continue
        counts = lengths[candidate_ids]
        offsets = np.cumsum(counts) - counts
        positions = np.repeat(starts[candidate_ids] - offsets, counts) + np.arange(
            counts.sum()
        )
        in_query[query_codes] = 1
        overlap = np.add.reduceat(in_query[codes[positions]], offsets, dtype=np.int64)
        in_query[query_codes] = 0
        similarities = overlap / (size + sizes[candidate_ids] - overlap)
        best = similarities.argmax()
        if similarities[best] >= threshold:
            first = candidates["first"][candidate_ids[best]].as_py()
            pairs.append(
                {"set_a": set_id, "first": first, "similarity": similarities[best]}
            )
    return pairs
