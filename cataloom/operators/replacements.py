"""Find the closest listed product for each withdrawn one using an exact top-1 similarity join.

The line sets of withdrawn products are the queries and those of listed products are the
candidates. Four optimizations limit the work, even within a large family of similar products:

1. Only lines present in both a withdrawn and a listed product can overlap. Products with the same
   shared lines and the same number of unshared lines are equivalent and are searched as one set.
2. Exact matches are resolved first. The threshold is then lowered in steps, each time only for
   unmatched queries, so a query with a close match is never compared with distant candidates.
3. Each query's most promising candidate is verified first, and then only those that could beat it.
4. Both are selected in the tasks that generate candidates, so no other pair is shuffled or stored.

A set can have hundreds of signatures, which Spark's size estimates do not account for. The
signature join is used only when the unmatched queries' signatures are few enough to broadcast;
otherwise the search runs in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, size

from cataloom.operators.block_search import find_best_matches_per_block
from cataloom.operators.selection import get_product_ids
from cataloom.operators.similarity import (
    bounded_pairs,
    hash_distinct_lines,
    build_line_sets,
    with_similarity,
)
from cataloom.plans.concurrency import run_concurrently
from cataloom.plans.reshape import union_all
from cataloom.plans.skew import skew_join
from cataloom.plans.staging import stage
from cataloom.sources.catalog import Catalog

_HIGHER_THRESHOLDS = (0.9, 0.7)

# Broadcasting takes about 200 bytes per signature.
_MAX_SIGNATURES = 250_000


def find_replacement_products(
    before: Catalog, after: Catalog, threshold: float = 0.5
) -> DataFrame:
    """Return ``prodid, replacement_id, similarity`` for each product no longer in ``after``.

    The replacement is the product in ``after`` whose line set is most similar to the withdrawn
    product's. Ties go to the smallest id. If no product reaches ``threshold``, ``replacement_id``
    and ``similarity`` are null.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    withdrawn_df = stage(
        get_product_ids(before).join(get_product_ids(after), "prodid", "left_anti")
    )
    withdrawn_lines_df = stage(
        skew_join(before.ext_lines, withdrawn_df, "prodid", "left_semi")
    )
    products_df = stage(
        _build_comparison_sets(before.replace(ext_lines=withdrawn_lines_df), after)
    )
    sets_df = stage(
        products_df.groupBy("set_id", "gone", "shape", "unshared").agg(
            F.min("prodid").alias("first"), min_by("lines", "prodid").alias("lines")
        )
    )
    matches_df = _find_closest_sets(sets_df, threshold).withColumnRenamed(
        "set_a", "set_id"
    )
    replacements_df = skew_join(
        products_df.where("gone").select("prodid", "set_id"), matches_df, "set_id"
    )
    return withdrawn_df.join(replacements_df, "prodid", "left").selectExpr(
        "prodid", "first AS replacement_id", "similarity"
    )


def _build_comparison_sets(gone: Catalog, listed: Catalog) -> DataFrame:
    """Build the line set and ``set_id`` of each withdrawn (``gone``) and listed product.

    Lines found on only one side affect ``set_id`` only through their count, ``unshared``.
    """
    sides = [(gone, True), (listed, False)]
    lines_df = stage(
        union_all(
            hash_distinct_lines(c).withColumn("gone", lit(is_withdrawn))
            for c, is_withdrawn in sides
        )
    )
    shared_line_counts_df = (
        lines_df.groupBy("line")
        .agg(expr("count(*) AS holders"), expr("min(gone) < max(gone) AS shared"))
        .where("shared")
    )
    set_hash_sql = (
        "md5(concat(unshared, CAST(slice(lines, unshared + 1, size(lines)) AS string)))"
    )
    hashed_df = build_line_sets(
        lines_df, shared_line_counts_df.drop("shared")
    ).withColumn("shape", expr(set_hash_sql))
    return hashed_df.withColumn("set_id", expr("concat(int(gone), shape)"))


def _find_closest_sets(sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``set_a, first, similarity`` for the best match of each withdrawn set, if any."""
    queries_df = sets_df.where("gone").drop("first")
    candidates_df = sets_df.where("NOT gone")
    fully_shared_df = queries_df.where("unshared = 0").selectExpr(
        "set_id AS set_a", "shape"
    )
    match_dfs = [
        stage(
            fully_shared_df.join(candidates_df, "shape").selectExpr(
                "set_a", "first", "1D AS similarity"
            )
        )
    ]
    for level in [
        *(higher for higher in _HIGHER_THRESHOLDS if higher > threshold),
        threshold,
    ]:
        matched_ids_df = match_dfs[-1].selectExpr("set_a AS set_id")
        queries_df = stage(queries_df.join(matched_ids_df, "set_id", "left_anti"))
        if queries_df.isEmpty():
            break
        match_dfs.append(
            stage(_find_best_matches(queries_df, candidates_df, sets_df, level))
        )
    return union_all(match_dfs)


def _find_best_matches(
    queries_df: DataFrame, candidates_df: DataFrame, sets_df: DataFrame, level: float
) -> DataFrame:
    """Return each query set's best match with a similarity of at least ``level``, if any."""
    # Each pair of lines in a set's prefix generates a signature in about three size bands.
    prefix_length = size("lines") * (1 - level) + 2
    if (
        queries_df.select(F.sum(prefix_length * prefix_length * 3 / 2)).first()[0]
        <= _MAX_SIGNATURES
    ):
        pairs_df = _match_by_signature(queries_df, candidates_df, sets_df, level)
    else:
        pairs_df = find_best_matches_per_block(queries_df, candidates_df, level)
    return (
        pairs_df.where(col("similarity") >= level)
        .groupBy("set_a")
        .agg(
            expr("min(struct(-similarity, first)).first AS first"),
            expr("max(similarity) AS similarity"),
        )
    )


def _match_by_signature(
    queries_df: DataFrame, candidates_df: DataFrame, sets_df: DataFrame, level: float
) -> DataFrame:
    """Return verified pairs that include each query set's best match, if it reaches ``level``."""
    top_candidates_df = (
        _generate_candidate_pairs(queries_df, candidates_df, level)
        .groupBy("set_a")
        .agg(expr("min(struct(-ceiling, first, set_b, ceiling)) AS best"))
        .select("set_a", "best.first", "best.set_b", "best.ceiling")
    )
    verified_df = stage(with_similarity(stage(top_candidates_df), sets_df))

    # A top candidate whose similarity reaches its upper bound (ceiling) is already the best match.
    unresolved_df = verified_df.where("similarity < ceiling")
    if not unresolved_df.isEmpty():
        current_best_df = unresolved_df.selectExpr(
            "set_a AS set_id", "first AS leader", "similarity AS bar"
        )
        remaining_pairs_df = (
            _generate_candidate_pairs(
                stage(queries_df.join(current_best_df, "set_id")),
                candidates_df,
                level,
                "leader",
                "bar",
            )
            .where(
                "(ceiling > bar AND first <> leader) OR (ceiling = bar AND first < leader)"
            )
            .groupBy("set_a", "first", "set_b")
            .agg(F.max("ceiling").alias("ceiling"))
        )
        verified_df = verified_df.unionByName(
            with_similarity(stage(remaining_pairs_df), sets_df)
        )
    return verified_df


def _generate_candidate_pairs(
    queries_df: DataFrame, candidates_df: DataFrame, level: float, *extra_columns: str
) -> DataFrame:
    """Pair each query ``set_a`` with candidates ``set_b`` of any size and their ``first`` ids."""
    columns = ["first", *extra_columns]
    longer_candidates_df, shorter_candidates_df = run_concurrently(
        queries_df.sparkSession,
        lambda: bounded_pairs(queries_df, candidates_df, level, columns),
        lambda: bounded_pairs(candidates_df, queries_df, level, columns),
    )
    return longer_candidates_df.unionByName(
        shorter_candidates_df.toDF("set_b", "set_a", "ceiling", *columns)
    )
